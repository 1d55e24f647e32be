"""Whitening of embeddings, with a covariance that is exact until its last division.

Vectors are taken as whole numbers. For every dimension, and for the sum of every two dimensions, the squares of
centred values are added up exactly; half of what the variance of a sum exceeds the two variances by is the
covariance (the polarisation identity). No product of two large sums is ever subtracted in floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import cut_lineage

#: Rows whose squares are added up at once.
BLOCK = 4096
#: Components whose share of the variance is smaller are rounding errors of a dependent dimension.
NO_VARIANCE = 1e-12
_SAFE = float(1 << 62)


def whole_numbers(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Every entry c as the whole number floor(scale * c) + shift."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift)


def finite_vectors(df: DataFrame, vector: str) -> DataFrame:
    """The rows of ``df`` whose ``vector`` is neither null nor empty and holds only finite entries."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")), F.lit(False)))
    return df.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _squares(rows: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, followed by those of the sums with each later one: (0), (0+1), (0+2) ..., (1), (1+2) ..."""
    if 4.0 * np.abs(rows).max(initial=0).astype(float) ** 2 * len(rows) > _SAFE:
        rows = rows.astype(object)
    both = []
    for i in range(rows.shape[1]):
        both.append((rows[:, i] ** 2).sum(keepdims=True))
        both.append(((rows[:, i : i + 1] + rows[:, i + 1 :]) ** 2).sum(axis=0))
    return np.concatenate(both)


def _added_up(df: DataFrame, rows_to_sums, sums: str = "sums") -> list[int]:
    """Sum the arrays that ``rows_to_sums`` makes of blocks of vectors; one number for each position comes to the driver."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                found = rows_to_sums(_matrix(batch.column(0).slice(at, BLOCK)))
                yield pa.RecordBatch.from_arrays([pa.array([[Decimal(int(v)) for v in found]], pa.list_(pa.decimal128(38, 0)))], names=[sums])

    parts = df.mapInArrow(of_batches, f"{sums} array<decimal(38,0)>").select(F.posexplode(sums).alias("at", "value"))
    return [int(r["total"]) for r in parts.groupBy("at").agg(F.sum("value").alias("total")).orderBy("at").collect()]


@dataclass
class Whitening:
    """Directions of the vectors' variance: column k of ``axes`` has the variance ``variances[k]``, falling with k.

    ``count`` and ``sums`` are those of the vectors it was fitted on. ``centre`` is the mean, rounded to a whole number.
    """

    count: int
    sums: list[int]
    centre: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Distance from the exact mean; whole numbers are taken apart from the fraction, so no digits are lost."""
        rest = [float(Fraction(s, self.count) - int(c)) for s, c in zip(self.sums, self.centre)]
        return (rows - self.centre).astype(float) - np.array(rest)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.axes / np.sqrt(self.variances)

    def deviation(self, rows: np.ndarray) -> np.ndarray:
        """Exact sum over the dimensions of (count * x - sum)^2."""
        apart = rows - self.centre
        rest = np.array([s - self.count * int(c) for s, c in zip(self.sums, self.centre)], dtype=object)
        largest = float(self.count) * float(np.abs(apart).max(initial=0)) + float(max(map(abs, rest), default=0))
        if largest**2 * rows.shape[1] < _SAFE:
            return ((self.count * apart - rest.astype(np.int64)) ** 2).sum(axis=1)
        return ((self.count * apart.astype(object) - rest) ** 2).sum(axis=1)


def fit_whitening(vectors: DataFrame, column: str = "x") -> Whitening | None:
    """Fit on the whole-number arrays in ``column``, which all have the same length; None without rows.

    The driver holds a number for every two dimensions, however many rows there are. Dimensions that follow
    from others have no variance of their own and give no component.
    """
    vectors = vectors.select(column)
    count = vectors.count()
    if not count:
        return None
    sums = _added_up(vectors, lambda rows: rows.astype(object).sum(axis=0))
    size = len(sums)
    centre = np.array([round(Fraction(s, count)) for s in sums], dtype=np.int64)
    squares = _added_up(vectors, lambda rows: _squares(rows - centre))
    rest = [s - count * int(c) for s, c in zip(sums, centre)]
    # count^2 times the variances of single dimensions and of sums of two, exact.
    exact = {}
    where = iter(squares)
    for i in range(size):
        exact[i, i] = count * next(where) - rest[i] ** 2
        for j in range(i + 1, size):
            exact[i, j] = count * next(where) - (rest[i] + rest[j]) ** 2
    covariance = np.empty((size, size))
    for i in range(size):
        covariance[i, i] = exact[i, i] / count**2
        for j in range(i + 1, size):
            covariance[i, j] = covariance[j, i] = (exact[i, j] - exact[i, i] - exact[j, j]) / (2 * count**2)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    total = sum(exact[i, i] for i in range(size)) / count**2
    used = variances > NO_VARIANCE * total
    return Whitening(count, sums, centre, variances[used], axes[:, used], total)


def identity_error(vectors: DataFrame, model: Whitening, column: str = "x") -> float:
    """Largest difference between the covariance of the whitened vectors, measured over all of them, and the identity."""
    size = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                white = model.apply(_matrix(batch.column(0).slice(at, BLOCK)))
                found = np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])
                yield pa.RecordBatch.from_arrays([pa.array([found.tolist()])], names=["sums"])

    parts = vectors.select(column).mapInArrow(products, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
    found = np.array([r["total"] for r in parts.groupBy("at").agg(F.sum("value").alias("total")).orderBy("at").collect()])
    mean, second = found[:size] / model.count, found[size:].reshape(size, size) / model.count
    return float(np.abs(second - np.outer(mean, mean) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening, key: str, column: str = "x", components: int = 32) -> DataFrame:
    """(``key``, deviation, whitened) of every row: its exact squared distance from the mean, times count^2, and its first ``components`` whitened coordinates."""
    kind = vectors.schema[key].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = _matrix(part.column(1))
                white = model.apply(rows)[:, :components]
                flat = pa.array(white.ravel())
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1])
                far = pa.array([Decimal(int(v)) for v in model.deviation(rows)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([part.column(0), far, pa.ListArray.from_arrays(offsets, flat)], names=["key", "deviation", "whitened"])

    found = vectors.select(key, column).mapInArrow(of_batches, f"key {kind}, deviation decimal(38,0), whitened array<double>")
    return found.withColumnRenamed("key", key)


def usual_length(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose array has the most frequent length, the longest of several."""
    lengths = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.filter(F.size(column) == (lengths["length"] if lengths else 0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, and how well they describe the table.

    Rows whose vector is null, empty or holds null or non-finite entries take no part, nor do vectors of another
    length than most. Repeated rows count each time; an empty table gives no rows.
    """
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = cut_lineage(usual_length(finite_vectors(table, "embedding").select("vec_id", whole_numbers(F.col("embedding")).alias("x")), "x"))
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = identity_error(vectors, model)
    share = F.array(*map(F.lit, model.explained[:32].tolist()))
    return whiten(vectors, model, "vec_id").select(
        "vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        share[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
