"""Tables that a stream keeps current, and its memory of the clicks that it has seen.

A table is cut into buckets. A batch writes the buckets it touches to a new folder and then publishes a version: a
short list of which folder holds each bucket now. So readers open each bucket once, however many batches there were,
and never see half a batch. Every batch starts from the version of the batch before it, so one that is replayed after
a failure arrives at the same rows. A table belongs to the checkpoint of the query that writes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def hash_bucket(*keys: str, buckets: int = 64) -> Column:
    """Spread keys evenly over a fixed number of buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


class VersionedTable:
    """Rows in buckets below ``root``; ``schema`` is a DDL string.

    The folders of a bucket that this object wrote are removed once it has published ``keep`` newer versions, so a
    reader has that many batches of time. What earlier runs left behind is never removed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keep: int = 4) -> None:
        self.spark, self.root, self.schema, self.keep = spark, root, schema, keep
        self._written: set[tuple[int, str]] = set()
        self._published: list[tuple[str, dict[int, str]]] = []
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        return [f.getPath().getName() for f in self._files.listStatus(path)] if self._files.exists(path) else []

    def _version(self, before: int | None = None) -> dict[int, str]:
        """The folder of every bucket, as the last batch (before batch ``before``) left it."""
        names = [n for n in self._names("versions") if n[0].isdigit() and (before is None or int(n.split("-")[0]) < before)]
        if not names:
            return {}
        stream = self._files.open(self._path(f"{self.root}/versions/{max(names)}"))
        try:
            lines = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
        finally:
            stream.close()
        return {int(bucket): folder for bucket, folder in (line.split() for line in lines)}

    def read(self, buckets: Collection[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of some buckets only or as they were before a batch."""
        paths = [f"{self.root}/data/{folder}/bucket={b}" for b, folder in self._version(before).items() if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, batch_id: int, rows: DataFrame, bucket: Column, touched: Collection[int]) -> None:
        """Publish a version in which ``rows`` are all that the ``touched`` buckets hold."""
        name = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        columns = self.spark.createDataFrame([], self.schema).columns
        (rows.select(*columns, bucket.cast("long").alias("bucket")).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(f"{self.root}/data/{name}"))
        made = {int(n.removeprefix("bucket=")) for n in self._names(f"data/{name}") if n.startswith("bucket=")}
        version = {b: folder for b, folder in self._version(batch_id).items() if b not in touched} | dict.fromkeys(made, name)
        self._written |= {(b, name) for b in made}
        self._publish(name, version)

    def _publish(self, name: str, version: dict[int, str]) -> None:
        draft, final = (self._path(f"{self.root}/versions/{n}") for n in (f".{name}", name))
        stream = self._files.create(draft, False)
        stream.write("\n".join(f"{b} {folder}" for b, folder in sorted(version.items())).encode())
        stream.close()
        self._files.rename(draft, final)
        self._published.append((name, version))
        while len(self._published) > self.keep:
            old_name, old = self._published.pop(0)
            used = {pair for _, v in self._published for pair in v.items()}
            for b, folder in (set(old.items()) & self._written) - used:
                self._files.delete(self._path(f"{self.root}/data/{folder}/bucket={b}"), True)
                self._written.discard((b, folder))
            self._files.delete(self._path(f"{self.root}/versions/{old_name}"), False)

    def upsert(self, batch_id: int, changes: DataFrame, bucket: Column, merge: Merge) -> list[int]:
        """Rewrite the buckets that ``changes`` fall in with ``merge(stored rows, changes)``; returns their numbers."""
        changes = changes.persist()
        try:
            touched = [r[0] for r in changes.select(bucket.cast("long")).distinct().collect()]
            self.replace(batch_id, merge(self.read(touched, batch_id), changes), bucket, touched)
        finally:
            changes.unpersist()
        return touched

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Add the rows of a batch, as a bucket of its own."""
        self.replace(batch_id, rows, F.lit(batch_id), [batch_id])


def add_counts(*keys: str, count: str = "cnt") -> Merge:
    """Add the changes to the stored counts; counts that come to nothing are dropped."""

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return stored.unionByName(changes).groupBy(*keys).agg(F.sum(count).alias(count)).where(F.col(count) != 0)

    return merge


class SeenClicks:
    """Which arrival numbers (``seq``) were seen, as intervals.

    Arrival numbers have no gaps, so every finished range of ``width`` numbers shrinks to a single interval, in
    whatever order the files land. A batch reads and rewrites only the ranges that its clicks fall in, each in a
    task of its own: a range never holds more than ``width`` numbers.
    """

    def __init__(self, spark: SparkSession, root: str, width: int = 1 << 18) -> None:
        self.table = VersionedTable(spark, root, "first BIGINT, last BIGINT")
        self.width = width

    @contextmanager
    def new_clicks(self, batch_id: int, clicks: DataFrame) -> Iterator[DataFrame]:
        """The clicks of a batch that no batch before it held, each once, however often they were delivered."""
        part = lambda seq: F.floor(F.col(seq) / F.lit(self.width))
        clicks = clicks.where(F.col("seq").isNotNull())
        touched = [r[0] for r in clicks.select(part("seq")).distinct().collect()]
        known = self.table.read(touched, batch_id).withColumnRenamed("first", "seq").withColumnRenamed("last", "_last")
        in_order = Window.partitionBy("_part").orderBy("seq", F.col("_last").isNull())
        end = F.coalesce("_last", "seq")
        marked = (
            clicks.withColumn("_last", F.lit(None).cast("bigint")).unionByName(known, allowMissingColumns=True)
            .withColumn("_part", part("seq"))
            .withColumn("_reach", F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_island", F.count_if(F.col("_reach").isNull() | (F.col("seq") > F.col("_reach") + 1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .persist()
        )
        try:
            intervals = marked.groupBy("_part", "_island").agg(F.min("seq").alias("first"), F.max(end).alias("last"))
            self.table.replace(batch_id, intervals, part("first"), touched)
            yield marked.where(F.col("_last").isNull() & (F.col("_reach").isNull() | (F.col("seq") > F.col("_reach")))).select(*clicks.columns)
        finally:
            marked.unpersist()
