"""Slices of documents that ask each other about hashes.

Texts are grouped into slices of bounded size. Each slice sends its distinct hashes once, packed by hash
range, to the task that answers for the range, and gets the answers back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a slice.
SLICE_TEXT = 8 << 20


def in_slices(docs: DataFrame, *more: str) -> tuple[DataFrame, int]:
    """(doc_id, text, slice), with the columns in ``more``, and the number of slices; rows with the same id share one, those without are dealt by text."""
    count = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_TEXT + 1
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *more).withColumn("slice", F.pmod(key, F.lit(count))), count


def packed(number: int, ranges: int, keys: np.ndarray, **values: np.ndarray) -> pa.Table:
    """The sorted hashes of a slice and their values as one row for each hash range: slice, part, keys and a column for each value."""
    part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    used, starts = np.unique(part, return_index=True)
    ends = np.append(starts[1:], len(keys))[: len(starts)]
    columns = {"slice": pa.array(np.full(len(used), number, np.int64)), "part": pa.array(used.astype(np.int64))}
    for name, array in {"keys": keys, **values}.items():
        columns[name] = pa.array([array[s:e].tobytes() for s, e in zip(starts, ends, strict=True)], pa.binary())
    return pa.table(columns)


def unpacked(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), dtype) for x in column]


def answers(parts: Iterable[int], values: Iterable[bytes], dtype: type) -> np.ndarray | None:
    """The answers of all ranges in the order of the slice's sorted hashes; None if it sent none."""
    rows = [np.frombuffer(v, dtype) for _, v in sorted(zip(parts, values, strict=True))]
    return np.concatenate(rows) if rows else None
