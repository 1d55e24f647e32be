"""Two keyed streams joined over their whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table


def side(pairs: DataFrame, name: str) -> DataFrame:
    """One side of a tagged pair stream, with its columns prefixed by the side name."""
    return pairs.where(F.col("side") == name).select(
        "key", *[F.col(c).alias(f"{name}_{c}") for c in ("seq", "tag", "ts_ms")]
    )


def full_history_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner equi-join on ``key`` with no time bound: every left-right pair once.

    Batch plans let adaptive execution split a hot key's partition (skew join); on
    streams this is a stream-stream inner join whose state keeps both histories.
    """
    return left.join(right, "key", "inner")


def two_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a left row and a right row with equal keys."""
    pairs = read_table(spark, data_dir, "pair_stream")
    joined = full_history_join(side(pairs, "left"), side(pairs, "right"))
    return joined.select("key", "left_seq", "left_tag", "left_ts_ms", "right_seq", "right_tag", "right_ts_ms")


TWO_STREAM_JOIN_SQL = """
SELECT l.key, l.seq AS left_seq, l.tag AS left_tag, l.ts_ms AS left_ts_ms,
       r.seq AS right_seq, r.tag AS right_tag, r.ts_ms AS right_ts_ms
FROM pair_stream l JOIN pair_stream r ON l.key = r.key
WHERE l.side = 'left' AND r.side = 'right'
"""
