"""Cutting keys into stretches of about equal numbers of rows, however their rows lie in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that a task takes.
BUCKET_ROWS = 1 << 18
BUCKET = "_row_bucket"
#: Rows that a task removes copies from and sorts, on average: some hundred megabytes.
TASK_ROWS = 1 << 19


def deal(df: DataFrame, rows: int, *columns: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Bring rows that are equal in ``columns`` together, in tasks of about ``task_rows`` of the ``rows`` at most.

    Left alone, Spark joins small partitions by their compressed size, and narrow rows take many times that in memory.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // task_rows)), *columns) if rows > task_rows else df.repartition(*columns)


def with_row_bucket(df: DataFrame, keys: Sequence[str], position: str, rows: int = BUCKET_ROWS, cell: int = 1000) -> DataFrame:
    """Add ``_row_bucket``, which never falls as ``position`` (a whole number) rises within a key.

    A key of at most ``rows`` rows stays in one bucket. Only for larger keys, of which there are few, are the rows
    counted per ``cell`` of positions. Buckets follow the running count, so sparse stretches are merged and dense ones
    split, also inside a cell, as if its rows lay evenly. Rows at the same position always share a bucket.
    """
    keys = list(keys)
    large = df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > rows).select(*keys)
    if large.isEmpty():
        return df.withColumn(BUCKET, F.lit(0).cast("bigint"))
    df = df.withColumn("_cell", F.floor(F.col(position) / F.lit(cell)))
    earlier = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = df.join(large, keys, "left_semi").groupBy(*keys, "_cell").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    )
    inside = F.floor(F.col("_n") * F.pmod(position, F.lit(cell)) / F.lit(cell))
    bucket = F.floor((F.col("_before") + inside) / F.lit(rows))
    return df.join(cells, [*keys, "_cell"], "left").withColumn(BUCKET, F.coalesce(bucket, F.lit(0))).drop("_cell", "_n", "_before")
