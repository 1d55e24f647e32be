"""Control over the physical layout of a table before it is written.

``partition_by_key`` co-locates equal keys, ``rebalance`` spreads rows evenly ignoring
keys, and ``partition_by_expr`` sends each row to the partition an expression names.
``with_partition_id`` exposes where each row went, to check the layout's invariants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.buckets import TASK_ROWS


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition into ``n`` partitions so that equal keys (NULL included) share one."""
    return df.repartition(n, *keys)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin into ``n`` partitions: sizes differ by at most one row per input task."""
    return df.repartition(n)


def shuffle_randomly(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Random placement into ``n`` partitions (reproducible for a fixed seed)."""
    return df.repartition(n, F.rand(seed))


def partition_by_expr(df: DataFrame, n: int, expr: Column) -> DataFrame:
    """Put each row into partition ``expr`` (an integer in ``[0, n)``), no hashing."""
    return df.repartitionById(n, expr)


def write_by_rule(df: DataFrame, path: str, rule: Column, name: str = "part_no", task_rows: int = TASK_ROWS) -> None:
    """Write a new folder with one partition for each value of ``rule``.

    Partitions are folders, not tasks: a large one is written by many tasks, into several files, and a task of about
    ``task_rows`` rows may write several small ones.
    """
    tasks = max(1, -(-df.count() // task_rows))
    placed = df.withColumn(name, rule).withColumn("_position", F.monotonically_increasing_id())
    placed.repartitionByRange(tasks, name, "_position").drop("_position").write.partitionBy(name).parquet(path)


def with_partition_id(df: DataFrame, name: str = "part_no") -> DataFrame:
    """Tag each row with the index of the partition holding it."""
    return df.withColumn(name, F.spark_partition_id())
