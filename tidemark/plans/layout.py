"""Layout and callback jobs over the click log: key-co-located and balanced partitioning,
per-task mapping with set-up and tear-down, and chunked delivery to a sink."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.custom import TaskResource, chunk_rows, map_partitions_with_resource
from tidemark.operators.layout import partition_by_key, rebalance, with_partition_id, write_by_rule
from tidemark.session import new_run_folder
from tidemark.sources.tables import read_table


def partition_by_user_layout(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Every click row placed in one of ``n`` partitions, all rows of a user together."""
    log = read_table(spark, data_dir, "click_log").select("seq", "user_name")
    return with_partition_id(partition_by_key(log, n, "user_name"))


def rebalance_layout(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Every click row spread evenly over ``n`` partitions, ignoring keys."""
    log = read_table(spark, data_dir, "click_log").select("seq")
    return with_partition_id(rebalance(log, n))


def partition_by_rule_layout(spark: SparkSession, data_dir: str, rule: Column | None = None) -> DataFrame:
    """Every click row with the partition that ``rule`` sent it to: even and odd ``seq`` by default.

    The table is written below the checkpoint folder and read from there.
    """
    path = new_run_folder(spark, "rule-layout")
    log = read_table(spark, data_dir, "click_log").select("seq")
    write_by_rule(log, path, F.pmod("seq", F.lit(2)) if rule is None else rule)
    return spark.read.schema("seq BIGINT, part_no INT").parquet(path)


def write_layout(df: DataFrame, path: str) -> None:
    """Write a laid-out table to a new folder: one set of files per partition, layout preserved."""
    df.write.parquet(path)


def _url_lengths(batch: pd.DataFrame, res: TaskResource) -> pd.DataFrame:
    return pd.DataFrame({
        "seq": batch["seq"],
        "user_name": batch["user_name"],
        "url_len": batch["url"].str.len().astype("Int32"),
        "task_index": pd.Series(res.task_index, index=batch.index, dtype="int32"),
    })


def partition_map_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click mapped by a per-task function: URL length in code points, task index."""
    log = read_table(spark, data_dir, "click_log").select("seq", "user_name", "url")
    return map_partitions_with_resource(
        log, _url_lengths, "seq BIGINT, user_name STRING, url_len INT, task_index INT"
    )


def buffered_chunk_writer(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Every click row (copies included) assigned to a delivery chunk of at most ``size``."""
    log = read_table(spark, data_dir, "click_log").select("seq", "user_name", "url", "ts_ms")
    return chunk_rows(log, size, "seq BIGINT, user_name STRING, url STRING, ts_ms BIGINT, chunk_id STRING")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PARTITION_BY_RULE_LAYOUT_SQL = "SELECT seq, CAST(((seq % 2) + 2) % 2 AS INTEGER) AS part_no FROM click_log"
