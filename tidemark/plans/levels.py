"""User-level jobs: each user's latest level row, the level distribution over those rows,
and merging arriving level rows into a latest-level table by upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

LEVEL_SCHEMA = "time1 BIGINT, uid STRING, level BIGINT"


def latest_rows(levels: DataFrame) -> DataFrame:
    """One row per ``uid``: largest ``time1``, then largest ``level`` (NULL level loses).

    A struct maximum is a mergeable aggregate, so the busiest accounts are reduced
    map-side; rows with NULL ``uid`` or ``time1`` are ignored.
    """
    valid = levels.where(F.col("uid").isNotNull() & F.col("time1").isNotNull())
    best = valid.groupBy("uid").agg(F.max(F.struct("time1", "level")).alias("m"))
    return best.select("uid", F.col("m.level").alias("level"), F.col("m.time1").alias("time1"))


def latest_level_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most recent level row."""
    return latest_rows(read_table(spark, data_dir, "level_log"))


def level_distribution(latest: DataFrame) -> DataFrame:
    """Users per level over latest rows, with the latest time per level (NULL level is a group)."""
    return latest.groupBy("level").agg(F.count(F.lit(1)).alias("uv"), F.max("time1").alias("time1"))


def latest_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per level over each user's latest level row."""
    return level_distribution(latest_level_per_user(spark, data_dir))


def merge_latest(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert level rows into a latest-per-user table.

    A row replaces a user's stored row only when it is newer by the latest-row rule,
    so the merge is order-insensitive and replaying a batch changes nothing.
    """
    return latest_rows(target.select("time1", "uid", "level").unionByName(updates.select("time1", "uid", "level")))


def latest_level_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-level table after merging every level row into an empty table."""
    levels = read_table(spark, data_dir, "level_log")
    empty = spark.createDataFrame([], LEVEL_SCHEMA)
    return merge_latest(empty, levels)


def declare_level_csv_table(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Declare a headerless level CSV folder as a typed table ``(time1, uid, level)``.

    Leading spaces after commas are ignored; unparsable fields read as NULL.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({LEVEL_SCHEMA}) USING csv "
        f"OPTIONS (header 'false', ignoreLeadingWhiteSpace 'true', ignoreTrailingWhiteSpace 'true', "
        f"mode 'PERMISSIVE') LOCATION '{location}'"
    )
    return spark.table(table)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATEST_LEVEL_PER_USER_SQL = """
SELECT uid, level, time1 FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY time1 DESC, level DESC NULLS LAST) AS rn
  FROM level_log WHERE uid IS NOT NULL AND time1 IS NOT NULL)
WHERE rn = 1
"""

LATEST_LEVEL_DISTRIBUTION_SQL = f"""
SELECT level, count(*) AS uv, max(time1) AS time1 FROM ({LATEST_LEVEL_PER_USER_SQL}) GROUP BY level
"""

LATEST_LEVEL_UPSERT_STREAM_SQL = LATEST_LEVEL_PER_USER_SQL
