"""Loading the source tables.

Each table is one Parquet dataset named ``<name>.parquet`` below a data folder (any
Hadoop-compatible URI). Reads go through ``spark.read.parquet`` so that column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table from ``data_dir``."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
