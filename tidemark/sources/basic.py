"""Simple sources and sinks: number sequences and text output with a fixed file count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence_scan(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """The integers ``start..end`` (both ends included) as ``id BIGINT``, generated in parallel."""
    return spark.range(start, end + 1, 1, partitions)


def write_text(df: DataFrame, path: str, files: int, column: str | None = None) -> None:
    """Write one text line per row into exactly ``files`` files (one per writer task).

    A single non-string column is rendered with ``cast``; several columns are joined
    with tabs, a NULL among them as an empty field. The folder must not exist yet.
    """
    if column is None:
        line = (F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
                if len(df.columns) > 1 else F.col(df.columns[0]).cast("string"))
    else:
        line = F.col(column).cast("string")
    df.select(line.alias("value")).repartition(files).write.text(path)
