"""Streaming inputs: folders of click files (the click log as it lands) and raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import percent_decode
from tidemark.session import use_utc
from tidemark.sources.clicks import CLICK_LOG_SCHEMA


def click_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The click log as a stream of Parquet files landing in ``folder``."""
    use_utc(spark)
    reader = spark.readStream.schema(CLICK_LOG_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of newly arriving text files, with the file and the split of it that they were read from.

    Large files are read by many tasks; ``jobs.lines_of_files`` numbers the lines of a batch.
    """
    use_utc(spark)
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        percent_decode(F.col("_metadata.file_path")).alias("file_name"), F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split_start"), F.col("value").alias("line"),
    )
