"""Text inputs: directories of text or tab-separated files.

Readers take any Hadoop-compatible directory URI and read every file below it with an
explicit schema; the file each line came from is kept from the scan's metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import java_split, percent_decode


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every line of every file below ``path`` as ``file_name, line``."""
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(path).select(percent_decode(F.col("_metadata.file_path")).alias("file_name"), F.col("value").alias("line"))


def tokens(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per space-separated token with its 1-based ``pos`` (Java split rules)."""
    rest = [c for c in lines.columns if c != line]
    return lines.select(*rest, F.posexplode(java_split(F.col(line))).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def tab_fields(lines: DataFrame, n: int = 3, line: str = "line") -> DataFrame:
    """The first ``n`` tab-separated fields ``f1..fn`` of each line, untrimmed, quotes literal.

    Missing fields are NULL; an empty field is ''.
    """
    parts = F.split(F.col(line), "\t", -1)
    rest = [c for c in lines.columns if c != line]
    return lines.select(*rest, *[F.get(parts, i).alias(f"f{i + 1}") for i in range(n)])


def read_tsv(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    """The first ``n`` tab-separated fields of every line of every file below ``path``."""
    return tab_fields(read_lines(spark, path), n)
