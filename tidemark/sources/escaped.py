"""Tab-separated text files that give back exactly the rows they were written from.

Fields are joined by single tabs. NULL is ``\\N``; an empty text is an empty field. A backslash, tab, line feed or
carriage return inside a text is written as ``\\\\``, ``\\t``, ``\\n`` or ``\\r``, so a row is always one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tidemark.session import new_run_folder

#: Rows of a packed file: some megabytes, which Spark reads in one piece.
PACKED_ROWS = 1 << 18
_NULL = r"\N"
_ESCAPES = [("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r")]


def _escaped(field: Column) -> Column:
    text = F.replace(field.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescaped(field: Column) -> Column:
    def rest(piece: Column) -> Column:
        for plain, written in _ESCAPES:
            piece = F.replace(piece, F.lit(written), F.lit(plain))
        return piece

    # Read from the left, two backslashes are always a written one; between them, only the other escapes are left.
    pieces = F.transform(F.split(field, r"\\\\", -1), rest)
    return F.when(field != _NULL, F.array_join(pieces, "\\"))


def _in_tasks(df: DataFrame, tasks: int) -> DataFrame:
    """The rows in so many tasks of about equal size, by way of packed files below the checkpoint folder.

    Columns of rows that stay in order take a fraction of the bytes that the same rows take in a shuffle.
    """
    folder = new_run_folder(df.sparkSession, "packed-rows")
    # Version 2 of the format stores numbers by their differences.
    df.write.options(maxRecordsPerFile=PACKED_ROWS, compression="zstd", **{"parquet.writer.version": "v2"}).parquet(folder)
    packed = df.sparkSession.read.schema(df.schema).parquet(folder)
    return packed.coalesce(tasks) if packed.rdd.getNumPartitions() >= tasks else packed.repartition(tasks)


def write_escaped(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write one line per row into a new folder, spread over ``files`` files if given.

    A file has one writer. With few files, texts are escaped before by all tasks, and the writers only join the fields.
    """
    fields = df.select(*(F.col(f.name) if isinstance(f.dataType, NumericType) else _escaped(F.col(f.name)).alias(f.name) for f in df.schema))
    fields = _in_tasks(fields, files) if files else fields
    line = F.concat_ws("\t", *(F.coalesce(F.col(c).cast("string"), F.lit(_NULL)) for c in fields.columns))
    fields.select(line.alias("value")).write.text(path)


def read_escaped(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``write_escaped`` wrote from columns of this schema."""
    fields = F.split("value", "\t", -1)
    columns = [_unescaped(F.get(fields, F.lit(i))).cast(f.dataType).alias(f.name) for i, f in enumerate(schema)]
    return spark.read.text(path).select(*columns)
