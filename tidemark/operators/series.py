"""Counts per time step as a series without gaps, and moving means over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import trailing_frame


def unbroken_series(counts: DataFrame, step: str, value: str) -> DataFrame:
    """A row for every whole number from the smallest to the largest ``step``; ``value`` is 0 where ``counts`` has none.

    The missing steps are made in parallel; no rows give none.
    """
    first, last = counts.agg(F.min(step), F.max(step)).first()
    steps = counts.sparkSession.range(*((first, last + 1) if first is not None else (0, 0))).withColumnRenamed("id", step)
    return steps.join(counts, step, "left").select(step, F.coalesce(value, F.lit(0)).alias(value))


def with_mean_before(series: DataFrame, step: str, value: str, size: int, name: str = "baseline", chunk: int = 1 << 16) -> DataFrame:
    """Add the mean ``value`` of the ``size`` steps before each (of those that exist; NULL for the first).

    The series has no gaps. It is cut into chunks of ``chunk`` steps that repeat the steps they look back on, so a
    mean is whole at the start of a chunk and no task holds the entire series.
    """
    framed = trailing_frame(series, [], step, size + 1, {
        "_sum": lambda w: F.sum(value).over(w), "_steps": lambda w: F.count("*").over(w),
    }, chunk)
    earlier = F.col("_steps") - 1
    return framed.withColumn(name, F.when(earlier > 0, (F.col("_sum") - F.col(value)) / earlier)).drop("_sum", "_steps")
