"""Routing rows to named outputs: side outputs, multi-tag splits and conditional fan-out.

Routes are a column, not separate jobs: one pass computes the route of every row and a
partitioned write (or a filter per route) sends each row where it belongs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], name: str = "tags") -> DataFrame:
    """Attach every tag whose condition holds; a row can carry several tags or none."""
    tags = F.array(*[F.when(cond, F.lit(tag)) for tag, cond in rules])
    return df.withColumn(name, F.filter(tags, lambda t: t.isNotNull()))


def select_tag(tagged: DataFrame, tag: str, name: str = "tags") -> DataFrame:
    """The rows carrying ``tag``."""
    return tagged.where(F.array_contains(F.col(name), tag))


def split_even_odd(df: DataFrame, value: str) -> DataFrame:
    """Tag even values ``first`` and odd ones ``second`` (``pmod`` keeps negatives right)."""
    return tag_rows(df, [("first", F.pmod(F.col(value), 2) == 0), ("second", F.pmod(F.col(value), 2) == 1)])


def route_column(cond: Column, yes: str = "main", no: str = "side") -> Column:
    """``yes`` where the condition holds, otherwise ``no`` (a NULL condition goes to ``no``)."""
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def write_routes(df: DataFrame, path: str, route: str = "route", fmt: str = "parquet") -> None:
    """Write every route to its own folder (``route=<name>``) in a single pass."""
    df.write.partitionBy(route).format(fmt).save(path)
