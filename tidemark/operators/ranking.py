"""Rankings within groups: top-n and full rankings per window.

``row_number`` over a per-group window with a ``rank <= n`` filter is planned by
Spark with a map-side ``WindowGroupLimit``, so only the top ``n`` rows of each group
leave each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int | None = None, name: str = "rank"
) -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order``; keep ranks <= ``n`` if given."""
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= n) if n is not None else ranked


def top_n(df: DataFrame, groups: Sequence[str], score: str, label: str, n: int) -> DataFrame:
    """The ``n`` rows with the highest ``score`` per group, ties broken by ``label`` ascending."""
    return rank_within(df, groups, [F.col(score).desc(), F.col(label).asc()], n)


def bottom_up_ranking(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """Every row of each group ranked by ascending ``score``, then ``label``; nothing is cut."""
    return rank_within(df, groups, [F.col(score).asc(), F.col(label).asc()])
