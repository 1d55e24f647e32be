"""Cutting lineage and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids sent to every executor at most: about 40 MB.
BROADCAST_IDS = 1_000_000

from tidemark.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, where it outlives lost executors."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def _by_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    ids = cut_lineage(ids.select(key).distinct())
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, how)


def semi_join(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among ``ids``, which is sent to all executors if it has few rows."""
    return _by_ids(df, ids, key, "left_semi")


def anti_join(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not among ``ids``; null is not."""
    return _by_ids(df, ids, key, "left_anti")
