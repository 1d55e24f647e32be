"""User callbacks: per-task map functions with set-up and tear-down, and chunked delivery.

These run Python over Arrow record batches (``mapInPandas``): one call per task, one
pandas frame per batch, never one Python call per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame


class TaskResource:
    """A resource opened once per task before its first row and closed after its last.

    Subclasses override ``open`` and ``close``; ``close`` runs even when the task fails.
    """

    def open(self, task_index: int) -> None:
        self.task_index = task_index

    def close(self) -> None:
        pass


def map_partitions_with_resource(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, TaskResource], pd.DataFrame],
    schema: str,
    resource: Callable[[], TaskResource] = TaskResource,
) -> DataFrame:
    """Apply ``fn(batch, resource)`` to every Arrow batch of every task.

    The resource is created and opened once per task and closed in ``finally``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        res = resource()
        res.open(ctx.partitionId() if ctx else 0)
        try:
            for batch in batches:
                yield fn(batch, res)
        finally:
            res.close()

    return df.mapInPandas(run, schema)


def chunk_rows(df: DataFrame, size: int, schema: str, prefix: str = "") -> DataFrame:
    """Cut every task's rows into consecutive chunks of ``size`` and add ``chunk_id``.

    Chunk ids are ``<prefix><task>-<n>``; every chunk is full except each task's last,
    which holds the remainder (never dropped). Rows are placed by a hash of all columns
    and sorted, so the same rows give the same chunks however the input was split.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(tasks, *df.columns).sortWithinPartitions(*df.columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx else 0
        offset = 0
        for batch in batches:
            n = len(batch)
            idx = pd.Series(pd.RangeIndex(offset, offset + n) // size, index=batch.index)
            batch = batch.assign(chunk_id=f"{prefix}{task}-" + idx.astype(str))
            offset += n
            yield batch

    return df.mapInPandas(run, schema)


class ChunkSink:
    """An external sink that accepts one chunk of rows at a time, keyed by chunk id.

    ``put`` must replace an earlier delivery of the same chunk id, which is what makes
    re-delivery after a task retry or a stream restart harmless.
    """

    def put(self, chunk_id: str, rows: pd.DataFrame) -> None:
        raise NotImplementedError


class FolderSink(ChunkSink):
    """Writes each chunk as one JSON-lines file named by its chunk id (replaced on replay)."""

    def __init__(self, folder: str):
        self.folder = folder

    def put(self, chunk_id: str, rows: pd.DataFrame) -> None:
        import os

        os.makedirs(self.folder, exist_ok=True)
        final = os.path.join(self.folder, f"{chunk_id}.jsonl")
        partial = final + ".partial"
        rows.to_json(partial, orient="records", lines=True)
        os.replace(partial, final)


def deliver_chunks(chunked: DataFrame, sink: ChunkSink, retries: int = 3) -> DataFrame:
    """Send every chunk of ``chunked`` (rows with ``chunk_id``) to ``sink`` from the executors.

    Each chunk is delivered with up to ``retries`` retries. The result is one receipt
    row per chunk ``(chunk_id, rows)``; it is lazy, so run an action on it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: pd.DataFrame | None = None

        def send(frame: pd.DataFrame) -> pd.DataFrame:
            receipts = []
            for cid, rows in frame.groupby("chunk_id", sort=False):
                for attempt in range(retries + 1):
                    try:
                        sink.put(cid, rows.drop(columns=["chunk_id"]))
                        break
                    except Exception:
                        if attempt == retries:
                            raise
                receipts.append((cid, len(rows)))
            return pd.DataFrame(receipts, columns=["chunk_id", "rows"])

        for batch in batches:
            # A chunk may straddle two Arrow batches: hold back the last chunk id.
            frame = batch if pending is None else pd.concat([pending, batch], ignore_index=True)
            if frame.empty:
                continue
            last = frame["chunk_id"].iloc[-1]
            pending = frame[frame["chunk_id"] == last]
            yield send(frame[frame["chunk_id"] != last])
        if pending is not None and not pending.empty:
            yield send(pending)

    return chunked.mapInPandas(run, "chunk_id STRING, rows BIGINT")


def window_aggregate_udf(
    df: DataFrame, keys: list[str], column: str, fn: Callable[[pd.Series], object], return_type: str, name: str
) -> DataFrame:
    """Aggregate ``column`` per group with a user function of a pandas Series.

    A grouped-aggregate pandas UDF: Arrow batches per group, one result per group. Use it
    when no built-in aggregate expresses the accumulator; the group's values are held
    in memory by one task, so prefer mergeable built-ins for unbounded groups.
    """
    from pyspark.sql.functions import pandas_udf

    udaf = pandas_udf(fn, return_type)
    return df.groupBy(*keys).agg(udaf(df[column]).alias(name))


def window_process(
    df: DataFrame, keys: list[str], fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``fn(key, rows)`` to the full contents of every group (for example a window).

    ``applyInPandas`` hands each group to the function as one pandas frame, so the
    function sees the group's rows and, through the key, its bounds.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)
