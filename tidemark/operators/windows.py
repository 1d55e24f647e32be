"""Event-time windows: tumbling, sliding (hopping), cumulating, session and count windows.

Time windows are ``[start, end)`` and aligned to the epoch. Tumbling and sliding windows
use Spark's ``window`` expression, which works unchanged on batch and streaming
DataFrames; the aggregate after it is split into a map-side partial and a final
aggregate, so a hot key never ships more than one row per task. Cumulating windows
and sessions are composed from plain expressions and the skew-safe keyed scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import ms_to_ts
from tidemark.operators.buckets import BUCKET, BUCKET_ROWS, deal, with_row_bucket


def duration(ms: int) -> str:
    """A Spark interval string for a whole number of milliseconds."""
    if ms % 1000 == 0:
        return f"{ms // 1000} seconds"
    return f"{ms} milliseconds"


def window_aggregate(
    df: DataFrame,
    ts: str,
    size_ms: int,
    slide_ms: int | None,
    keys: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Group rows by a tumbling (``slide_ms`` None) or sliding window and ``keys``.

    Returns ``window_start, window_end, *keys, *aggs``. A row lies in
    ``size_ms / slide_ms`` sliding windows; only windows holding rows are emitted.
    """
    slide = duration(slide_ms) if slide_ms else None
    w = F.window(F.col(ts), duration(size_ms), slide) if slide else F.window(F.col(ts), duration(size_ms))
    g = df.groupBy(w.alias("window"), *keys).agg(*aggs)
    return g.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in g.columns if c != "window"],
    )


def cumulate_windows(ts_ms: Column, step_ms: int, max_ms: int) -> Column:
    """For each row, the array of cumulating windows ``struct(start_ms, end_ms)`` it lies in.

    Periods are ``[p, p + max)`` aligned to the epoch; within a period the windows are
    ``[p, p + k * step)`` for ``k = 1 .. max / step``; a row at ``t`` belongs to every
    window of its period whose end is after ``t``.
    """
    if max_ms % step_ms:
        raise ValueError("max must be a multiple of step")
    period = ts_ms - F.pmod(ts_ms, F.lit(max_ms))
    first_k = F.floor((ts_ms - period) / F.lit(step_ms)).cast("bigint") + 1
    ks = F.sequence(first_k, F.lit(max_ms // step_ms).cast("bigint"))
    return F.transform(ks, lambda k: F.struct(period.alias("start_ms"), (period + k * step_ms).alias("end_ms")))


def cumulate_aggregate(
    df: DataFrame, ts_ms: str, step_ms: int, max_ms: int, keys: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Group rows by cumulating window and ``keys``."""
    exploded = df.withColumn("_cw", F.explode(cumulate_windows(F.col(ts_ms), step_ms, max_ms)))
    return (
        exploded.groupBy(F.col("_cw.start_ms").alias("_s"), F.col("_cw.end_ms").alias("_e"), *keys)
        .agg(*aggs)
        .withColumn("window_start", ms_to_ts(F.col("_s")))
        .withColumn("window_end", ms_to_ts(F.col("_e")))
        .drop("_s", "_e")
    )


def assign_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str,
    tiebreak: str,
    gap_ms: int,
    bucket_rows: int = BUCKET_ROWS,
    distinct_rows: bool = False,
) -> DataFrame:
    """Tag every row with ``session_start_ms``, the time of its session's first row.

    Each row at ``t`` spans ``[t, t + gap)``; a key's spans that overlap or touch merge
    into one session, so a row starts a session when it is the key's first or lies more
    than ``gap`` after the previous row. Computed in one bucketed pass (buckets of
    about ``bucket_rows`` rows), so a very active key is spread over many tasks:

    * inside each ``(key, bucket)`` a window finds the previous row and the latest
      session start among the bucket's rows after its first;
    * a per-bucket summary (first and last time, latest inner start) is scanned per
      key, which settles whether each bucket's first row starts a session and the
      latest start of all earlier buckets;
    * the summary is joined back on ``(key, bucket)``.
    """
    keys = list(keys)
    b = BUCKET
    data = with_row_bucket(df, keys, ts_ms, bucket_rows)
    if distinct_rows:  # exact duplicates share key and bucket: drop them after this one shuffle
        data = deal(data, df.count(), *keys, b).distinct()
    w = Window.partitionBy(*keys, b).orderBy(ts_ms, tiebreak)
    prev = F.lag(ts_ms).over(w)
    rn = F.row_number().over(w)
    inner_start = F.when((rn > 1) & (F.col(ts_ms) - prev > gap_ms), F.col(ts_ms))
    local = data.withColumn("_rn", rn).withColumn("_inner", inner_start).withColumn(
        "_inner_run", F.max("_inner").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    summary = local.groupBy(*keys, b).agg(
        F.min(ts_ms).alias("_first"), F.max(ts_ms).alias("_last"), F.max("_inner").alias("_inner_max"),
        F.max("_rn").alias("_rows"),
    )
    wb = Window.partitionBy(*keys).orderBy(b)
    prev_last = F.lag("_last").over(wb)
    first_starts = prev_last.isNull() | (F.col("_first") - prev_last > gap_ms)
    bucket_start = F.greatest(F.col("_inner_max"), F.when(first_starts, F.col("_first")))
    prefix = summary.withColumn("_bucket_start", bucket_start).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(b).alias("_k_b"),
        F.when(first_starts, F.col("_first")).alias("_first_start"),
        F.max("_bucket_start").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    cond = [F.col(k) == F.col(f"_k_{k}") for k in keys] + [F.col(b) == F.col("_k_b")]
    joined = local.join(prefix, cond, "inner")
    start = F.greatest(F.col("_inner_run"), F.col("_first_start"), F.col("_before"))
    drop = [b, "_rn", "_inner", "_inner_run", "_k_b", "_first_start", "_before"] + [f"_k_{k}" for k in keys]
    return joined.withColumn("session_start_ms", start).drop(*drop)
