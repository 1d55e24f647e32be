"""Watermarks and lateness on complete click histories.

The watermark a row meets on arrival is the largest event time of all earlier rows
(in arrival order), minus the allowed disorder, minus 1 ms; the first row meets no
watermark and is always on time. This is a *global* running maximum, which a plain
unpartitioned window would compute in one task. Here it is a bucketed scan: each
arrival bucket computes its local running maximum in parallel and a small table of
bucket maxima supplies the maximum of everything before the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Running, keyed_scan

SEQ_BUCKET = 1 << 18


def with_watermark_at_arrival(
    df: DataFrame, ts_ms: str = "ts_ms", seq: str = "seq", delay_ms: int = 0, bucket_width: int = SEQ_BUCKET,
    name: str = "wm", distinct_rows: bool = False,
) -> DataFrame:
    """Add ``name``: the watermark current when each row arrived (NULL for the first).

    ``distinct_rows`` drops exact duplicate rows (redeliveries) inside the scan.
    """
    scanned = keyed_scan(
        df, [], [seq], F.floor(F.col(seq) / F.lit(bucket_width)),
        [Running("_max_before", "max", F.col(ts_ms), inclusive=False)], distinct_rows=distinct_rows,
    )
    return scanned.withColumn(name, F.col("_max_before") - F.lit(delay_ms) - F.lit(1)).drop("_max_before")


def final_watermark_frame(df: DataFrame, ts_ms: str = "ts_ms", delay_ms: int = 0) -> DataFrame:
    """A one-row frame holding the watermark after the last row (``final_wm``)."""
    return df.agg((F.max(ts_ms) - F.lit(delay_ms) - F.lit(1)).alias("final_wm"))


def is_late(window_end_ms: Column, wm: Column, grace_ms: int = 0) -> Column:
    """A row is late when its window closed (end - 1 ms + grace at or below the watermark)."""
    return wm.isNotNull() & (window_end_ms - F.lit(1) + F.lit(grace_ms) <= wm)
