"""Closed event-time windows whose output does not depend on micro-batch boundaries.

Spark's ``withWatermark`` decides lateness per micro-batch, so which late rows are
dropped depends on how the input was split into batches and where a stream was
restarted. This job keeps the row-level definition instead: clicks arrive in
``seq`` order, each meets the watermark of everything before it (largest event time
so far, minus the delay, minus 1 ms), and is dropped from every window whose
``end - 1 ms`` is at or below that watermark. A window is emitted once, in the
micro-batch whose watermark first reaches its ``end - 1 ms``.

Redeliveries count once. State lives in tables below ``root``, each written per batch id with overwrite
(a replayed batch rewrites exactly its own rows):

* ``high/``      the largest event time seen up to each batch (one row per batch);
* ``partials/``  kept-click counts per (window, key) contributed by each batch,
                 partitioned by the hour the window ends in;
* ``closed/``    the windows closed by each batch, with their on-time counts;
* ``late/``      clicks that arrived after their window had closed (a side table).

``merged_counts`` adds the late clicks back into the closed windows by key, which
makes the totals exact however late the clicks were.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.watermark import is_late, with_watermark_at_arrival
from tidemark.streaming.tables import SeenClicks


_HOUR = 3_600_000


def _folder(root: str, table: str, batch_id: int | None = None) -> str:
    base = os.path.join(root, table)
    return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")


def _high_before(spark, root: str, batch_id: int):
    """The largest event time of all batches before ``batch_id`` (None if there are none)."""
    try:
        high = spark.read.parquet(_folder(root, "high"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None  # no batch has been written yet
        raise
    row = high.where(F.col("batch_id") < batch_id).agg(F.max("high").alias("h")).first()
    return None if row is None else row["h"]


def close_windows_batch(batch: DataFrame, batch_id: int, root: str, key: str, size_ms: int,
                        slide_ms: int, delay_ms: int) -> None:
    """Process one micro-batch of clicks (``seq, ts_ms, key``)."""
    spark = batch.sparkSession
    prev_high = _high_before(spark, root, batch_id)
    # Row-level watermark: earlier batches enter as one synthetic leading row.
    seeded = batch.select("seq", "ts_ms", key)
    if prev_high is not None:
        seeded = seeded.unionByName(
            spark.createDataFrame([(-1 << 62, prev_high, None)], f"seq BIGINT, ts_ms BIGINT, {key} STRING")
        )
    # Kept, as the counts, the late clicks and the new largest event time all come from it.
    marked = with_watermark_at_arrival(seeded, delay_ms=delay_ms).persist()
    try:
        tagged = marked.where(
            (F.col("seq") != F.lit(-1 << 62)) & F.col(key).isNotNull()  # clicks without a key only move the watermark
        )
        n = size_ms // slide_ms
        first_start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(slide_ms))
        per_window = tagged.select(
            "seq", "ts_ms", key, "wm", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"), first_start.alias("_f")
        ).select("seq", "ts_ms", key, "wm", (F.col("_f") - F.col("k") * slide_ms).alias("start_ms"))
        per_window = per_window.withColumn("end_ms", F.col("start_ms") + size_ms)
        late = is_late(F.col("end_ms"), F.col("wm"))
        kept = per_window.where(~late)
        partial = kept.groupBy("start_ms", "end_ms", key).agg(F.count(F.lit(1)).alias("cnt"))
        # Partitioned by the hour the window ends in, so closing reads only the hours that
        # can close now instead of every partial written so far.
        (partial.withColumn("end_hour", F.floor((F.col("end_ms") - 1) / F.lit(_HOUR)))
         .write.mode("overwrite").partitionBy("end_hour").parquet(_folder(root, "partials", batch_id)))
        # Late clicks go to a side table instead of being lost.
        per_window.where(late).select(
            "seq", key, "ts_ms", F.timestamp_millis("start_ms").alias("window_start"),
            F.timestamp_millis("end_ms").alias("window_end"), "wm",
        ).write.mode("overwrite").parquet(_folder(root, "late", batch_id))

        high = marked.agg(F.max("ts_ms").alias("h")).first()["h"]  # of earlier batches too, by the leading row
        spark.createDataFrame([(high,)], "high BIGINT").write.mode("overwrite").parquet(
            _folder(root, "high", batch_id)
        )
        if high is None:
            return
        cur_wm = high - delay_ms - 1
        prev_wm = None if prev_high is None else prev_high - delay_ms - 1
        partials = spark.read.parquet(_folder(root, "partials")).where(F.col("batch_id") <= batch_id)
        closing = (F.col("end_ms") - 1 <= cur_wm) & (F.col("end_hour") <= cur_wm // _HOUR)
        if prev_wm is not None:
            closing = closing & (F.col("end_ms") - 1 > prev_wm) & (F.col("end_hour") >= prev_wm // _HOUR)
        closed = partials.where(closing).groupBy("start_ms", "end_ms", key).agg(F.sum("cnt").alias("cnt"))
        closed.select(
            F.timestamp_millis("start_ms").alias("window_start"), F.timestamp_millis("end_ms").alias("window_end"),
            key, F.col("cnt").cast("bigint").alias("cnt"),
        ).write.mode("overwrite").parquet(_folder(root, "closed", batch_id))
    finally:
        marked.unpersist()


def start_exact_closed_windows(clicks: DataFrame, root: str, checkpoint: str, key: str, size_ms: int,
                               slide_ms: int | None, delay_ms: int) -> StreamingQuery:
    """Start the stream; closed windows accumulate in ``<root>/closed``."""
    slide = slide_ms or size_ms
    if size_ms % slide:
        raise ValueError("the window size must be a multiple of the slide")
    seen = SeenClicks(clicks.sparkSession, _folder(root, "seen"))

    def run(batch: DataFrame, batch_id: int) -> None:
        # Kept, as the memory of seen clicks looks at the batch twice: the source is read once, and only what is needed.
        clicks = batch.select("seq", "ts_ms", key).persist()
        try:
            with seen.new_clicks(batch_id, clicks) as new:
                close_windows_batch(new, batch_id, root, key, size_ms, slide, delay_ms)
        finally:
            clicks.unpersist()

    return (clicks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
            .trigger(availableNow=True).start())


def closed_windows(spark, root: str) -> DataFrame:
    """Every window closed so far, each once."""
    return spark.read.parquet(_folder(root, "closed")).drop("batch_id")


def late_clicks(spark, root: str) -> DataFrame:
    """Clicks that arrived after their window had closed, with the watermark they met."""
    return spark.read.parquet(_folder(root, "late")).drop("batch_id")


def merged_counts(spark, root: str, key: str) -> DataFrame:
    """Closed-window counts with the late clicks merged back in by ``(window, key)``.

    Both inputs are per-batch tables rewritten on replay, so the merge is idempotent.
    """
    closed = closed_windows(spark, root).select("window_start", "window_end", key, "cnt")
    late = late_clicks(spark, root).groupBy("window_start", "window_end", key).agg(F.count(F.lit(1)).alias("cnt"))
    return closed.unionByName(late).groupBy("window_start", "window_end", key).agg(
        F.sum("cnt").cast("bigint").alias("cnt")
    )
