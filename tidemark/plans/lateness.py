"""Watermarks, late data and closed-window emission over the click log.

These are the complete-history definitions of the streaming behaviour: clicks arrive
in ``seq`` order, each meets the watermark of everything before it, and a window
accepts a click only while ``window_end - 1 ms + grace`` is above that watermark.
The Structured Streaming jobs in ``tidemark.streaming`` reproduce them with
``withWatermark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import floor_ms, ms_to_ts
from tidemark.operators.watermark import final_watermark_frame, is_late, with_watermark_at_arrival
from tidemark.sources.clicks import distinct_clicks
from tidemark.sources.tables import read_table

SECOND = 1000


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_clicks(read_table(spark, data_dir, "click_log"), "user_name", "url", "ts_ms")


def _closed_only(counts: DataFrame, clicks: DataFrame, delay_ms: int) -> DataFrame:
    """Keep windows closed by the final watermark (end - 1 ms at or below it).

    The final watermark is a one-row aggregate (a global aggregate always yields exactly
    one row), so broadcasting it is bounded; it is attached by an equi-join on a constant.
    """
    final = final_watermark_frame(clicks, "ts_ms", delay_ms).withColumn("_one", F.lit(1))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(final), on="_one", how="inner")
        .where(F.col("_end_ms") - 1 <= F.col("final_wm"))
        .drop("final_wm", "_one")
    )


def watermark_lag_audit(spark: SparkSession, data_dir: str, delay_ms: int = 0) -> DataFrame:
    """Each click's event time beside the watermark current at its arrival."""
    log = read_table(spark, data_dir, "click_log").select("seq", "ts_ms")
    audited = with_watermark_at_arrival(log, delay_ms=delay_ms, distinct_rows=True)
    return audited.select(
        "seq", "ts_ms", "wm", (F.col("wm") - F.col("ts_ms")).alias("lag_ms"),
        F.coalesce(F.col("ts_ms") <= F.col("wm"), F.lit(False)).alias("behind"),
    )


def _tumble_tagged(clicks: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    tagged = with_watermark_at_arrival(clicks, delay_ms=delay_ms)
    return tagged.withColumn("_start_ms", floor_ms(F.col("ts_ms"), size_ms)).withColumn(
        "_end_ms", F.col("_start_ms") + size_ms
    )


def late_click_side_output(spark: SparkSession, data_dir: str, delay_ms: int = 5 * SECOND,
                           size_ms: int = 10 * SECOND, grace_ms: int = 0) -> DataFrame:
    """Clicks that arrived after their tumbling window had closed, with the watermark they met."""
    tagged = _tumble_tagged(_clicks(spark, data_dir), size_ms, delay_ms)
    late = tagged.where(is_late(F.col("_end_ms"), F.col("wm"), grace_ms))
    return late.select("seq", "user_name", "url", "ts_ms", ms_to_ts(F.col("_start_ms")).alias("window_start"), "wm")


def on_time_and_late(clicks: DataFrame, size_ms: int, delay_ms: int, grace_ms: int = 0) -> DataFrame:
    """Tag clicks with their tumbling window and ``late``."""
    tagged = _tumble_tagged(clicks, size_ms, delay_ms)
    return tagged.withColumn("late", is_late(F.col("_end_ms"), F.col("wm"), grace_ms))


def allowed_lateness_count(spark: SparkSession, data_dir: str, delay_ms: int = 5 * SECOND,
                           size_ms: int = 10 * SECOND, grace_ms: int = 2 * SECOND) -> DataFrame:
    """Clicks per user and tumbling window, accepting corrections within the grace period."""
    tagged = on_time_and_late(_clicks(spark, data_dir), size_ms, delay_ms, grace_ms)
    counted = tagged.where(F.col("user_name").isNotNull() & ~F.col("late"))
    counts = counted.groupBy("_start_ms", "user_name").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        ms_to_ts(F.col("_start_ms")).alias("window_start"), ms_to_ts(F.col("_start_ms") + size_ms).alias("window_end"),
        "user_name", "cnt",
    )


def watermarked_tumble_user_count(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND,
                                  delay_ms: int = 5 * SECOND) -> DataFrame:
    """Closed 10-second windows of clicks per user under a 5-second disorder watermark, which all clicks move on."""
    clicks = _clicks(spark, data_dir)
    tagged = on_time_and_late(clicks, size_ms, delay_ms)
    counts = tagged.where(F.col("user_name").isNotNull() & ~F.col("late")).groupBy("_start_ms", "_end_ms", "user_name").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    closed = _closed_only(counts, clicks, delay_ms)
    return closed.select(
        ms_to_ts(F.col("_start_ms")).alias("window_start"), ms_to_ts(F.col("_end_ms")).alias("window_end"),
        "user_name", "cnt",
    )


def window_count_upsert_late(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND,
                             delay_ms: int = 5 * SECOND) -> DataFrame:
    """Window counts per user after late clicks were merged back in by key.

    On-time clicks are counted when their window closes; late ones are counted in a
    side table; the merge adds the side counts to the window table by
    ``(window, user_name)``, so totals end exact.
    """
    tagged = on_time_and_late(_clicks(spark, data_dir), size_ms, delay_ms).where(F.col("user_name").isNotNull())
    key = ["_start_ms", "user_name"]
    main = tagged.where(~F.col("late")).groupBy(*key).agg(F.count(F.lit(1)).alias("cnt"))
    side = tagged.where(F.col("late")).groupBy(*key).agg(F.count(F.lit(1)).alias("cnt"))
    merged = merge_counts(main, side, key)
    return merged.select(
        ms_to_ts(F.col("_start_ms")).alias("window_start"), ms_to_ts(F.col("_start_ms") + size_ms).alias("window_end"),
        "user_name", "cnt",
    )


def merge_counts(target: DataFrame, updates: DataFrame, key: list[str], cnt: str = "cnt") -> DataFrame:
    """Upsert count rows: a key's counts are added; new keys are inserted."""
    return target.unionByName(updates).groupBy(*key).agg(F.sum(cnt).alias(cnt))


def streaming_sliding_url_restart(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND,
                                  slide_ms: int = 5 * SECOND, delay_ms: int = 5 * SECOND) -> DataFrame:
    """The closed sliding URL windows a watermarked stream appends, whatever its restarts."""
    clicks = _clicks(spark, data_dir)
    tagged = with_watermark_at_arrival(clicks, delay_ms=delay_ms).where(F.col("url").isNotNull())
    w = F.window(ms_to_ts(F.col("ts_ms")), f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    per_window = tagged.select("url", "wm", w.alias("w")).select(
        "url", "wm",
        F.unix_millis(F.col("w.start")).alias("_start_ms"), F.unix_millis(F.col("w.end")).alias("_end_ms"),
    )
    kept = per_window.where(~is_late(F.col("_end_ms"), F.col("wm")))
    counts = kept.groupBy("_start_ms", "_end_ms", "url").agg(F.count(F.lit(1)).alias("cnt"))
    closed = _closed_only(counts, clicks, delay_ms)
    return closed.select(
        ms_to_ts(F.col("_start_ms")).alias("window_start"), ms_to_ts(F.col("_end_ms")).alias("window_end"),
        "url", "cnt",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _wm_sql(delay: int = 0) -> str:
    return f"""SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      - {delay} - 1 AS wm
               FROM (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log)"""


def _start(x: str = "ts_ms", step: int = 10000) -> str:
    return f"({x} - ((({x} % {step}) + {step}) % {step}))"


WATERMARK_LAG_AUDIT_SQL = f"""
SELECT seq, ts_ms, wm, wm - ts_ms AS lag_ms, coalesce(ts_ms <= wm, false) AS behind FROM ({_wm_sql()})
"""

LATE_CLICK_SIDE_OUTPUT_SQL = f"""
SELECT seq, user_name, url, ts_ms, make_timestamp({_start()} * 1000) AS window_start, wm
FROM ({_wm_sql(5000)}) WHERE wm IS NOT NULL AND {_start()} + 10000 - 1 <= wm
"""

ALLOWED_LATENESS_COUNT_SQL = f"""
SELECT make_timestamp({_start()} * 1000) AS window_start, make_timestamp(({_start()} + 10000) * 1000) AS window_end,
       user_name, count(*) AS cnt
FROM ({_wm_sql(5000)})
WHERE user_name IS NOT NULL AND (wm IS NULL OR {_start()} + 10000 - 1 + 2000 > wm) GROUP BY ALL
"""

WATERMARKED_TUMBLE_USER_COUNT_SQL = f"""
WITH t AS ({_wm_sql(5000)}),
f AS (SELECT max(ts_ms) - 5000 - 1 AS fwm FROM t)
SELECT make_timestamp({_start()} * 1000) AS window_start, make_timestamp(({_start()} + 10000) * 1000) AS window_end,
       user_name, count(*) AS cnt
FROM t, f WHERE user_name IS NOT NULL AND (wm IS NULL OR {_start()} + 10000 - 1 > wm) AND {_start()} + 10000 - 1 <= fwm GROUP BY ALL
"""

WINDOW_COUNT_UPSERT_LATE_SQL = f"""
SELECT make_timestamp({_start()} * 1000) AS window_start, make_timestamp(({_start()} + 10000) * 1000) AS window_end,
       user_name, count(*) AS cnt
FROM (SELECT DISTINCT seq, user_name, ts_ms FROM click_log WHERE user_name IS NOT NULL) GROUP BY ALL
"""

STREAMING_SLIDING_URL_RESTART_SQL = f"""
WITH t AS ({_wm_sql(5000)}),
f AS (SELECT max(ts_ms) - 5000 - 1 AS fwm FROM t),
w AS (SELECT url, wm, {_start('ts_ms', 5000)} - k * 5000 AS s FROM t, range(0, 2) r(k))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end, url, count(*) AS cnt
FROM w, f WHERE url IS NOT NULL AND (wm IS NULL OR s + 10000 - 1 > wm) AND s + 10000 - 1 <= fwm GROUP BY ALL
"""
