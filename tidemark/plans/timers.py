"""Timer-driven click reports, in their complete-history (batch) form.

A keyed timer fires once per distinct ``(key, time)``; the batch form of a timer job
is therefore a distinct set of timer rows plus whatever the timer reads. Streaming
forms with real event-time timers live in ``tidemark.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.buckets import BUCKET, BUCKET_ROWS, TASK_ROWS, with_row_bucket
from tidemark.operators.scan import Running, keyed_scan
from tidemark.sources.clicks import distinct_clicks
from tidemark.sources.tables import read_table



def _user_clicks(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    clicks = distinct_clicks(read_table(spark, data_dir, "click_log"), "user_name", *cols)
    return clicks.where(F.col("user_name").isNotNull())


def count_upto_timers(deliveries: DataFrame, delay_ms: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """For every distinct ``(user_name, ts_ms + delay)`` timer, the user's clicks up to it.

    ``deliveries`` may still hold redelivered copies (same ``seq``). Each delivery gives a
    click and a timer, which are merged in time order (clicks before timers at equal times,
    since ``<=`` counts), and a skew-safe running sum gives each timer its count. The scan
    drops copies of both inside its own shuffle, so clicks are not grouped before it. No
    per-timer range join. A delivery makes two rows, so a task takes half as many deliveries.
    """
    events = deliveries.select("user_name", F.stack(
        F.lit(2), F.col("ts_ms"), F.lit(0), F.col("seq"), F.col("ts_ms") + delay_ms, F.lit(1), F.lit(None),
    ).alias("t", "kind", "seq"))
    scanned = keyed_scan(
        with_row_bucket(events, ["user_name"], "t", bucket_rows), ["user_name"], ["t", "kind"], F.col(BUCKET),
        [Running("pv", "sum", F.col("seq").isNotNull().cast("bigint"))], distinct_rows=True, task_rows=TASK_ROWS // 2,
    )
    return scanned.where(F.col("kind") == 1).select("user_name", F.col("t").alias("timer_ms"), "pv")


def periodic_user_pv(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Ten seconds of event time after each click, that user's lifetime click count so far."""
    log = read_table(spark, data_dir, "click_log").select("seq", "user_name", "ts_ms")
    return count_upto_timers(log.where(F.col("user_name").isNotNull()), delay_ms)


def event_time_timers(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """An ``arrival`` row per click and a ``fired`` row per distinct per-user timer."""
    clicks = _user_clicks(spark, data_dir, "ts_ms")
    arrivals = clicks.select(F.lit("arrival").alias("kind"), "user_name", "seq", F.col("ts_ms").alias("time_ms"))
    fired = clicks.select("user_name", (F.col("ts_ms") + delay_ms).alias("time_ms")).distinct().select(
        F.lit("fired").alias("kind"), "user_name", F.lit(None).cast("bigint").alias("seq"), "time_ms"
    )
    return arrivals.unionByName(fired)


def processing_time_followups(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """One follow-up per user and processing time ``arrival_ms + delay``, with its clicks."""
    clicks = _user_clicks(spark, data_dir, "arrival_ms")
    return clicks.groupBy("user_name", (F.col("arrival_ms") + delay_ms).alias("fire_ms")).agg(
        F.count(F.lit(1)).alias("clicks")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_USER_CLICKS = "SELECT DISTINCT seq, user_name, ts_ms, arrival_ms FROM click_log WHERE user_name IS NOT NULL"

PERIODIC_USER_PV_SQL = f"""
WITH c AS ({_USER_CLICKS}), t AS (SELECT DISTINCT user_name, ts_ms + 10000 AS timer_ms FROM c)
SELECT t.user_name, t.timer_ms, count(*) AS pv
FROM t JOIN c ON c.user_name = t.user_name AND c.ts_ms <= t.timer_ms GROUP BY ALL
"""

EVENT_TIME_TIMERS_SQL = f"""
WITH c AS ({_USER_CLICKS})
SELECT 'arrival' AS kind, user_name, seq, ts_ms AS time_ms FROM c
UNION ALL
SELECT DISTINCT 'fired', user_name, CAST(NULL AS BIGINT), ts_ms + 10000 FROM c
"""

PROCESSING_TIME_FOLLOWUPS_SQL = f"""
SELECT user_name, arrival_ms + 10000 AS fire_ms, count(*) AS clicks FROM ({_USER_CLICKS}) GROUP BY ALL
"""
