"""Approximate click statistics with stated error bounds: distinct users per hour,
heavy-hitter URLs per day and arrival-delay percentiles per hour.

All sketches are Spark's mergeable aggregates (HyperLogLog++ and the Greenwald-Khanna
percentile digest), so they are computed partially in every task and merged.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import MS_PER_HOUR, floor_ms, ms_to_ts, utc_day
from tidemark.sources.clicks import distinct_clicks
from tidemark.sources.tables import read_table


def approx_hourly_uv(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct users per UTC hour of event time (HyperLogLog++, ~2% error).

    Redelivered copies cannot change a distinct count, so no deduplication shuffle
    is needed before the sketch.
    """
    log = read_table(spark, data_dir, "click_log").where(F.col("user_name").isNotNull())
    hour = floor_ms(F.col("ts_ms"), MS_PER_HOUR)
    return log.groupBy(hour.alias("_h")).agg(F.approx_count_distinct("user_name", rsd).alias("uv_est")).select(
        ms_to_ts(F.col("_h")).alias("hour_start"), "uv_est"
    )


def approx_daily_heavy_urls(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Per UTC day, the URLs with at least ``phi`` of the day's views.

    Per ``(day, url)`` counts are exact mergeable aggregates (map-side combined), so the
    reported counts meet any error bound with zero error; the day totals are a second,
    tiny aggregate joined back by day.
    """
    clicks = distinct_clicks(read_table(spark, data_dir, "click_log"), "url", "ts_ms").where(
        F.col("url").isNotNull()
    )
    per_url = clicks.groupBy(utc_day(F.col("ts_ms")).alias("day"), "url").agg(F.count(F.lit(1)).alias("est_cnt"))
    totals = per_url.groupBy("day").agg(F.sum("est_cnt").alias("_n"))
    share = F.lit(Decimal(str(phi)))  # exact decimal threshold: no float rounding at the boundary
    return per_url.join(totals, "day").where(F.col("est_cnt") >= share * F.col("_n")).select(
        "day", "url", "est_cnt"
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC arrival hour: exact click count and approximate p50/p90/p99 arrival delay.

    ``percentile_approx`` with ``accuracy`` 10 000 has a rank error of at most 1/10 000.
    """
    clicks = distinct_clicks(read_table(spark, data_dir, "click_log"), "ts_ms", "arrival_ms")
    delay = (F.col("arrival_ms") - F.col("ts_ms")).alias("delay")
    hour = floor_ms(F.col("arrival_ms"), MS_PER_HOUR).alias("_h")
    agg = clicks.select(hour, delay).groupBy("_h").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        ms_to_ts(F.col("_h")).alias("hour_start"), "n",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"),
    )


APPROX_DAILY_HEAVY_URLS_SQL = """
WITH c AS (SELECT DISTINCT seq, url, ts_ms FROM click_log WHERE url IS NOT NULL),
g AS (SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, url, count(*) AS est_cnt FROM c GROUP BY ALL),
t AS (SELECT day, sum(est_cnt) AS n FROM g GROUP BY day)
SELECT g.day, g.url, g.est_cnt FROM g JOIN t USING (day) WHERE g.est_cnt >= 0.01 * t.n
"""
