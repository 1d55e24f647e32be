"""Windowed click analytics: URL view counts, rankings, per-user and unique-visitor
counts over tumbling, sliding, cumulating and session windows.

Clicks are click-log rows, one per distinct ``seq`` (redeliveries dropped). All clicks
count and every window is final: these are the batch (complete-history) forms; the
watermarked streaming forms live in ``tidemark.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import bottom_up_ranking, top_n
from tidemark.operators.series import unbroken_series, with_mean_before
from tidemark.operators.windows import (
    assign_sessions,
    cumulate_aggregate,
    window_aggregate,
)
from tidemark.functions.time import ms_to_ts
from tidemark.sources.clicks import distinct_clicks, with_event_time
from tidemark.sources.tables import read_table

SECOND = 1000


def _clicks(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return with_event_time(distinct_clicks(read_table(spark, data_dir, "click_log"), *cols, "ts_ms"))


# ---------------------------------------------------------------- URL view counts

def url_view_counts(clicks: DataFrame, size_ms: int = 10 * SECOND, slide_ms: int = 5 * SECOND) -> DataFrame:
    """Views per URL per sliding window: ``url, cnt, window_start, window_end``."""
    counted = window_aggregate(
        clicks.where(F.col("url").isNotNull()), "ts", size_ms, slide_ms, ["url"], [F.count(F.lit(1)).alias("cnt")]
    )
    return counted.select("url", "cnt", "window_start", "window_end")


def sliding_url_view_count(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND,
                           slide_ms: int = 5 * SECOND) -> DataFrame:
    """URL view-count records for 10-second windows sliding every 5 seconds."""
    return url_view_counts(_clicks(spark, data_dir, "url"), size_ms, slide_ms)


def top_urls(counts: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` most-viewed URLs of every window, ties broken by URL."""
    ranked = top_n(counts, ["window_start"], "cnt", "url", n)
    return ranked.select("window_start", "window_end", "rank", "url", "cnt")


def sliding_top_urls(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The two hottest URLs of the last 10 seconds, every 5 seconds (the flagship job)."""
    return top_urls(sliding_url_view_count(spark, data_dir), n)


def sliding_url_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL of each sliding window, ranked by ascending view count."""
    ranked = bottom_up_ranking(sliding_url_view_count(spark, data_dir), ["window_start"], "cnt", "url")
    return ranked.select("window_start", "window_end", "rank", "url", "cnt")


def tumble_url_pv_timer(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND) -> DataFrame:
    """Views per URL per tumbling window (the timer-driven window's report rows)."""
    counted = window_aggregate(
        _clicks(spark, data_dir, "url").where(F.col("url").isNotNull()),
        "ts", size_ms, None, ["url"], [F.count(F.lit(1)).alias("cnt")],
    )
    return counted.select("url", "window_start", "window_end", "cnt")


# ---------------------------------------------------------------- per-user window counts

def user_window_counts(clicks: DataFrame, size_ms: int, slide_ms: int | None, with_url_cnt: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("cnt")]
    if with_url_cnt:
        aggs.append(F.count("url").alias("url_cnt"))
    return window_aggregate(clicks.where(F.col("user_name").isNotNull()), "ts", size_ms, slide_ms, ["user_name"], aggs)


def tumble_user_count(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND) -> DataFrame:
    """Clicks (and clicks with a URL) per user per 10-second tumbling window."""
    return user_window_counts(_clicks(spark, data_dir, "user_name", "url"), size_ms, None, True)


def sliding_user_count(spark: SparkSession, data_dir: str, size_ms: int = 5 * SECOND,
                       slide_ms: int = 1 * SECOND) -> DataFrame:
    """Clicks per user in 5-second windows sliding every second."""
    return user_window_counts(_clicks(spark, data_dir, "user_name"), size_ms, slide_ms, False)


def cumulate_user_count(spark: SparkSession, data_dir: str, step_ms: int = 30 * 60 * SECOND,
                        max_ms: int = 60 * 60 * SECOND) -> DataFrame:
    """Clicks per user in cumulating windows: hourly periods growing by 30 minutes."""
    clicks = _clicks(spark, data_dir, "user_name").where(F.col("user_name").isNotNull())
    counted = cumulate_aggregate(clicks, "ts_ms", step_ms, max_ms, ["user_name"], [F.count(F.lit(1)).alias("cnt")])
    return counted.select("window_start", "window_end", "user_name", "cnt")


# ---------------------------------------------------------------- unique visitors

def visitors_per_window(clicks: DataFrame, size_ms: int, slide_ms: int | None) -> DataFrame:
    """``pv`` and exact ``uv`` per window, as two aggregations (per user, then per window).

    Grouping twice keeps the distinct count exact while every step is a mergeable
    partial aggregate; no window ever holds its user set in one buffer.
    """
    per_user = window_aggregate(
        clicks.where(F.col("user_name").isNotNull()), "ts", size_ms, slide_ms, ["user_name"],
        [F.count(F.lit(1)).alias("pv")],
    )
    return per_user.groupBy("window_start", "window_end").agg(
        F.sum("pv").alias("pv"), F.count(F.lit(1)).alias("uv")
    )


def visitors_per_sliding_window(clicks: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """``pv`` and exact ``uv`` per sliding window, without repeating the clicks for every window they lie in.

    Time is cut into steps of one slide. A user's step adds the user to those of its windows that the user's step
    before does not lie in. Only the counts of each step, no longer the users, are then repeated per window.
    """
    if size_ms % slide_ms:
        return visitors_per_window(clicks, size_ms, slide_ms)
    windows = size_ms // slide_ms
    step = F.floor(F.col("ts_ms") / F.lit(slide_ms))
    steps = clicks.where("user_name is not null and ts_ms is not null").groupBy("user_name", step.alias("step")).agg(F.count(F.lit(1)).alias("pv"))
    since = F.col("step") - F.lag("step").over(Window.partitionBy("user_name").orderBy("step"))
    counts = steps.withColumn("joined", F.least(since, F.lit(windows))).groupBy("step", "joined").agg(
        F.sum("pv").alias("pv"), F.count(F.lit(1)).alias("users")
    )
    per_window = counts.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(windows - 1)))).groupBy((F.col("step") - F.col("back")).alias("start")).agg(
        F.sum("pv").alias("pv"), F.sum(F.when(F.col("back") < F.col("joined"), F.col("users")).otherwise(0)).alias("uv")
    )
    return per_window.select(
        ms_to_ts(F.col("start") * slide_ms).alias("window_start"), ms_to_ts(F.col("start") * slide_ms + size_ms).alias("window_end"), "pv", "uv"
    )


def tumble_unique_visitors(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND) -> DataFrame:
    """Exact distinct users (and their clicks) per 10-second tumbling window."""
    v = visitors_per_window(_clicks(spark, data_dir, "user_name"), size_ms, None)
    return v.select("window_start", "window_end", "uv", "pv")


def sliding_pv_per_uv(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND,
                      slide_ms: int = 2 * SECOND) -> DataFrame:
    """Page views per unique visitor in 10-second windows sliding every 2 seconds."""
    v = visitors_per_sliding_window(_clicks(spark, data_dir, "user_name"), size_ms, slide_ms)
    return v.select("window_start", "window_end", "pv", "uv", (F.col("pv") / F.col("uv")).alias("ratio"))


# ---------------------------------------------------------------- sessions

def user_sessions(deliveries: DataFrame, gap_ms: int) -> DataFrame:
    """Tag each click with its user's session (``session_start_ms``); redeliveries are dropped."""
    return assign_sessions(deliveries.where(F.col("user_name").isNotNull()), ["user_name"], "ts_ms", "seq", gap_ms,
                           distinct_rows=True)


def session_user_count(spark: SparkSession, data_dir: str, gap_ms: int = 2 * SECOND) -> DataFrame:
    """Per-user event-time sessions (gap 2 s, touching spans merge) and their click counts."""
    tagged = user_sessions(read_table(spark, data_dir, "click_log").select("seq", "user_name", "ts_ms"), gap_ms)
    return tagged.groupBy("user_name", "session_start_ms").agg(
        F.max("ts_ms").alias("_last"), F.count(F.lit(1)).alias("cnt")
    ).select(
        "user_name",
        ms_to_ts(F.col("session_start_ms")).alias("session_start"),
        ms_to_ts(F.col("_last") + gap_ms).alias("session_end"),
        "cnt",
    )


# ---------------------------------------------------------------- user-defined window aggregates

def window_url_set_aggregate(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND) -> DataFrame:
    """Per user and tumbling window: click count and the sorted set of distinct URLs.

    ``collect_set`` is a mergeable aggregate (partial sets are unioned), so the result
    does not depend on how the clicks are split across tasks.
    """
    clicks = _clicks(spark, data_dir, "user_name", "url").where(F.col("user_name").isNotNull())
    agg = window_aggregate(
        clicks, "ts", size_ms, None, ["user_name"],
        [F.count(F.lit(1)).alias("cnt"), F.array_sort(F.collect_set("url")).alias("urls")],
    )
    return agg.select(
        "window_start", "window_end", "user_name", "cnt", F.size("urls").cast("int").alias("url_cnt"), "urls"
    )


def window_process_summary(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND) -> DataFrame:
    """Per user and tumbling window, a summary of the window's full ordered contents.

    The contents are gathered as ``(ts_ms, seq, url)`` structs and sorted, which keeps
    NULL URLs in place; ``path`` is the URL list in event-time order.
    """
    clicks = _clicks(spark, data_dir, "user_name", "url").where(F.col("user_name").isNotNull())
    agg = window_aggregate(
        clicks, "ts", size_ms, None, ["user_name"],
        [F.count(F.lit(1)).alias("cnt"),
         F.array_sort(F.collect_list(F.struct("ts_ms", "seq", "url"))).alias("_rows")],
    )
    return agg.select(
        "user_name", "window_start", "window_end", "cnt",
        F.col("_rows")[0]["seq"].alias("first_seq"),
        F.element_at("_rows", -1)["seq"].alias("last_seq"),
        F.transform("_rows", lambda r: r["url"]).alias("path"),
    )


def minute_traffic_drops(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Clicks per minute without gaps, and whether they fell below half the mean of the ``minutes`` before."""
    clicks = distinct_clicks(read_table(spark, data_dir, "click_log"), "ts_ms")
    per_minute = clicks.groupBy(F.floor(F.col("ts_ms") / F.lit(60 * SECOND)).alias("minute")).agg(F.count(F.lit(1)).alias("pv"))
    series = with_mean_before(unbroken_series(per_minute, "minute", "pv"), "minute", "pv", minutes)
    return series.select(
        ms_to_ts(F.col("minute") * (60 * SECOND)).alias("minute_start"), "pv", "baseline",
        F.coalesce(F.col("pv") < F.col("baseline") / 2, F.lit(False)).alias("dropped"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DISTINCT_CLICKS = "SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log"


def _floor(x: str, step: int) -> str:
    return f"({x} - ((({x} % {step}) + {step}) % {step}))"


SLIDING_URL_VIEW_COUNT_SQL = f"""
WITH c AS ({_DISTINCT_CLICKS} WHERE url IS NOT NULL),
w AS (SELECT url, {_floor('ts_ms', 5000)} - k * 5000 AS s FROM c, range(0, 2) t(k))
SELECT url, count(*) AS cnt, make_timestamp(s * 1000) AS window_start,
       make_timestamp((s + 10000) * 1000) AS window_end
FROM w GROUP BY s, url
"""

SLIDING_TOP_URLS_SQL = f"""
WITH v AS ({SLIDING_URL_VIEW_COUNT_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rn FROM v)
SELECT window_start, window_end, CAST(rn AS INTEGER) AS rank, url, cnt FROM r WHERE rn <= 2
"""

SLIDING_URL_RANKING_SQL = f"""
WITH v AS ({SLIDING_URL_VIEW_COUNT_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt, url) AS rn FROM v)
SELECT window_start, window_end, CAST(rn AS INTEGER) AS rank, url, cnt FROM r
"""

TUMBLE_URL_PV_SQL = f"""
WITH c AS ({_DISTINCT_CLICKS} WHERE url IS NOT NULL)
SELECT url, make_timestamp({_floor('ts_ms', 10000)} * 1000) AS window_start,
       make_timestamp(({_floor('ts_ms', 10000)} + 10000) * 1000) AS window_end, count(*) AS cnt
FROM c GROUP BY ALL
"""

TUMBLE_USER_COUNT_SQL = f"""
WITH c AS ({_DISTINCT_CLICKS} WHERE user_name IS NOT NULL)
SELECT make_timestamp({_floor('ts_ms', 10000)} * 1000) AS window_start,
       make_timestamp(({_floor('ts_ms', 10000)} + 10000) * 1000) AS window_end,
       user_name, count(*) AS cnt, count(url) AS url_cnt
FROM c GROUP BY ALL
"""

SLIDING_USER_COUNT_SQL = f"""
WITH c AS ({_DISTINCT_CLICKS} WHERE user_name IS NOT NULL),
w AS (SELECT user_name, {_floor('ts_ms', 1000)} - k * 1000 AS s FROM c, range(0, 5) t(k))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
       user_name, count(*) AS cnt
FROM w GROUP BY s, user_name
"""

CUMULATE_USER_COUNT_SQL = f"""
WITH c AS ({_DISTINCT_CLICKS} WHERE user_name IS NOT NULL),
p AS (SELECT user_name, ts_ms, {_floor('ts_ms', 3600000)} AS p FROM c),
w AS (SELECT user_name, p, p + k * 1800000 AS e FROM p, range(1, 3) t(k) WHERE p + k * 1800000 > ts_ms)
SELECT make_timestamp(p * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       user_name, count(*) AS cnt
FROM w GROUP BY p, e, user_name
"""

TUMBLE_UNIQUE_VISITORS_SQL = f"""
WITH c AS ({_DISTINCT_CLICKS} WHERE user_name IS NOT NULL)
SELECT make_timestamp({_floor('ts_ms', 10000)} * 1000) AS window_start,
       make_timestamp(({_floor('ts_ms', 10000)} + 10000) * 1000) AS window_end,
       count(DISTINCT user_name) AS uv, count(*) AS pv
FROM c GROUP BY ALL
"""

SLIDING_PV_PER_UV_SQL = f"""
WITH c AS ({_DISTINCT_CLICKS} WHERE user_name IS NOT NULL),
w AS (SELECT user_name, {_floor('ts_ms', 2000)} - k * 2000 AS s FROM c, range(0, 5) t(k))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       count(*) AS pv, count(DISTINCT user_name) AS uv,
       CAST(count(*) AS DOUBLE) / count(DISTINCT user_name) AS ratio
FROM w GROUP BY s
"""

SESSION_USER_COUNT_SQL = f"""
WITH c AS ({_DISTINCT_CLICKS} WHERE user_name IS NOT NULL),
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev FROM c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 2000 THEN 1 ELSE 0 END)
          OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT user_name, make_timestamp(min(ts_ms) * 1000) AS session_start,
       make_timestamp((max(ts_ms) + 2000) * 1000) AS session_end, count(*) AS cnt
FROM s GROUP BY user_name, sid
"""

WINDOW_URL_SET_AGGREGATE_SQL = f"""
WITH c AS ({_DISTINCT_CLICKS} WHERE user_name IS NOT NULL),
g AS (SELECT {_floor('ts_ms', 10000)} AS s, user_name, count(*) AS cnt,
             coalesce(list_sort(list(DISTINCT url) FILTER (WHERE url IS NOT NULL)), []::VARCHAR[]) AS urls
      FROM c GROUP BY ALL)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       user_name, cnt, CAST(len(urls) AS INTEGER) AS url_cnt, urls
FROM g
"""

WINDOW_PROCESS_SUMMARY_SQL = f"""
WITH c AS ({_DISTINCT_CLICKS} WHERE user_name IS NOT NULL)
SELECT user_name, make_timestamp({_floor('ts_ms', 10000)} * 1000) AS window_start,
       make_timestamp(({_floor('ts_ms', 10000)} + 10000) * 1000) AS window_end, count(*) AS cnt,
       first(seq ORDER BY ts_ms, seq) AS first_seq, last(seq ORDER BY ts_ms, seq) AS last_seq,
       list(url ORDER BY ts_ms, seq) AS path
FROM c GROUP BY ALL
"""

MINUTE_TRAFFIC_DROPS_SQL = """
WITH c AS (SELECT ts_ms // 60000 - CASE WHEN ts_ms % 60000 < 0 THEN 1 ELSE 0 END AS m
           FROM (SELECT DISTINCT seq, ts_ms FROM click_log)),
s AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM c),
p AS (SELECT s.m, count(c.m) AS pv FROM s LEFT JOIN c ON s.m = c.m GROUP BY s.m),
b AS (SELECT m, pv, avg(pv) OVER (ORDER BY m ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS baseline FROM p)
SELECT make_timestamp(m * 60000000) AS minute_start, pv, baseline, coalesce(pv < baseline / 2, false) AS dropped FROM b
"""
