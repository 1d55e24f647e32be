"""Running (arrival-order) click aggregates: per-user running counts, changelogs,
leaders, every-n averages, count windows, moving averages and idle-reset counters.

Arrival order is the ``seq`` column. Every per-user scan goes through
``tidemark.operators.scan`` so that a hot user (such as a shared guest account) is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.buckets import BUCKET, BUCKET_ROWS, with_row_bucket
from tidemark.operators.scan import Running, keyed_scan, position_in_runs, trailing_frame
from tidemark.sources.clicks import distinct_clicks
from tidemark.sources.tables import read_table

# Width of an arrival-order bucket, in sequence numbers: bounds the rows a single
# task sorts for one user, however many clicks the user has.
SEQ_BUCKET = 1 << 18


def seq_bucket(width: int = SEQ_BUCKET):
    return F.floor(F.col("seq") / F.lit(width))


def _user_clicks(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    clicks = distinct_clicks(read_table(spark, data_dir, "click_log"), "user_name", *cols)
    return clicks.where(F.col("user_name").isNotNull())


def _user_deliveries(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Click-log rows with a user, redeliveries still in: scans that take
    ``distinct_rows=True`` remove them inside their own partitioning."""
    log = read_table(spark, data_dir, "click_log").select("seq", "user_name", *cols)
    return log.where(F.col("user_name").isNotNull())


def with_running_pv(clicks: DataFrame, bucket_width: int = SEQ_BUCKET, distinct_rows: bool = False) -> DataFrame:
    """Add ``pv``: the user's clicks with ``seq`` at most this one's."""
    return keyed_scan(clicks, ["user_name"], ["seq"], seq_bucket(bucket_width), [Running("pv", "count")],
                      distinct_rows=distinct_rows)


def running_user_pv(spark: SparkSession, data_dir: str, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Each user's running click count after every click, in arrival order."""
    return with_running_pv(_user_deliveries(spark, data_dir), bucket_width, True).select("seq", "user_name", "pv")


def count_changelog(running: DataFrame, count: str = "pv") -> DataFrame:
    """Turn a running count into changelog rows: ``+I`` first, then ``-U`` old / ``+U`` new."""
    k = F.col(count)
    changes = F.when(k == 1, F.array(F.struct(F.lit("+I").alias("op"), k.alias("cnt")))).otherwise(
        F.array(
            F.struct(F.lit("-U").alias("op"), (k - 1).alias("cnt")),
            F.struct(F.lit("+U").alias("op"), k.alias("cnt")),
        )
    )
    return running.select("user_name", "seq", F.inline(changes))


def user_count_changelog(spark: SparkSession, data_dir: str, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """The updating click count per user as insert / retract / update rows."""
    return count_changelog(with_running_pv(_user_deliveries(spark, data_dir), bucket_width, True))


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final leader by click count; among equal counts the one that got there last.

    A user reaches its final count at its last click, so the leader is the top row by
    ``(count desc, last seq desc)`` of a per-user aggregate: one partial/final
    aggregation and a top-1, never a global ordered scan.
    """
    per_user = _user_clicks(spark, data_dir).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("seq").alias("reached_seq")
    )
    return per_user.orderBy(F.col("cnt").desc(), F.col("reached_seq").desc()).limit(1)


def user_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and clicks with a URL per user name; NULL names form one group."""
    clicks = distinct_clicks(read_table(spark, data_dir, "click_log"), "user_name", "url")
    return clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"), F.count("url").alias("url_cnt"))


def every_fifth_avg_ts(spark: SparkSession, data_dir: str, every: int = 5,
                       bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """On every fifth click of a user, the floored mean event time of all their clicks so far.

    The running sum is taken in DECIMAL(38,0) so that very active users cannot
    overflow BIGINT. The remainder goes before the division, which would round up.
    """
    clicks = _user_deliveries(spark, data_dir, "ts_ms")
    scanned = keyed_scan(
        clicks, ["user_name"], ["seq"], seq_bucket(bucket_width),
        [Running("n", "count"), Running("_sum", "sum", F.col("ts_ms").cast("decimal(38,0)"))],
        distinct_rows=True,
    )
    return scanned.where(F.col("n") % every == 0).select(
        "user_name", "n", "seq", F.expr("CAST((_sum - pmod(_sum, n)) / n AS BIGINT)").alias("avg_ts")
    )


def count_window_user(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2,
                      bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """On every ``slide``-th click of a user, summarise that user's last ``size`` clicks."""
    numbered = keyed_scan(
        _user_deliveries(spark, data_dir, "ts_ms"), ["user_name"], ["seq"], seq_bucket(bucket_width),
        [Running("n", "count")], distinct_rows=True,
    )
    framed = trailing_frame(
        numbered, ["user_name"], "n", size,
        {"cnt": lambda w: F.count(F.lit(1)).over(w), "max_ts_ms": lambda w: F.max("ts_ms").over(w)},
    )
    return framed.where(F.col("n") % slide == 0).select(
        "user_name", "n", F.col("seq").alias("last_seq"), F.col("cnt").cast("bigint").alias("cnt"), "max_ts_ms"
    )


def moving_avg_ts(spark: SparkSession, data_dir: str, preceding: int = 3,
                  bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Per click, the floored mean event time of the user's click and the three before it.

    Clicks are ordered per user by event time truncated to whole seconds, then by
    ``seq``. Positions come from a skew-safe scan in buckets of rows; the frame of
    four rows then runs inside bounded chunks.
    """
    clicks = _user_deliveries(spark, data_dir, "ts_ms").withColumn("_sec", F.floor(F.col("ts_ms") / 1000))
    numbered = keyed_scan(
        with_row_bucket(clicks, ["user_name"], "_sec", bucket_rows, cell=1), ["user_name"], ["_sec", "seq"], F.col(BUCKET),
        [Running("_pos", "count")], distinct_rows=True,
    )
    framed = trailing_frame(
        numbered, ["user_name"], "_pos", preceding + 1,
        {"_s": lambda w: F.sum("ts_ms").over(w), "_c": lambda w: F.count(F.lit(1)).over(w)},
    )
    return framed.select(
        "seq", "user_name", "ts_ms",
        ((F.col("_s") - F.pmod(F.col("_s"), F.col("_c"))) / F.col("_c")).cast("bigint").alias("avg_ts"),
    )


def idle_reset_visit_counter(spark: SparkSession, data_dir: str, ttl_ms: int = 10_000,
                             bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Per user, a visit counter that restarts after ``ttl_ms`` of arrival-time idleness.

    Gaps-and-islands: a run starts at a user's first click or when the arrival gap
    to the previous click is at least ``ttl_ms``; the counter is the position within
    the run.
    """
    clicks = _user_deliveries(spark, data_dir, "arrival_ms")
    runs = position_in_runs(
        clicks, ["user_name"], ["seq"], seq_bucket(bucket_width), "arrival_ms",
        lambda prev, cur: cur - prev >= ttl_ms, name="visits", distinct_rows=True,
    )
    return runs.select("seq", "user_name", "visits")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_USER_CLICKS = "SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_log WHERE user_name IS NOT NULL"

RUNNING_USER_PV_SQL = f"""
SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq) AS pv FROM ({_USER_CLICKS})
"""

USER_COUNT_CHANGELOG_SQL = f"""
WITH r AS (SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq) AS k FROM ({_USER_CLICKS}))
SELECT user_name, seq, '+I' AS op, k AS cnt FROM r WHERE k = 1
UNION ALL SELECT user_name, seq, '-U', k - 1 FROM r WHERE k > 1
UNION ALL SELECT user_name, seq, '+U', k FROM r WHERE k > 1
"""

MOST_ACTIVE_USER_SQL = f"""
SELECT user_name, count(*) AS cnt, max(seq) AS reached_seq FROM ({_USER_CLICKS})
GROUP BY user_name ORDER BY cnt DESC, reached_seq DESC LIMIT 1
"""

USER_GROUP_COUNT_SQL = """
SELECT user_name, count(*) AS cnt, count(url) AS url_cnt
FROM (SELECT DISTINCT seq, user_name, url FROM click_log) GROUP BY user_name
"""

EVERY_FIFTH_AVG_TS_SQL = f"""
WITH r AS (SELECT user_name, seq, count(*) OVER w AS n, sum(ts_ms) OVER w AS s
           FROM ({_USER_CLICKS}) WINDOW w AS (PARTITION BY user_name ORDER BY seq))
SELECT user_name, n, seq, CAST(s // n AS BIGINT) AS avg_ts FROM r WHERE n % 5 = 0
"""

COUNT_WINDOW_USER_SQL = f"""
WITH r AS (SELECT user_name, seq, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS n,
                  count(*) OVER w AS cnt, max(ts_ms) OVER w AS max_ts_ms
           FROM ({_USER_CLICKS})
           WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT user_name, n, seq AS last_seq, cnt, max_ts_ms FROM r WHERE n % 2 = 0
"""

MOVING_AVG_TS_SQL = f"""
WITH r AS (SELECT seq, user_name, ts_ms, sum(ts_ms) OVER w AS s, count(*) OVER w AS c
           FROM ({_USER_CLICKS})
           WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms // 1000, seq
                        ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT seq, user_name, ts_ms, CAST(s // c AS BIGINT) AS avg_ts FROM r
"""

IDLE_RESET_VISIT_COUNTER_SQL = f"""
WITH p AS (SELECT seq, user_name, arrival_ms,
                  lag(arrival_ms) OVER (PARTITION BY user_name ORDER BY seq) AS prev FROM ({_USER_CLICKS})),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR arrival_ms - prev >= 10000 THEN 1 ELSE 0 END)
          OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM p)
SELECT seq, user_name, count(*) OVER (PARTITION BY user_name, run ORDER BY seq) AS visits FROM g
"""
