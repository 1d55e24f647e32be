"""Click ETL and reports: redelivery removal, event-time columns, fan-out records,
daily activity, browsing sessions, hourly URL reports and raw CSV ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import MS_PER_HOUR, floor_ms, ms_to_ts, utc_day, utc_day_string
from tidemark.operators.buckets import BUCKET, BUCKET_ROWS, with_row_bucket
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import assign_sessions
from tidemark.session import new_run_folder
from tidemark.sources.clicks import accepted_clicks, distinct_clicks, parse_click_lines, rejected_lines
from tidemark.sources.escaped import write_escaped
from tidemark.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def dedup_redelivered_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per arrival sequence number; double clicks under new numbers stay."""
    return distinct_clicks(_log(spark, data_dir))


def event_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time truncated to whole seconds (``et_sec``) and with milliseconds (``et_ms``)."""
    clicks = distinct_clicks(_log(spark, data_dir), "user_name", "url", "ts_ms")
    return clicks.select(
        "seq", "user_name", "url", "ts_ms",
        F.timestamp_seconds(F.floor(F.col("ts_ms") / 1000)).alias("et_sec"),
        ms_to_ts(F.col("ts_ms")).alias("et_ms"),
    )


def event_string(user: F.Column, url: F.Column, ts_ms: F.Column) -> F.Column:
    """``Event{user='U', url='R', timestamp=T}`` with T as UTC ``yyyy-MM-dd HH:mm:ss.f``.

    The fraction is the milliseconds with trailing zeros removed, at least one digit.
    """
    frac = F.rtrim(F.lpad(F.pmod(ts_ms, F.lit(1000)).cast("string"), 3, "0"), F.lit("0"))
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    stamp = F.concat(F.date_format(ms_to_ts(ts_ms), "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac)
    return F.concat(
        F.lit("Event{user='"), F.coalesce(user, F.lit("null")), F.lit("', url='"),
        F.coalesce(url, F.lit("null")), F.lit("', timestamp="), stamp, F.lit("}"),
    )


def click_fanout(spark: SparkSession, data_dir: str, a: str = "Marry", b: str = "Bob") -> DataFrame:
    """One to three text records per click depending on who clicked, ending with its string form."""
    clicks = distinct_clicks(_log(spark, data_dir), "user_name", "url", "ts_ms")
    user = F.col("user_name")
    lead = (
        F.when(user == a, F.array(F.concat(user, F.lit("click:"), F.coalesce(F.col("url"), F.lit("null")))))
        .when(user == b, F.array(user, user))
        .otherwise(F.array().cast("array<string>"))
    )
    records = F.concat(lead, F.array(event_string(user, F.col("url"), F.col("ts_ms"))))
    return clicks.select("seq", F.posexplode(records).alias("ord", "text")).withColumn(
        "ord", (F.col("ord") + 1).cast("int")
    )


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: clicks, distinct URLs, first and last click times.

    Distinct URLs are counted in two mergeable steps (per user, day and URL, then per
    user and day) so a very active user never gathers its URL set in one task.
    """
    clicks = distinct_clicks(_log(spark, data_dir), "user_name", "url", "ts_ms").where(
        F.col("user_name").isNotNull()
    )
    per_url = clicks.groupBy("user_name", utc_day(F.col("ts_ms")).alias("day"), "url").agg(
        F.count(F.lit(1)).alias("c"), F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi")
    )
    return per_url.groupBy("user_name", "day").agg(
        F.sum("c").alias("clicks"), F.count("url").alias("distinct_urls"),
        F.min("lo").alias("first_ts_ms"), F.max("hi").alias("last_ts_ms"),
    )


def click_session_summary(spark: SparkSession, data_dir: str, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Per user browsing session (30 minutes of inactivity ends one): size, distinct URLs,
    entry and exit pages."""
    deliveries = _log(spark, data_dir).select("seq", "user_name", "url", "ts_ms").where(
        F.col("user_name").isNotNull()
    )
    tagged = assign_sessions(deliveries, ["user_name"], "ts_ms", "seq", gap_ms, distinct_rows=True)
    order = F.struct("ts_ms", "seq")
    per_url = tagged.groupBy("user_name", "session_start_ms", "url").agg(
        F.count(F.lit(1)).alias("c"), F.min(order).alias("lo"), F.max(order).alias("hi")
    )
    sessions = per_url.groupBy("user_name", "session_start_ms").agg(
        F.sum("c").alias("clicks"), F.count("url").alias("distinct_urls"),
        F.min_by("url", "lo").alias("entry_url"), F.max_by("url", "hi").alias("exit_url"),
        F.max("hi.ts_ms").alias("_last"),
    )
    return sessions.select(
        "user_name", ms_to_ts(F.col("session_start_ms")).alias("session_start"),
        ms_to_ts(F.col("_last") + gap_ms).alias("session_end"), "clicks", "distinct_urls", "entry_url", "exit_url",
    )


def hourly_url_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC hour, the top ten URLs by views with their exact unique visitors."""
    clicks = distinct_clicks(_log(spark, data_dir), "user_name", "url", "ts_ms").where(F.col("url").isNotNull())
    hour = floor_ms(F.col("ts_ms"), MS_PER_HOUR)
    per_user = clicks.groupBy(hour.alias("_h"), "url", "user_name").agg(F.count(F.lit(1)).alias("c"))
    per_url = per_user.groupBy("_h", "url").agg(F.sum("c").alias("pv"), F.count("user_name").alias("uv"))
    ranked = top_n(per_url, ["_h"], "pv", "url", k)
    return ranked.select(
        utc_day_string(F.col("_h")).alias("day"), ms_to_ts(F.col("_h")).alias("hour_start"), "rank", "url", "pv", "uv"
    )


def write_day_partitions(report: DataFrame, path: str) -> None:
    """Write a report partitioned by ``day``, replacing only the days present in it."""
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


# ---------------------------------------------------------------- raw CSV clicks

def click_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed clicks of the raw CSV lines (bad lines go to quarantine, see ``ingest_click_lines``)."""
    return accepted_clicks(parse_click_lines(read_table(spark, data_dir, "click_lines")))


def ingest_click_lines(lines: DataFrame, clicks_path: str, quarantine_path: str) -> dict[str, int]:
    """Parse raw lines once and write accepted and rejected rows to new folders; return both counts.

    The parsed lines are written once below the checkpoint folder (a single scan of the
    input), and the two outputs and the counts are read back from there.
    """
    spark = lines.sparkSession
    staged_path = new_run_folder(spark, "click-lines") + "/parsed"
    parse_click_lines(lines).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    accepted_clicks(staged).write.parquet(clicks_path)
    rejected_lines(staged).write.parquet(quarantine_path)
    counts = staged.groupBy("accepted").count().collect()
    by_flag = {bool(r["accepted"]): int(r["count"]) for r in counts}
    return {"accepted": by_flag.get(True, 0), "rejected": by_flag.get(False, 0)}


def click_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log (every delivered row) and the parsed CSV clicks as one click stream."""
    log = _log(spark, data_dir).select(F.lit("log").alias("source"), "user_name", "url", "ts_ms")
    csv = click_csv_ingest(spark, data_dir).select(F.lit("csv").alias("source"), "user_name", "url", "ts_ms")
    return log.unionByName(csv)


def click_text_export(spark: SparkSession, data_dir: str, files: int = 2) -> DataFrame:
    """The lines of a text export of the click log, read back from its files.

    ``read_escaped`` turns the lines into the same rows again.
    """
    path = new_run_folder(spark, "click-export")
    log = read_table(spark, data_dir, "click_log").select("seq", "user_name", "url", "ts_ms", "arrival_ms")
    write_escaped(log, path, files)
    return spark.read.text(path).withColumnRenamed("value", "line")


def click_csv_filter_insert(spark: SparkSession, data_dir: str, user: str = "Bob") -> DataFrame:
    """One user's parsed CSV clicks as ``(url, user_name)`` rows, ready to insert by name."""
    clicks = click_csv_ingest(spark, data_dir)
    return clicks.where(F.col("user_name") == F.lit(user)).select("url", "user_name")


def insert_user_clicks(spark: SparkSession, clicks: DataFrame, user: str, table: str, location: str) -> None:
    """Query a click view in SQL and append one user's rows to a headerless CSV table.

    The output table is declared ``(url, user_name)``; the insert matches columns by
    name, so the values land in the columns of the same name whatever their order.
    """
    clicks.createOrReplaceTempView("typed_clicks")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (url STRING, user_name STRING) USING csv "
        f"OPTIONS (header 'false') LOCATION '{location}'"
    )
    chosen = spark.sql("SELECT user_name, url FROM typed_clicks WHERE user_name = :user", args={"user": user})
    chosen.createOrReplaceTempView("chosen_clicks")
    spark.sql(f"INSERT INTO {table} BY NAME SELECT user_name, url FROM chosen_clicks")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLICKS = "SELECT DISTINCT seq, user_name, url, ts_ms, arrival_ms FROM click_log"

DEDUP_REDELIVERED_CLICKS_SQL = _CLICKS

EVENT_TIME_COLUMNS_SQL = f"""
SELECT seq, user_name, url, ts_ms, make_timestamp((ts_ms // 1000) * 1000000) AS et_sec,
       make_timestamp(ts_ms * 1000) AS et_ms
FROM ({_CLICKS})
"""

USER_DAILY_ACTIVITY_SQL = f"""
SELECT user_name, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS clicks,
       count(DISTINCT url) AS distinct_urls, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM ({_CLICKS}) WHERE user_name IS NOT NULL GROUP BY ALL
"""

CLICK_SESSION_SUMMARY_SQL = f"""
WITH c AS ({_CLICKS} WHERE user_name IS NOT NULL),
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev FROM c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END)
          OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT user_name, make_timestamp(min(ts_ms) * 1000) AS session_start,
       make_timestamp((max(ts_ms) + 1800000) * 1000) AS session_end, count(*) AS clicks,
       count(DISTINCT url) AS distinct_urls, first(url ORDER BY ts_ms, seq) AS entry_url,
       last(url ORDER BY ts_ms, seq) AS exit_url
FROM s GROUP BY user_name, sid
"""

HOURLY_URL_REPORT_SQL = f"""
WITH c AS ({_CLICKS} WHERE url IS NOT NULL),
g AS (SELECT ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS h, url, count(*) AS pv,
             count(DISTINCT user_name) AS uv FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY pv DESC, url) AS rn FROM g)
SELECT strftime(make_timestamp(h * 1000), '%Y-%m-%d') AS day, make_timestamp(h * 1000) AS hour_start,
       CAST(rn AS INTEGER) AS rank, url, pv, uv FROM r WHERE rn <= 10
"""

# Raw click lines: split on commas, third field trimmed of code points <= U+0020 must be
# an optional sign and ASCII digits within BIGINT range.
_PARSED_LINES = """
WITH s AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM click_lines),
t AS (SELECT *, regexp_replace(f[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS u,
             regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS r,
             regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS z FROM s)
SELECT file_name, line_no, u AS user_name, r AS url,
       CASE WHEN regexp_full_match(z, '[+-]?[0-9]+') THEN TRY_CAST(z AS BIGINT) END AS ts_ms FROM t
"""

CLICK_CSV_INGEST_SQL = f"""
SELECT file_name, line_no, user_name, url, ts_ms, make_timestamp(ts_ms * 1000) AS ts
FROM ({_PARSED_LINES}) WHERE ts_ms IS NOT NULL
"""

CLICK_SOURCES_UNION_SQL = f"""
SELECT 'log' AS source, user_name, url, ts_ms FROM click_log
UNION ALL SELECT 'csv', user_name, url, ts_ms FROM ({_PARSED_LINES}) WHERE ts_ms IS NOT NULL
"""

CLICK_CSV_FILTER_INSERT_SQL = f"""
SELECT url, user_name FROM ({_PARSED_LINES}) WHERE ts_ms IS NOT NULL AND user_name = 'Bob'
"""

CLICK_FANOUT_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log),
e AS (SELECT seq, user_name, url,
             'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
             || ''', timestamp=' || strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.'
             || coalesce(nullif(rtrim(lpad(CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0')
             || '}' AS ev
      FROM c)
SELECT seq, CAST(1 AS INTEGER) AS ord, user_name || 'click:' || coalesce(url, 'null') AS text FROM e WHERE user_name = 'Marry'
UNION ALL SELECT seq, 1, user_name FROM e WHERE user_name = 'Bob'
UNION ALL SELECT seq, 2, user_name FROM e WHERE user_name = 'Bob'
UNION ALL SELECT seq, CAST(CASE WHEN user_name = 'Marry' THEN 2 WHEN user_name = 'Bob' THEN 3 ELSE 1 END AS INTEGER), ev
FROM e
"""


def entry_page_bounce_rate(spark: SparkSession, data_dir: str, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Per entry page: browsing sessions that started there, how many were single-click
    visits (bounces), and the bounce rate.

    Sessions are those of ``click_session_summary``; sessions whose entry URL is NULL
    are not attributed to a page.
    """
    sessions = click_session_summary(spark, data_dir, gap_ms).where(F.col("entry_url").isNotNull())
    per_page = sessions.groupBy("entry_url").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(F.col("clicks") == 1, 1).otherwise(0)).cast("bigint").alias("bounces"),
    )
    return per_page.withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))


ENTRY_PAGE_BOUNCE_RATE_SQL = f"""
WITH s AS ({CLICK_SESSION_SUMMARY_SQL})
SELECT entry_url, count(*) AS sessions, CAST(sum(CASE WHEN clicks = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bounces,
       sum(CASE WHEN clicks = 1 THEN 1 ELSE 0 END) / count(*) AS bounce_rate
FROM s WHERE entry_url IS NOT NULL GROUP BY entry_url
"""


def url_transition_counts(spark: SparkSession, data_dir: str, gap_ms: int = 30 * 60 * 1000,
                          bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Page flow: how often users went from one URL straight to another.

    A transition joins two consecutive clicks of a user in event-time order (ties by
    ``seq``) that are at most ``gap_ms`` apart and both have a URL. The previous click
    comes from a skew-safe scan in buckets of rows, so a very active user is spread
    over many tasks; the pair counts are mergeable aggregates.
    """
    from tidemark.operators.scan import Running, keyed_scan

    deliveries = _log(spark, data_dir).select("seq", "user_name", "url", "ts_ms").where(
        F.col("user_name").isNotNull()
    )
    scanned = keyed_scan(
        with_row_bucket(deliveries, ["user_name"], "ts_ms", bucket_rows), ["user_name"], ["ts_ms", "seq"], F.col(BUCKET),
        [Running("_prev", "previous", F.struct("ts_ms", "url"))], distinct_rows=True,
    )
    moves = scanned.where(
        F.col("_prev").isNotNull() & F.col("_prev.url").isNotNull() & F.col("url").isNotNull()
        & (F.col("ts_ms") - F.col("_prev.ts_ms") <= gap_ms)
    )
    return moves.groupBy(F.col("_prev.url").alias("from_url"), F.col("url").alias("to_url")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


URL_TRANSITION_COUNTS_SQL = f"""
WITH c AS ({_CLICKS} WHERE user_name IS NOT NULL),
p AS (SELECT url, ts_ms, lag(url) OVER w AS prev_url, lag(ts_ms) OVER w AS prev_ts
      FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq))
SELECT prev_url AS from_url, url AS to_url, count(*) AS transitions
FROM p WHERE prev_ts IS NOT NULL AND prev_url IS NOT NULL AND url IS NOT NULL AND ts_ms - prev_ts <= 1800000
GROUP BY ALL
"""


def _escaped_sql(column: str) -> str:
    return (f"""coalesce(replace(replace(replace(replace({column}, '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), """
            f"""chr(13), '\\r'), '\\N')""")


CLICK_TEXT_EXPORT_SQL = f"""
SELECT concat(seq, chr(9), {_escaped_sql('user_name')}, chr(9), {_escaped_sql('url')}, chr(9), ts_ms, chr(9), arrival_ms) AS line
FROM click_log
"""
