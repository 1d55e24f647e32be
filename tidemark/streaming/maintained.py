"""Streams that keep complete results current in tables: late and repeated clicks change what they have to, and nothing is dropped.

Each job takes a ``root`` folder for its tables and a checkpoint. It can be stopped and started at any time; after all
input its table equals the batch job's result, whatever the order, size or repetition of the batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.scan import Running, keyed_scan
from tidemark.plans.levels import LEVEL_SCHEMA, latest_rows, merge_latest
from tidemark.plans.traffic import owners_as_of
from tidemark.plans.windows import top_urls, url_view_counts
from tidemark.session import use_utc
from tidemark.sources.clicks import CLICK_LOG_SCHEMA, with_event_time
from tidemark.sources.traffic import parse_readings
from tidemark.streaming.tables import SeenClicks, VersionedTable, add_counts, hash_bucket

WINDOWS = "window_start TIMESTAMP, window_end TIMESTAMP, url STRING, cnt BIGINT"
TOP_URLS = "window_start TIMESTAMP, window_end TIMESTAMP, rank INT, url STRING, cnt BIGINT"
SEQ_BUCKET = 1 << 18


def _start(rows: DataFrame, checkpoint: str, run: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run).trigger(availableNow=True).start()


def _hour(ts: str = "window_start") -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(3600))


# ---------------------------------------------------------------- the hottest URLs

def start_top_urls(clicks: DataFrame, root: str, checkpoint: str, n: int = 2, size_ms: int = 10_000, slide_ms: int = 5_000) -> StreamingQuery:
    """Keep the ``n`` most-viewed URLs of every sliding window current.

    A click that arrives late, by days if need be, is added to the stored counts of its windows. Only hours with
    windows that changed are read, ranked again and written.
    """
    spark = use_utc(clicks.sparkSession)
    seen = SeenClicks(spark, f"{root}/seen")
    counts = VersionedTable(spark, f"{root}/counts", WINDOWS)
    ranking = VersionedTable(spark, f"{root}/top", TOP_URLS)

    def run(batch: DataFrame, batch_id: int) -> None:
        with seen.new_clicks(batch_id, batch) as new:
            views = url_view_counts(with_event_time(new), size_ms, slide_ms)
            hours = counts.upsert(batch_id, views, _hour(), add_counts("window_start", "window_end", "url"))
        ranking.replace(batch_id, top_urls(counts.read(hours), n), _hour(), hours)

    return _start(clicks, checkpoint, run)


def current_top_urls(spark: SparkSession, root: str) -> DataFrame:
    """The ranking over all clicks read so far."""
    return VersionedTable(spark, f"{root}/top", TOP_URLS).read()


# ---------------------------------------------------------------- clicks, each once

def start_click_dedup(clicks: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Write each click once, whatever the redeliveries, file order, batch split or restarts."""
    seen = SeenClicks(clicks.sparkSession, f"{root}/seen")
    table = VersionedTable(clicks.sparkSession, f"{root}/clicks", CLICK_LOG_SCHEMA)

    def run(batch: DataFrame, batch_id: int) -> None:
        with seen.new_clicks(batch_id, batch) as new:
            table.append(batch_id, new)

    return _start(clicks, checkpoint, run)


def distinct_click_table(spark: SparkSession, root: str) -> DataFrame:
    """The clicks written so far."""
    return VersionedTable(spark, f"{root}/clicks", CLICK_LOG_SCHEMA).read()


def _user_counts(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/counts", "user_name STRING, cnt BIGINT")


def _add_users(counts: VersionedTable, batch_id: int, clicks: DataFrame) -> None:
    counts.upsert(batch_id, clicks.groupBy("user_name").agg(F.count("*").alias("cnt")), hash_bucket("user_name"), add_counts("user_name"))


def start_user_counts(clicks: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep every user's number of clicks current; clicks without a user do not count."""
    seen, counts = SeenClicks(clicks.sparkSession, f"{root}/seen"), _user_counts(clicks.sparkSession, root)

    def run(batch: DataFrame, batch_id: int) -> None:
        with seen.new_clicks(batch_id, batch) as new:
            _add_users(counts, batch_id, new.where(F.col("user_name").isNotNull()))

    return _start(clicks, checkpoint, run)


def current_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per user with the clicks read so far."""
    return _user_counts(spark, root).read()


def start_running_user_pv(clicks: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Emit each user's running click count after every click: the counts of earlier batches, continued in ``seq`` order.

    Clicks of files that land out of order are numbered when they land. A busy user's clicks are counted by many tasks.
    """
    spark = clicks.sparkSession
    seen, counts = SeenClicks(spark, f"{root}/seen"), _user_counts(spark, root)
    log = VersionedTable(spark, f"{root}/running", "seq BIGINT, user_name STRING, pv BIGINT")

    def run(batch: DataFrame, batch_id: int) -> None:
        with seen.new_clicks(batch_id, batch.select("seq", "user_name")) as new:
            users = new.where(F.col("user_name").isNotNull())
            counted = keyed_scan(users, ["user_name"], ["seq"], F.floor(F.col("seq") / F.lit(SEQ_BUCKET)), [Running("pv", "count")])
            known = counts.read(before=batch_id)
            log.append(batch_id, counted.join(known, "user_name", "left").withColumn("pv", F.col("pv") + F.coalesce("cnt", F.lit(0))))
            _add_users(counts, batch_id, users)

    return _start(clicks, checkpoint, run)


def running_user_pv_table(spark: SparkSession, root: str) -> DataFrame:
    """The running counts emitted so far."""
    return VersionedTable(spark, f"{root}/running", "seq BIGINT, user_name STRING, pv BIGINT").read()


# ---------------------------------------------------------------- latest levels

def start_latest_levels(levels: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Merge arriving level rows into a table of every user's latest, and keep the users per level current.

    A user whose latest row changes is taken back from the old level and time and added to the new ones. Users are
    counted by level and time, so a level's latest time can also go back.
    """
    spark = levels.sparkSession
    latest = VersionedTable(spark, f"{root}/latest", LEVEL_SCHEMA)
    users = VersionedTable(spark, f"{root}/users", "level BIGINT, time1 BIGINT, cnt BIGINT")

    def run(batch: DataFrame, batch_id: int) -> None:
        touched = latest.upsert(batch_id, latest_rows(batch), hash_bucket("uid"), merge_latest)
        old, new = latest.read(touched, batch_id), latest.read(touched)
        moved = old.select("level", "time1", "uid", F.lit(-1).alias("cnt")).unionByName(new.select("level", "time1", "uid", F.lit(1).alias("cnt")))
        # Rows that stayed the same cancel out.
        changes = moved.groupBy("level", "time1").agg(F.sum("cnt").alias("cnt")).where("cnt <> 0")
        users.upsert(batch_id, changes, hash_bucket("level", "time1"), add_counts("level", "time1"))

    return _start(levels, checkpoint, run)


def latest_level_table(spark: SparkSession, root: str) -> DataFrame:
    """Every user's latest row among those read so far."""
    return VersionedTable(spark, f"{root}/latest", LEVEL_SCHEMA).read().select("uid", "level", "time1")


def current_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Users per level, with the latest time of each level, over the rows read so far."""
    users = VersionedTable(spark, f"{root}/users", "level BIGINT, time1 BIGINT, cnt BIGINT").read()
    return users.groupBy("level").agg(F.sum("cnt").alias("uv"), F.max("time1").alias("time1"))


# ---------------------------------------------------------------- readings per road monitor

def start_monitor_counts(records: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep the number of readings per road monitor current; ``records`` are those of the traffic topic."""
    counts = VersionedTable(records.sparkSession, root, "monitor_id STRING, cnt BIGINT")

    def run(batch: DataFrame, batch_id: int) -> None:
        readings = parse_readings(batch).groupBy("monitor_id").agg(F.count("*").alias("cnt"))
        counts.upsert(batch_id, readings, hash_bucket("monitor_id"), add_counts("monitor_id"))

    return _start(records, checkpoint, run)


def current_monitor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per road monitor among the records read so far."""
    return VersionedTable(spark, root, "monitor_id STRING, cnt BIGINT").read()


# ---------------------------------------------------------------- owners as known when a reading arrived

ENTRIES = "loaded_ms BIGINT, file_name STRING, line_no BIGINT, plate STRING, owner STRING"
OWNERS = "partition INT, offset BIGINT, car_id STRING, owner STRING"


def start_owner_asof(readings: DataFrame, entries: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Add to each reading the owner known strictly before its record time; both inputs are streams.

    Dictionary entries are kept by plate, so each file is read once and a batch reads only the plates' buckets that
    it needs. Entries take effect from the batch that they arrive in: what was emitted before stays as it is.
    """
    spark = readings.sparkSession
    known, log = VersionedTable(spark, f"{root}/entries", ENTRIES), VersionedTable(spark, f"{root}/owners", OWNERS)
    both = readings.select(F.struct("partition", "offset", "ts_ms", "car_id").alias("reading")).unionByName(
        entries.select(F.struct("loaded_ms", "file_name", "line_no", "plate", "owner").alias("entry")), allowMissingColumns=True
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        known.upsert(batch_id, batch.where("entry IS NOT NULL").select("entry.*"), hash_bucket("plate"), lambda old, new: old.unionByName(new).distinct())
        reads = batch.where("reading IS NOT NULL").select("reading.*")
        buckets = [r[0] for r in reads.select(hash_bucket("car_id")).distinct().collect()]
        log.append(batch_id, owners_as_of(reads, known.read(buckets)))

    return _start(both, checkpoint, run)


def owner_asof_table(spark: SparkSession, root: str) -> DataFrame:
    """The readings with their owners emitted so far."""
    return VersionedTable(spark, f"{root}/owners", OWNERS).read()
