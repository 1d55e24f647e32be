"""Streaming click jobs with checkpoints: closed-window counts under a watermark, restartable
record counts, CSV file ingestion, lookups and stateful running counts.

Sinks that must survive replays write per micro-batch into a folder named by the
batch id with overwrite: a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.time import ms_to_ts
from tidemark.operators.windows import duration
from tidemark.sources.clicks import accepted_clicks, parse_click_lines, rejected_lines


def _start(df: DataFrame, path: str, checkpoint: str, mode: str = "append", available_now: bool = True,
           fmt: str = "parquet") -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start(path)


def _batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


# ---------------------------------------------------------------- windows under a watermark

def closed_window_counts(clicks: DataFrame, key: str, size_ms: int, slide_ms: int | None,
                         delay_ms: int) -> DataFrame:
    """Counts per ``key`` and event-time window, emitted once when the window closes.

    Redeliveries (same ``seq``) count once. Rows behind the watermark are dropped; state of a window is released when the
    watermark passes its end.
    """
    timed = clicks.where(F.col(key).isNotNull()).withColumn("ts", ms_to_ts(F.col("ts_ms")))
    # Redelivered copies carry the same event time, so they are dropped under the same
    # watermark that closes the windows; the dedup state expires with it.
    timed = timed.withWatermark("ts", duration(delay_ms)).dropDuplicatesWithinWatermark(["seq"])
    w = F.window("ts", duration(size_ms), duration(slide_ms)) if slide_ms else F.window("ts", duration(size_ms))
    counts = timed.groupBy(w.alias("window"), key).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         key, "cnt", "window")


def start_closed_window_counts(clicks: DataFrame, key: str, size_ms: int, slide_ms: int | None, delay_ms: int,
                               path: str, checkpoint: str) -> StreamingQuery:
    """Append each closed window's counts to a Parquet table."""
    counts = closed_window_counts(clicks, key, size_ms, slide_ms, delay_ms).drop("window")
    return _start(counts, path, checkpoint)


# ---------------------------------------------------------------- record counts

def start_record_count(records: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Keep the number of records read so far; progress and count share one checkpoint.

    Each batch writes the running total under its batch id; the latest batch holds
    the current count.
    """
    total = records.groupBy().agg(F.count(F.lit(1)).alias("records"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(path, batch_id))

    return (total.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def latest_record_count(spark, path: str) -> DataFrame:
    """The current count: the row of the highest batch id."""
    counts = spark.read.parquet(path)
    return counts.orderBy(F.col("batch_id").desc()).limit(1).select("records")


# ---------------------------------------------------------------- file ingestion

def lines_of_files(lines: DataFrame) -> DataFrame:
    """Number the lines of a batch of ``text_file_stream``: ``file_name, line_no, line`` (1-based, exact positions).

    Lines end at ``\\n``; a ``\\r`` before it stays in the line. A final newline does not start another line. Every
    task numbers its own lines; the lines of the splits before are added up. Spark's reader drops a byte order mark
    at the start of a file: it is put back where the lines are three bytes short of an uncompressed file's size.
    """
    numbered = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = numbered.groupBy("file_name", "file_size", "split_start").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_lines"), F.sum(F.octet_length("line") + 1).alias("_bytes")
    )
    whole_file = Window.partitionBy("file_name")
    before = whole_file.orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("file_size") - F.sum("_bytes").over(whole_file)  # one less without a final newline
    splits = splits.select(
        "file_name", "split_start", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
        missing.isin(2, 3).alias("_marked"),
    )
    number = F.col("_row") + F.col("_shift")
    return numbered.join(splits, ["file_name", "split_start"]).select(
        "file_name", number.alias("line_no"),
        F.when(F.col("_marked") & (number == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"),
    )


def start_click_file_ingest(lines: DataFrame, clicks_path: str, quarantine_path: str,
                            checkpoint: str) -> StreamingQuery:
    """Ingest newly landed click CSV files into the typed click table and the quarantine.

    Each micro-batch writes both outputs under its batch id with overwrite, so a batch
    replayed after a stop replaces its earlier output and no line is written twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_click_lines(lines_of_files(batch)).persist()
        try:
            accepted_clicks(parsed).write.mode("overwrite").parquet(_batch_folder(clicks_path, batch_id))
            rejected_lines(parsed).write.mode("overwrite").parquet(_batch_folder(quarantine_path, batch_id))
        finally:
            parsed.unpersist()

    return (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


# ---------------------------------------------------------------- stream-stream join

def start_pair_join(pairs: DataFrame, path: str, checkpoint: str, bound_ms: int | None = None) -> StreamingQuery:
    """Join the left and right rows of a keyed pair stream over their whole history.

    Each pair is emitted once, in the micro-batch where its second row arrives. Without
    ``bound_ms`` both sides are kept in state forever; with it, rows more than
    ``bound_ms`` apart in event time are not paired and state is released by watermark.
    """
    from tidemark.plans.joins import side

    left, right = side(pairs, "left"), side(pairs, "right")
    if bound_ms is None:
        joined = left.join(right, "key", "inner")
    else:
        lt = left.withColumn("_lt", ms_to_ts(F.col("left_ts_ms"))).withWatermark("_lt", duration(bound_ms))
        rt = right.withColumn("_rt", ms_to_ts(F.col("right_ts_ms"))).withWatermark("_rt", duration(bound_ms))
        cond = ((lt["key"] == rt["key"]) & (F.col("_rt") >= F.col("_lt") - F.expr(f"INTERVAL {bound_ms} MILLISECONDS"))
                & (F.col("_rt") <= F.col("_lt") + F.expr(f"INTERVAL {bound_ms} MILLISECONDS")))
        joined = lt.join(rt, cond, "inner").select(lt["key"], "left_seq", "left_tag", "left_ts_ms",
                                                   "right_seq", "right_tag", "right_ts_ms")
    return _start(joined.select("key", "left_seq", "left_tag", "left_ts_ms", "right_seq", "right_tag", "right_ts_ms"),
                  path, checkpoint)


# ---------------------------------------------------------------- more sinks and lookups

def start_chunk_delivery(records: DataFrame, sink, checkpoint: str, size: int = 10,
                         retries: int = 3) -> StreamingQuery:
    """Deliver a stream's rows to a keyed sink in chunks of ``size`` per micro-batch task.

    Chunk ids start with the batch id, so a batch replayed after a restart produces the
    same ids and replaces its earlier delivery, also if its files are split differently;
    each task's last, short chunk is sent too.
    """
    from tidemark.operators.custom import chunk_rows, deliver_chunks

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in records.schema.fields) + ", chunk_id STRING"

    def write(batch: DataFrame, batch_id: int) -> None:
        receipts = deliver_chunks(chunk_rows(batch, size, schema, prefix=f"b{batch_id}-"), sink, retries)
        receipts.write.format("noop").mode("overwrite").save()

    return (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def start_owner_lookup(readings: DataFrame, dictionary_path: str, path: str, checkpoint: str) -> StreamingQuery:
    """Enrich each micro-batch of readings with the owners in the dictionary folder.

    The dictionary (``plate_dict``-shaped Parquet) is re-read for every batch, so files
    that landed since the previous batch take effect immediately.
    """
    from tidemark.plans.traffic import lookup_owners
    from tidemark.sources.traffic import final_owners, parse_plate_lines

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        owners = final_owners(parse_plate_lines(spark.read.parquet(dictionary_path)))
        enriched = lookup_owners(batch, owners).select("partition", "offset", "car_id", "owner")
        enriched.write.mode("overwrite").parquet(_batch_folder(path, batch_id))

    return (readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def start_lateness_updates(clicks: DataFrame, path: str, checkpoint: str, size_ms: int = 10_000,
                           delay_ms: int = 5_000, grace_ms: int = 2_000) -> StreamingQuery:
    """Counts per user and tumbling window as updates: early results, then corrections
    for late clicks until ``grace_ms`` after the window closed, then the state is released.

    Each micro-batch writes the changed counts under its batch id; the newest row per
    ``(window, user)`` is the current count.
    """
    timed = clicks.where(F.col("user_name").isNotNull()).withColumn("ts", ms_to_ts(F.col("ts_ms")))
    timed = timed.withWatermark("ts", duration(delay_ms + grace_ms)).dropDuplicatesWithinWatermark(["seq"])
    counts = timed.groupBy(F.window("ts", duration(size_ms)).alias("window"), "user_name").agg(
        F.count(F.lit(1)).alias("cnt")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "user_name", "cnt")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(path, batch_id))

    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def start_topic_tail(records: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Forward the decoded values of newly arriving records (start a Kafka source at
    ``latest`` to tail from launch)."""
    values = records.select("topic", "partition", "offset", F.col("value").cast("string").alias("value_text"))
    return _start(values, path, checkpoint)


RUNNING_COUNT_SCHEMA = "key STRING, order_key STRUCT<a: STRING, b: BIGINT, c: BIGINT>, cnt BIGINT"


def _running_count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = state.get[0] if state.exists else 0
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["a", "b", "c"])
    cnt = seen + pd.RangeIndex(1, len(rows) + 1)
    state.update((int(seen + len(rows)),))
    yield pd.DataFrame({
        "key": key[0],
        "order_key": [{"a": a, "b": int(b), "c": int(c)} for a, b, c in zip(rows["a"], rows["b"], rows["c"])],
        "cnt": cnt.to_numpy(dtype="int64"),
    })


def running_count_stream(df: DataFrame, key: str, a: str, b: str, c: str) -> DataFrame:
    """Running count per ``key`` in ``(a, b, c)`` order, carried in per-key state.

    Used for running word counts over newly arriving files: within a micro-batch a
    key's rows are ordered by ``(a, b, c)``; the count continues across batches and
    restarts.
    """
    rows = df.select(F.col(key).alias("key"), F.col(a).alias("a"), F.col(b).cast("bigint").alias("b"),
                     F.col(c).cast("bigint").alias("c"))
    return rows.groupBy("key").applyInPandasWithState(
        _running_count, RUNNING_COUNT_SCHEMA, "count BIGINT", "append", GroupStateTimeout.NoTimeout
    )


# ---------------------------------------------------------------- per-user state: averages and idle resets

EVERY_N_SCHEMA = "user_name STRING, n BIGINT, seq BIGINT, avg_ts BIGINT"
VISITS_SCHEMA = "seq BIGINT, user_name STRING, visits BIGINT"


def _every_n(every: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        n, total = (state.get[0], int(state.get[1])) if state.exists else (0, 0)
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq")
        out = []
        for seq, ts in zip(rows["seq"], rows["ts_ms"]):
            n += 1
            total += int(ts)
            if n % every == 0:
                out.append((key[0], n, int(seq), total // n))
        state.update((n, Decimal(total)))
        yield pd.DataFrame(out, columns=["user_name", "n", "seq", "avg_ts"])

    return run


def every_n_average_stream(clicks: DataFrame, every: int = 5) -> DataFrame:
    """On every ``every``-th click of a user, the floored mean event time of all their clicks.

    Per-user state keeps ``(clicks, sum of times)``; Python integers do not overflow.
    """
    users = clicks.where(F.col("user_name").isNotNull()).select("seq", "user_name", "ts_ms")
    return users.groupBy("user_name").applyInPandasWithState(
        _every_n(every), EVERY_N_SCHEMA, "n BIGINT, total DECIMAL(38,0)", "append", GroupStateTimeout.NoTimeout
    )


def _idle_reset(ttl_ms: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        visits, last = state.get if state.exists else (0, None)
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq")
        out = []
        for seq, arrival in zip(rows["seq"], rows["arrival_ms"]):
            visits = 1 if last is None or int(arrival) - last >= ttl_ms else visits + 1
            last = int(arrival)
            out.append((int(seq), key[0], visits))
        state.update((visits, last))
        yield pd.DataFrame(out, columns=["seq", "user_name", "visits"])

    return run


def idle_reset_counter_stream(clicks: DataFrame, ttl_ms: int = 10_000) -> DataFrame:
    """Per user, a visit counter that restarts after ``ttl_ms`` of arrival-time idleness;
    state keeps ``(visits, last arrival)``."""
    users = clicks.where(F.col("user_name").isNotNull()).select("seq", "user_name", "arrival_ms")
    return users.groupBy("user_name").applyInPandasWithState(
        _idle_reset(ttl_ms), VISITS_SCHEMA, "visits BIGINT, last BIGINT", "append", GroupStateTimeout.NoTimeout
    )


COUNT_WINDOW_SCHEMA = "user_name STRING, n BIGINT, last_seq BIGINT, cnt BIGINT, max_ts_ms BIGINT"


def _count_window(size: int, slide: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        n, recent = (state.get[0], list(state.get[1])) if state.exists else (0, [])
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq")
        out = []
        for seq, ts in zip(rows["seq"], rows["ts_ms"]):
            n += 1
            recent = (recent + [int(ts)])[-size:]
            if n % slide == 0:
                out.append((key[0], n, int(seq), len(recent), max(recent)))
        state.update((n, recent))
        yield pd.DataFrame(out, columns=["user_name", "n", "last_seq", "cnt", "max_ts_ms"])

    return run


def count_window_stream(clicks: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """On every ``slide``-th click of a user, summarise that user's last ``size`` clicks.

    Per-user state keeps the click number and at most ``size`` recent event times.
    """
    users = clicks.where(F.col("user_name").isNotNull()).select("seq", "user_name", "ts_ms")
    return users.groupBy("user_name").applyInPandasWithState(
        _count_window(size, slide), COUNT_WINDOW_SCHEMA, "n BIGINT, recent ARRAY<BIGINT>", "append",
        GroupStateTimeout.NoTimeout,
    )
