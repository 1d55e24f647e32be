"""Streaming jobs: restarts from checkpoints, replays, and agreement with batch results.

Inputs are the small tables cut into ordered files that "land" one at a time in a
folder the stream watches.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans import clicks as C
from tidemark.plans import running as R
from tidemark.streaming import jobs as S
from tidemark.streaming.sources import click_stream, text_file_stream


def _land_parquet(src: str, folder: str, parts: int, order: str | None, first: int, last: int) -> None:
    """Write parts ``first..last-1`` of table ``src`` (cut in ``order``) as separate files."""
    table = pq.read_table(src)
    if order:
        table = table.sort_by(order)
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    for i in range(first, last):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture()
def tmp(scratch):
    return tempfile.mkdtemp(dir=scratch)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _rows(spark, path, cols):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(*cols).collect())


@pytest.mark.parametrize("key,slide,plan", [("url", 5_000, "sliding"), ("user_name", None, "tumble")])
def test_exact_closed_windows_match_batch_and_restart(spark, small_dir, tmp, key, slide, plan):
    from tidemark.plans import lateness as L
    from tidemark.streaming.exact_windows import closed_windows, start_exact_closed_windows

    src = os.path.join(small_dir, "click_log.parquet")
    land, root, ck = os.path.join(tmp, "in"), os.path.join(tmp, "root"), os.path.join(tmp, "ck")
    _land_parquet(src, land, 6, "seq", 0, 2)
    _run(start_exact_closed_windows(click_stream(spark, land, 1), root, ck, key, 10_000, slide, 5_000))
    _land_parquet(src, land, 6, "seq", 2, 6)
    _run(start_exact_closed_windows(click_stream(spark, land, 2), root, ck, key, 10_000, slide, 5_000))
    got = sorted(tuple(r) for r in closed_windows(spark, root).select("window_start", key, "cnt").collect())
    batch = (L.streaming_sliding_url_restart(spark, small_dir) if plan == "sliding"
             else L.watermarked_tumble_user_count(spark, small_dir))
    want = sorted(tuple(r) for r in batch.select("window_start", key, "cnt").collect())
    assert got and got == want


def test_clicks_of_a_batch_meet_the_watermark_once(spark, small_dir, tmp, monkeypatch):
    from tidemark.streaming import exact_windows as E

    met, scan = spark.sparkContext.accumulator(0), E.with_watermark_at_arrival

    @F.udf("long")
    def counted(seq):
        met.add(1)
        return seq

    monkeypatch.setattr(E, "with_watermark_at_arrival", lambda *a, **k: scan(*a, **k).withColumn("seq", counted("seq")))
    clicks = spark.read.parquet(os.path.join(small_dir, "click_log.parquet"))
    E.close_windows_batch(clicks, 0, tmp, "url", 10_000, 5_000, 5_000)
    assert met.value == clicks.count()


def test_closed_windows_read_each_click_of_the_source_once(spark, small_dir, tmp):
    from tidemark.streaming.exact_windows import start_exact_closed_windows

    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(seq):
        read.add(1)
        return seq

    land = os.path.join(tmp, "in")
    _land_parquet(os.path.join(small_dir, "click_log.parquet"), land, 1, "seq", 0, 1)
    clicks = click_stream(spark, land, 1).withColumn("seq", counted("seq"))
    _run(start_exact_closed_windows(clicks, os.path.join(tmp, "root"), os.path.join(tmp, "ck"), "url", 10_000, 5_000, 5_000))
    assert read.value == spark.read.parquet(land).count()


def test_windows_close_over_batches_without_keys_or_clicks(spark, tmp):
    from tidemark.streaming.exact_windows import close_windows_batch, closed_windows, late_clicks

    # Invented clicks: one without a user closes the first window, so the next one there is late; the last batch is empty.
    batches = [[(1, "Ida", 1_000), (2, None, 60_000)], [(3, "Ida", 2_000), (4, "Bo", 50_000), (5, "Bo", 80_000)], []]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "seq long, user_name string, ts_ms long")
        close_windows_batch(batch, number, tmp, "user_name", 10_000, 10_000, 5_000)
    found = closed_windows(spark, tmp).select(F.unix_millis("window_start"), "user_name", "cnt").collect()
    assert sorted(map(tuple, found)) == [(0, "Ida", 1), (50_000, "Bo", 1)]
    assert [r.seq for r in late_clicks(spark, tmp).collect()] == [3]


def test_native_watermark_windows_emit_once(spark, small_dir, tmp):
    src = os.path.join(small_dir, "click_log.parquet")
    land = os.path.join(tmp, "in")
    _land_parquet(src, land, 4, "seq", 0, 4)
    _run(S.start_closed_window_counts(click_stream(spark, land, 1), "url", 10_000, 5_000, 5_000,
                                      os.path.join(tmp, "out"), os.path.join(tmp, "ck")))
    rows = _rows(spark, os.path.join(tmp, "out"), ["window_start", "url", "cnt"])
    assert rows and len({(r[0], r[1]) for r in rows}) == len(rows)
    # Late rows may be dropped, never invented: no count exceeds the complete-history count.
    from tidemark.plans import windows as W

    full = {(r["window_start"], r["url"]): r["cnt"] for r in W.sliding_url_view_count(spark, small_dir).collect()}
    assert all(cnt <= full[(ws, url)] for ws, url, cnt in rows)


def test_record_count_survives_restarts(spark, small_dir, tmp):
    src = os.path.join(small_dir, "click_log.parquet")
    land, out, ck = os.path.join(tmp, "in"), os.path.join(tmp, "out"), os.path.join(tmp, "ck")
    for lo, hi in ((0, 2), (2, 3), (3, 5)):
        _land_parquet(src, land, 5, "seq", lo, hi)
        _run(S.start_record_count(click_stream(spark, land, 1), out, ck))
    assert S.latest_record_count(spark, out).first()["records"] == pq.read_metadata(src).num_rows


def test_click_file_ingest_with_restart(spark, small_dir, tmp):
    lines = pq.read_table(os.path.join(small_dir, "click_lines.parquet")).sort_by([("file_name", "ascending"),
                                                                                  ("line_no", "ascending")])
    names = sorted(set(lines.column("file_name").to_pylist()))
    land = os.path.join(tmp, "landing")
    os.makedirs(land)
    local_name = {}

    def land_files(chosen):
        for i, name in chosen:
            part = lines.filter(pc.equal(lines.column("file_name"), name))
            path = os.path.join(land, f"clicks-{i:04d}.csv")
            with open(path, "w", encoding="utf-8", newline="") as fh:
                fh.write("\n".join(part.column("line").to_pylist()) + "\n")
            os.utime(path, (1_000_000 + i, 1_000_000 + i))
            local_name[f"clicks-{i:04d}.csv"] = name

    half = len(names) // 2
    clicks_out, quarantine, ck = (os.path.join(tmp, x) for x in ("clicks", "quarantine", "ck"))
    land_files(list(enumerate(names))[:half])
    _run(S.start_click_file_ingest(text_file_stream(spark, land, 2), clicks_out, quarantine, ck))
    land_files(list(enumerate(names))[half:])
    _run(S.start_click_file_ingest(text_file_stream(spark, land, 2), clicks_out, quarantine, ck))

    def rename(rows):
        return sorted((local_name[os.path.basename(r[0])],) + tuple(r[1:]) for r in rows)

    got = rename(spark.read.parquet(clicks_out).select("file_name", "line_no", "user_name", "url", "ts_ms").collect())
    want = sorted(tuple(r) for r in C.click_csv_ingest(spark, small_dir)
                  .select("file_name", "line_no", "user_name", "url", "ts_ms").collect())
    assert got == want
    bad = rename(spark.read.parquet(quarantine).select("file_name", "line_no").collect())
    assert len(bad) + len(got) == lines.num_rows


def test_pair_join_stream_matches_batch(spark, small_dir, tmp):
    from tidemark.plans import joins as J

    src = os.path.join(small_dir, "pair_stream.parquet")
    land, out, ck = os.path.join(tmp, "in"), os.path.join(tmp, "out"), os.path.join(tmp, "ck")
    schema = "seq BIGINT, side STRING, key STRING, tag STRING, ts_ms BIGINT"
    _land_parquet(src, land, 4, "seq", 0, 2)
    _run(S.start_pair_join(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(land), out, ck))
    _land_parquet(src, land, 4, "seq", 2, 4)
    _run(S.start_pair_join(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(land), out, ck))
    cols = ["key", "left_seq", "left_tag", "left_ts_ms", "right_seq", "right_tag", "right_ts_ms"]
    want = sorted(tuple(r) for r in J.two_stream_join(spark, small_dir).select(*cols).collect())
    assert _rows(spark, out, cols) == want


def test_periodic_reports_stream_with_restart(spark, scratch, tmp):
    from tests.test_goldens import CLICK_FILE, CLICK_SCHEMA, ten_second_reports
    from tidemark.streaming.timers import periodic_user_pv_stream

    # The small in-order click file, then one far-future click that moves the watermark
    # past every timer (made-up user).
    rows = [(i + 1, u, url, ts, ts) for i, (u, url, ts) in enumerate(CLICK_FILE)]
    rows.append((len(rows) + 1, "zz-flush", "./x", 10_000_000, 10_000_000))
    land, out, ck = os.path.join(tmp, "in"), os.path.join(tmp, "out"), os.path.join(tmp, "ck")
    os.makedirs(land)
    cut = [rows[:6], rows[6:]]
    for i, part in enumerate(cut):
        path = os.path.join(land, f"part-{i:04d}.parquet")
        spark.createDataFrame(part, CLICK_SCHEMA).toPandas().to_parquet(path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        q = (periodic_user_pv_stream(click_stream(spark, land, 1)).writeStream.format("parquet")
             .option("checkpointLocation", ck).trigger(availableNow=True).start(out))
        _run(q)
    got = sorted(tuple(r) for r in spark.read.parquet(out).where("user_name <> 'zz-flush'").collect())
    assert got == ten_second_reports()


def test_chunk_delivery_stream_replaces_on_restart(spark, small_dir, tmp):
    from tidemark.operators.custom import FolderSink

    src = os.path.join(small_dir, "click_log.parquet")
    land, sink_dir, ck = os.path.join(tmp, "in"), os.path.join(tmp, "sink"), os.path.join(tmp, "ck")
    for lo, hi in ((0, 2), (2, 4)):
        _land_parquet(src, land, 4, "seq", lo, hi)
        _run(S.start_chunk_delivery(click_stream(spark, land, 1), FolderSink(sink_dir), ck))
    delivered = spark.read.json(sink_dir)
    assert sorted(r["seq"] for r in delivered.select("seq").collect()) == sorted(
        pq.read_table(src, columns=["seq"]).column(0).to_pylist())
    sizes = [sum(1 for _ in open(os.path.join(sink_dir, f))) for f in os.listdir(sink_dir)]
    assert max(sizes) <= 10


def test_running_word_counts_stream(spark, small_dir, tmp):
    from tidemark.plans import text as X

    toks = X.tokenize_lines(spark, small_dir).toPandas()
    land, out, ck = os.path.join(tmp, "in"), os.path.join(tmp, "out"), os.path.join(tmp, "ck")
    os.makedirs(land)
    names = sorted(toks["file_name"].unique())
    schema = "file_name STRING, line_no BIGINT, pos INT, word STRING"
    for i, name in enumerate(names):
        path = os.path.join(land, f"part-{i:04d}.parquet")
        spark.createDataFrame(toks[toks["file_name"] == name], schema).toPandas().to_parquet(path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(land)
        _run(S.running_count_stream(stream, "word", "file_name", "line_no", "pos").writeStream.format("parquet")
             .option("checkpointLocation", ck).trigger(availableNow=True).start(out))
    got = sorted((r["order_key"]["a"], r["order_key"]["b"], r["order_key"]["c"], r["key"], r["cnt"])
                 for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in X.word_count_running(spark, small_dir).collect())
    assert got == want


def test_lateness_updates_and_topic_tail(spark, small_dir, tmp):
    src = os.path.join(small_dir, "click_log.parquet")
    land, out, ck = os.path.join(tmp, "in"), os.path.join(tmp, "out"), os.path.join(tmp, "ck")
    _land_parquet(src, land, 3, "seq", 0, 3)
    _run(S.start_lateness_updates(click_stream(spark, land, 1), out, ck))
    updates = spark.read.parquet(out)
    newest = updates.groupBy("window_start", "user_name").agg(F.max_by("cnt", "batch_id").alias("cnt")).collect()
    from tidemark.plans import windows as W

    full = {(r["window_start"], r["user_name"]): r["cnt"] for r in W.tumble_user_count(spark, small_dir).collect()}
    assert newest and all(r["cnt"] <= full[(r["window_start"], r["user_name"])] for r in newest)

    topic = os.path.join(small_dir, "traffic_topic.parquet")
    t_land, t_out, t_ck = os.path.join(tmp, "t_in"), os.path.join(tmp, "t_out"), os.path.join(tmp, "t_ck")
    _land_parquet(topic, t_land, 2, None, 0, 2)
    schema = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
              "timestampType INT")
    _run(S.start_topic_tail(spark.readStream.schema(schema).parquet(t_land), t_out, t_ck))
    assert spark.read.parquet(t_out).count() == pq.read_metadata(topic).num_rows


def test_late_clicks_merge_back_to_exact_totals(spark, small_dir, tmp):
    from tidemark.plans import lateness as L
    from tidemark.streaming.exact_windows import late_clicks, merged_counts, start_exact_closed_windows

    src = os.path.join(small_dir, "click_log.parquet")
    land, root, ck = os.path.join(tmp, "in"), os.path.join(tmp, "root"), os.path.join(tmp, "ck")
    _land_parquet(src, land, 4, "seq", 0, 4)
    _run(start_exact_closed_windows(click_stream(spark, land, 1), root, ck, "user_name", 10_000, None, 5_000))
    late = late_clicks(spark, root)
    assert late.count() > 0
    merged = merged_counts(spark, root, "user_name")
    final_wm = spark.read.parquet(src).where("user_name IS NOT NULL").agg(F.max("ts_ms")).first()[0] - 5_001
    full = L.window_count_upsert_late(spark, small_dir).where(
        F.unix_millis("window_end") - 1 <= final_wm)
    cols = ["window_start", "user_name", "cnt"]
    assert sorted(tuple(r) for r in merged.select(*cols).collect()) == sorted(
        tuple(r) for r in full.select(*cols).collect())


def test_lines_of_split_files_have_exact_numbers(spark, tmp):
    """Files cut into splits of 100 bytes, with and without a byte order mark and a final newline."""
    texts = {
        "long": "".join(f"line {i}\r\n" if i % 9 else "\n" for i in range(500)), "marked": "\ufeffä,b\n" + "x" * 350 + "\nend",
        "marked-too": "\ufeffone\n", "plain": "one", "empty": "",
    }
    land, out = os.path.join(tmp, "land"), os.path.join(tmp, "out")
    os.makedirs(land)
    for name, text in texts.items():
        with open(os.path.join(land, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        _run(text_file_stream(spark, land).writeStream.option("checkpointLocation", os.path.join(tmp, "ck")).trigger(availableNow=True)
             .foreachBatch(lambda batch, _: S.lines_of_files(batch).write.parquet(out)).start())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in spark.read.parquet(out).collect())
    assert got == sorted((n, i, line) for n, t in texts.items() if t for i, line in enumerate(t.removesuffix("\n").split("\n"), 1))


def _dedup_click_files(spark, small_dir, tmp, parts=4):
    src = os.path.join(small_dir, "click_log.parquet")
    path = os.path.join(tmp, "clicks.parquet")
    spark.read.parquet(src).distinct().toPandas().to_parquet(path)
    return path


@pytest.mark.parametrize("job", ["every_fifth", "idle_reset", "count_window"])
def test_per_user_state_streams_match_batch(spark, small_dir, tmp, job):
    clicks = _dedup_click_files(spark, small_dir, tmp)
    land, out, ck = os.path.join(tmp, "in"), os.path.join(tmp, "out"), os.path.join(tmp, "ck")
    for lo, hi in ((0, 2), (2, 4)):
        _land_parquet(clicks, land, 4, "seq", lo, hi)
        stream = click_stream(spark, land, 1)
        df = {"every_fifth": S.every_n_average_stream, "idle_reset": S.idle_reset_counter_stream,
              "count_window": S.count_window_stream}[job](stream)
        _run(df.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out))
    if job == "every_fifth":
        got = _rows(spark, out, ["user_name", "n", "seq", "avg_ts"])
        want = sorted(tuple(r) for r in R.every_fifth_avg_ts(spark, small_dir).collect())
    elif job == "idle_reset":
        got = _rows(spark, out, ["seq", "user_name", "visits"])
        want = sorted(tuple(r) for r in R.idle_reset_visit_counter(spark, small_dir).collect())
    else:
        got = _rows(spark, out, ["user_name", "n", "last_seq", "cnt", "max_ts_ms"])
        want = sorted(tuple(r) for r in R.count_window_user(spark, small_dir).collect())
    assert got == want


def test_event_time_timer_stream(spark, tmp):
    from tests.test_goldens import CLICK_FILE, CLICK_SCHEMA
    from tidemark.streaming.timers import event_time_timers_stream

    rows = [(i + 1, u, url, ts, ts) for i, (u, url, ts) in enumerate(CLICK_FILE)]
    # One far-future click by a made-up user moves the watermark past every timer.
    rows.append((len(rows) + 1, "zz-flush", "./x", 10_000_000, 10_000_000))
    land, out, ck = os.path.join(tmp, "in"), os.path.join(tmp, "out"), os.path.join(tmp, "ck")
    os.makedirs(land)
    for i, part in enumerate([rows[:7], rows[7:]]):
        path = os.path.join(land, f"part-{i:04d}.parquet")
        spark.createDataFrame(part, CLICK_SCHEMA).toPandas().to_parquet(path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        _run(event_time_timers_stream(click_stream(spark, land, 1)).writeStream.format("parquet")
             .option("checkpointLocation", ck).trigger(availableNow=True).start(out))
    got = spark.read.parquet(out).where("user_name <> 'zz-flush'")
    arrivals = sorted((r["seq"], r["time_ms"]) for r in got.where("kind = 'arrival'").collect())
    assert arrivals == [(i + 1, ts) for i, (_, _, ts) in enumerate(CLICK_FILE)]
    fired = sorted((r["user_name"], r["time_ms"]) for r in got.where("kind = 'fired'").collect())
    assert fired == sorted({(u, ts + 10_000) for u, _, ts in CLICK_FILE})


def test_moving_average_stream(spark, tmp):
    from tests.test_goldens import CLICK_FILE, CLICK_SCHEMA, moving_averages
    from tidemark.streaming.timers import moving_avg_stream

    rows = [(i + 1, u, url, ts, ts) for i, (u, url, ts) in enumerate(CLICK_FILE)]
    # One far-future click by a made-up user moves the watermark past every second.
    rows.append((len(rows) + 1, "zz-flush", "./x", 10_000_000, 10_000_000))
    land, out, ck = os.path.join(tmp, "in"), os.path.join(tmp, "out"), os.path.join(tmp, "ck")
    os.makedirs(land)
    for i, part in enumerate([rows[:5], rows[5:]]):
        path = os.path.join(land, f"part-{i:04d}.parquet")
        spark.createDataFrame(part, CLICK_SCHEMA).toPandas().to_parquet(path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        _run(moving_avg_stream(click_stream(spark, land, 1)).writeStream.format("parquet")
             .option("checkpointLocation", ck).trigger(availableNow=True).start(out))
    got = {}
    for r in sorted(spark.read.parquet(out).where("user_name <> 'zz-flush'").collect(), key=lambda r: r["seq"]):
        got.setdefault(r["user_name"], []).append(r["avg_ts"])
    assert got == moving_averages()


def test_processing_time_followups_fire(spark, small_dir, tmp):
    import time

    from tidemark.streaming.timers import processing_time_followups_stream

    clicks = _dedup_click_files(spark, small_dir, tmp)
    land, out, ck = os.path.join(tmp, "in"), os.path.join(tmp, "out"), os.path.join(tmp, "ck")
    _land_parquet(clicks, land, 2, "seq", 0, 2)
    q = (processing_time_followups_stream(click_stream(spark, land), delay_ms=500).writeStream.format("memory")
         .queryName("followups_probe").option("checkpointLocation", ck).trigger(processingTime="1 second").start())
    want = spark.read.parquet(clicks).where("user_name IS NOT NULL").count()
    deadline = time.time() + 90
    total = 0
    while time.time() < deadline:
        time.sleep(2)
        total = spark.sql("SELECT coalesce(sum(clicks), 0) AS c FROM followups_probe").first()["c"]
        if total >= want:
            break
    q.stop()
    assert total == want
