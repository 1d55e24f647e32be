"""Streams that keep complete results in tables: any file order, repeated files, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.test_streaming import _land_parquet
from tidemark.plans import clicks, levels, running, windows
from tidemark.streaming import maintained
from tidemark.streaming.sources import click_stream
from tidemark.streaming.tables import SeenClicks, VersionedTable, add_counts, hash_bucket

TOPIC = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


@pytest.fixture()
def tmp(scratch):
    return tempfile.mkdtemp(dir=scratch)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def run_in_parts(spark, source, schema, tmp, start, order=((2, 3), (0, 1), (3, 4), (1, 2)), after=lambda: None):
    """Land parts of a table one after another, out of order, with a new query for each; then the first part again."""
    for first, last in order:
        _land_parquet(source, f"{tmp}/in", 4, None, first, last)
        stream = spark.readStream.schema(schema).parquet(f"{tmp}/in")
        start(stream, f"{tmp}/out", f"{tmp}/ck").awaitTermination()
        after()


@pytest.mark.parametrize(("start", "read", "plan"), [
    (maintained.start_top_urls, maintained.current_top_urls, windows.sliding_top_urls),
    (maintained.start_click_dedup, maintained.distinct_click_table, clicks.dedup_redelivered_clicks),
], ids=["top urls", "clicks"])
def test_click_tables_equal_the_batch_result(spark, small_dir, tmp, start, read, plan):
    source = f"{small_dir}/click_log.parquet"
    run_in_parts(spark, source, spark.read.parquet(source).schema, tmp, start)
    # The same clicks delivered once more, in another file.
    pq.write_table(pq.read_table(source).slice(0, 2000), f"{tmp}/in/again.parquet")
    start(click_stream(spark, f"{tmp}/in"), f"{tmp}/out", f"{tmp}/ck").awaitTermination()
    want = plan(spark, small_dir)
    assert rows(read(spark, f"{tmp}/out").select(*want.columns)) == rows(want)


def test_running_counts_continue_across_restarts(spark, small_dir, tmp):
    source = f"{small_dir}/click_log.parquet"
    pq.write_table(pq.read_table(source).sort_by("seq"), f"{tmp}/sorted.parquet")
    run_in_parts(spark, f"{tmp}/sorted.parquet", spark.read.parquet(source).schema, tmp, maintained.start_running_user_pv, [(0, 1), (1, 3), (3, 4)])
    assert rows(maintained.running_user_pv_table(spark, f"{tmp}/out")) == rows(running.running_user_pv(spark, small_dir))
    counts = maintained.current_user_counts(spark, f"{tmp}/out")
    assert rows(counts) == rows(running.running_user_pv(spark, small_dir).groupBy("user_name").agg(F.max("pv")))


def test_levels_follow_every_batch(spark, small_dir, tmp):
    def agree():
        read = spark.read.parquet(f"{tmp}/in")
        latest = levels.latest_rows(read)
        assert rows(maintained.latest_level_table(spark, f"{tmp}/out")) == rows(latest)
        assert rows(maintained.current_level_distribution(spark, f"{tmp}/out")) == rows(levels.level_distribution(latest))

    run_in_parts(spark, f"{small_dir}/level_log.parquet", levels.LEVEL_SCHEMA, tmp, maintained.start_latest_levels, after=agree)


def test_a_level_goes_back_to_an_earlier_time_when_its_latest_user_leaves(spark, tmp):
    for part in ([(10, "a", 1), (20, "b", 1)], [(30, "b", 2)], [(40, "a", 2), (5, "b", 1)]):
        spark.createDataFrame(part, levels.LEVEL_SCHEMA).write.mode("append").parquet(f"{tmp}/in")
        maintained.start_latest_levels(spark.readStream.schema(levels.LEVEL_SCHEMA).parquet(f"{tmp}/in"), f"{tmp}/out", f"{tmp}/ck").awaitTermination()
        found = rows(maintained.current_level_distribution(spark, f"{tmp}/out"))
        assert found == {10: [(1, 2, 20)], 30: [(1, 1, 10), (2, 1, 30)], 40: [(2, 2, 40)]}[part[0][0]]


def test_a_replayed_batch_changes_nothing(spark, tmp):
    def batch(*users):
        return spark.createDataFrame([(u, 1) for u in users], "user_name string, cnt long")

    for number, users in enumerate(["ab", "bc", "bc", "d"]):
        # A new object each time: the run before it failed after writing. Batch 1 comes twice.
        table = VersionedTable(spark, tmp, "user_name STRING, cnt BIGINT")
        table.upsert(min(number, 1) if number < 3 else 2, batch(*users), hash_bucket("user_name", buckets=4), add_counts("user_name"))
    assert rows(table.read()) == [("a", 1), ("b", 2), ("c", 1), ("d", 1)]
    assert rows(table.read(before=1)) == [("a", 1), ("b", 1)]


def test_tables_do_not_grow_with_the_number_of_batches(spark, tmp):
    table = VersionedTable(spark, tmp, "user_name STRING, cnt BIGINT", keep=2)
    one = spark.createDataFrame([("a", 1)], "user_name string, cnt long")
    for number in range(6):
        table.upsert(number, one, F.lit(7), add_counts("user_name"))
    assert rows(table.read()) == [("a", 6)]
    assert len(table.read().inputFiles()) == 1
    assert len([f for f in os.listdir(f"{tmp}/versions") if f[0].isdigit()]) == 2
    assert sum("bucket=7" in os.listdir(f"{tmp}/data/{d}") for d in os.listdir(f"{tmp}/data")) == 2


def test_seen_clicks_shrink_to_one_interval_a_range(spark, tmp):
    seen = SeenClicks(spark, tmp, width=10)
    found = []
    for number, seqs in enumerate([[1, 3, 5, 5], [2, 3, 25], [4, 0, 1], [6, 9, 8, 7], [11, 10, 25, None]]):
        with seen.new_clicks(number, spark.createDataFrame([(s, "u") for s in seqs], "seq long, user_name string")) as new:
            found.append(sorted(r.seq for r in new.collect()))
    assert found == [[1, 3, 5], [2, 25], [0, 4], [6, 7, 8, 9], [10, 11]]
    assert rows(seen.table.read()) == [(0, 9), (10, 11), (25, 25)]
