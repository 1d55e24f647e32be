"""Text exports that come back exactly, series without gaps, partitions by rule, and watermarks that every click moves."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidemark.operators.layout import write_by_rule
from tidemark.operators.series import unbroken_series, with_mean_before
from tidemark.plans import clicks, lateness, layout, text, windows
from tidemark.session import checkpoint_root
from tidemark.sources.clicks import CLICK_LOG_SCHEMA
from tidemark.sources.escaped import read_escaped, write_escaped


@pytest.fixture()
def tmp(scratch):
    return tempfile.mkdtemp(dir=scratch)


@pytest.mark.parametrize(("job", "sql"), [
    (clicks.click_text_export, clicks.CLICK_TEXT_EXPORT_SQL), (windows.minute_traffic_drops, windows.MINUTE_TRAFFIC_DROPS_SQL),
    (text.number_tag_split, text.NUMBER_TAG_SPLIT_SQL), (layout.partition_by_rule_layout, layout.PARTITION_BY_RULE_LAYOUT_SQL),
], ids=["export", "drops", "tags", "rule"])
def test_jobs_match_their_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)


def test_escaped_text_comes_back(spark, tmp):
    # Made-up texts with every character that has to be escaped, alone and next to each other.
    odd = ["", "\\", "\\\\", "\t", "\\t", "\\\t", "\n\\n", "\r\n", "\\N", None, " a ", "\\\\\\t\t", " 漢", "t\\"]
    df = spark.createDataFrame([(i, a, b) for i, a in enumerate(odd) for b in odd], "n long, a string, b string")
    write_escaped(df, f"{tmp}/out", 2)
    assert len([f for f in os.listdir(f"{tmp}/out") if f.startswith("part-")]) == 2
    assert all(r.value.count("\t") == 2 for r in spark.read.text(f"{tmp}/out").collect())
    back = read_escaped(spark, f"{tmp}/out", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_the_click_log_comes_back_from_its_export(spark, small_dir, tmp):
    log = spark.read.parquet(f"{small_dir}/click_log.parquet")
    write_escaped(log, f"{tmp}/log")
    back = read_escaped(spark, f"{tmp}/log", log.schema)
    assert back.exceptAll(log).count() == log.exceptAll(back).count() == 0


def test_writers_of_few_files_read_packed_rows(spark, tmp):
    known = set(glob.glob(f"{checkpoint_root(spark)}/packed-rows-*"))
    log = spark.range(200_000).select("id", F.lit("Ida").alias("user_name"), (F.col("id") * 997 + 1_772_409_601_586).alias("ts_ms"))
    write_escaped(log, f"{tmp}/log", 2)
    size = lambda pattern: [os.path.getsize(f) for f in glob.glob(pattern)]
    lines = size(f"{tmp}/log/part-*")
    packed, = set(glob.glob(f"{checkpoint_root(spark)}/packed-rows-*")) - known
    assert len(lines) == 2 and max(lines) < 2 * min(lines)
    assert 4 * sum(size(f"{packed}/part-*")) < sum(lines)
    assert read_escaped(spark, f"{tmp}/log", log.schema).exceptAll(log).count() == 0


def test_means_are_whole_across_chunks(spark):
    counts = spark.createDataFrame([(-5, 4), (0, 10), (3, 1), (9, 7)], "step long, pv long")
    series = {r.step: (r.pv, r.baseline) for r in with_mean_before(unbroken_series(counts, "step", "pv"), "step", "pv", 3, chunk=4).collect()}
    values = [series[s][0] for s in range(-5, 10)]
    assert values == [4, 0, 0, 0, 0, 10, 0, 0, 1, 0, 0, 0, 0, 0, 7]
    for i in range(15):
        before = values[max(i - 3, 0) : i]
        assert series[i - 5][1] == (pytest.approx(sum(before) / len(before)) if before else None)
    assert unbroken_series(counts.filter("false"), "step", "pv").count() == 0


def test_partitions_follow_the_rule(spark, small_dir):
    found = layout.partition_by_rule_layout(spark, small_dir, F.floor(F.col("seq") / 1000).cast("int"))
    parts = found.withColumn("file", F.input_file_name()).groupBy("file").agg(F.count_distinct("part_no").alias("n"), F.min(F.floor(F.col("seq") / 1000) == F.col("part_no")).alias("right"))
    assert {(r.n, r.right) for r in parts.collect()} == {(1, True)}


def test_no_task_writes_many_rows_of_a_partition(spark, tmp):
    # Nearly all rows are of one partition.
    df = spark.range(10_000).withColumn("small", F.when(F.col("id") % 100 == 0, F.col("id") % 7).otherwise(9))
    write_by_rule(df, f"{tmp}/parts", F.col("small"), task_rows=1_000)
    found = spark.read.parquet(f"{tmp}/parts")
    files = found.groupBy("part_no", F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) < 2_000 and len(files) < 30
    assert found.count() == 10_000 and found.filter("small <> part_no").isEmpty()


def test_clicks_without_a_key_close_windows(spark, tmp):
    # Invented clicks: only the last one, without user or url, is late enough to close the first window.
    rows = [(1, "Ida", "./a", 1_000, 1_000), (2, "Ida", "./a", 2_000, 2_000), (3, None, None, 60_000, 60_000)]
    spark.createDataFrame(rows, CLICK_LOG_SCHEMA).write.parquet(f"{tmp}/click_log.parquet")
    assert [r.cnt for r in lateness.watermarked_tumble_user_count(spark, tmp).collect()] == [2]
    assert sorted(r.cnt for r in lateness.streaming_sliding_url_restart(spark, tmp).collect()) == [2, 2]
