"""Buckets of about equal size, and jobs whose results do not depend on where they are cut."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tidemark.operators.buckets import BUCKET, deal, with_row_bucket
from tidemark.plans import timers
from tidemark.sources.clicks import distinct_clicks
from tidemark.sources.tables import read_table


def test_buckets_hold_about_the_same_number_of_rows(spark):
    pick = random.Random(1)
    # Invented: one key with a burst of 3000 rows within a minute and 300 rows over a year; others with a few rows.
    rows = [("busy", 10**9 + pick.randrange(60_000)) for _ in range(3000)] + [("busy", pick.randrange(3 * 10**10)) for _ in range(300)]
    rows += [(f"u{i % 50}", -i) for i in range(500)]
    found = with_row_bucket(spark.createDataFrame(rows, "key string, t long"), ["key"], "t", rows=100).collect()
    assert sorted((r.key, r.t) for r in found) == sorted(rows)
    size = Counter((r.key, r[BUCKET]) for r in found)
    assert max(size.values()) <= 200 and len([k for k in size if k[0] == "busy"]) >= 30
    assert all(b == 0 for k, b in size if k != "busy")
    busy = [r[BUCKET] for r in sorted(found, key=lambda r: r.t) if r.key == "busy"]
    assert busy == sorted(busy)


@pytest.mark.parametrize("bucket_rows", [2, 1000])
def test_timers_count_each_click_once(spark, bucket_rows):
    # Invented: copies of a click, a number that comes back at another time, clicks at one time, and a click when a timer fires.
    rows = [(1, "Ida", 0), (1, "Ida", 0), (2, "Ida", 0), (3, "Ida", 10), (4, "Ida", 11), (4, "Ida", 25), (5, "", 3), (6, "Bo", -7), (6, "Bo", -7)]
    log = spark.createDataFrame(rows, "seq long, user_name string, ts_ms long")
    want = {(user, at + 10, len({(s, t) for s, u, t in rows if u == user and t <= at + 10})) for _, user, at in rows}
    assert sorted(map(tuple, timers.count_upto_timers(log, 10, bucket_rows).collect())) == sorted(want)
    assert timers.count_upto_timers(log.limit(0), 10, bucket_rows).collect() == []


def test_timers_do_not_group_clicks_before_the_scan(spark, small_dir):
    plan = timers.periodic_user_pv(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2  # for the running sum and for the sums of the buckets
    assert not [line for line in plan.split("\n") if "Exchange" in line and "ts_ms" in line]


def test_tasks_take_a_bounded_number_of_rows(spark):
    rows = spark.range(20_000).selectExpr("id div 2 as key", "id")
    parts = [[r.key for r in part] for part in deal(rows, 20_000, "key", task_rows=500).rdd.glom().collect()]
    assert sum(map(len, parts)) == 20_000 and max(map(len, parts)) < 1_000
    assert sum(len(set(part)) for part in parts) == 10_000


def test_redeliveries_are_removed_in_bounded_tasks(spark):
    log = spark.range(10_000).selectExpr("id div 2 as seq", "'Ida' as user_name")
    parts = distinct_clicks(log, "user_name", task_rows=500).rdd.glom().map(len).collect()
    assert sum(parts) == 5_000 and len(parts) == 20 and max(parts) < 500
