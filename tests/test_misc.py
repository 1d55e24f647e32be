"""Levels, warehouse, joins, layout, callbacks and approximate statistics."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.operators.custom import chunk_rows
from tidemark.plans import approx as A
from tidemark.plans import joins as J
from tidemark.plans import layout as Y
from tidemark.plans import levels as V
from tidemark.plans import warehouse as H
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (V.latest_level_per_user, V.LATEST_LEVEL_PER_USER_SQL),
    (V.latest_level_distribution, V.LATEST_LEVEL_DISTRIBUTION_SQL),
    (V.latest_level_upsert_stream, V.LATEST_LEVEL_UPSERT_STREAM_SQL),
    (H.site_visits_scan, H.SITE_VISITS_SCAN_SQL),
    (H.site_visits_insert, H.SITE_VISITS_INSERT_SQL),
    (H.site_pv_by_city, H.SITE_PV_BY_CITY_SQL),
    (J.two_stream_join, J.TWO_STREAM_JOIN_SQL),
    (A.approx_daily_heavy_urls, A.APPROX_DAILY_HEAVY_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert assert_same_rows(job(spark, mid_dir), sql, mid_dir) > 0


def test_odd_tables_levels_and_sites(spark, data_root):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    for job, sql in CASES[:6]:
        assert_same_rows(job(spark, odd), sql, odd)


def test_level_merge_is_order_insensitive_and_idempotent(spark, mid_dir):
    levels = spark.read.parquet(os.path.join(mid_dir, "level_log.parquet"))
    a, b = levels.randomSplit([0.5, 0.5], seed=7)
    empty = spark.createDataFrame([], V.LEVEL_SCHEMA)
    one = V.merge_latest(V.merge_latest(empty, a), b).select("time1", "uid", "level")
    two = V.merge_latest(V.merge_latest(empty, b), a).select("time1", "uid", "level")
    again = V.merge_latest(one, b).select("time1", "uid", "level")
    assert sorted(one.collect()) == sorted(two.collect()) == sorted(again.collect())


def _expected_city(value):
    # Brute force: a single JSON object, members as text, numbers as their literal text.
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_float=str, parse_int=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for f in H.CITY_FIELDS:
        v = obj.get(f)
        out.append(None if v is None else (v if isinstance(v, str) else json.dumps(v)))
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_json_matches_python_parser(spark, data_root, folder):
    mid_dir = os.path.join(data_root, folder)
    if not os.path.isdir(mid_dir):
        pytest.skip("no such tables")
    table = pq.read_table(os.path.join(mid_dir, "city_json.parquet")).to_pylist()
    expected = {}
    for row in table:
        parsed = _expected_city(row["value"])
        if parsed is not None:
            expected[row["doc_id"]] = parsed
    loaded = H.city_json_load(spark, mid_dir).collect()
    assert len(loaded) == len({r["doc_id"] for r in loaded})
    got = {r["doc_id"]: (r["longitude"], r["city"], r["latitude"]) for r in loaded}
    assert got == expected
    rejected = {r["doc_id"] for r in H.rejected_city_docs(spark, mid_dir).collect()}
    assert rejected == {r["doc_id"] for r in table} - set(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partition_by_user_layout(spark, data_root, folder):
    mid_dir = os.path.join(data_root, folder)
    rows = Y.partition_by_user_layout(spark, mid_dir, 8).collect()
    parts = defaultdict(set)
    for r in rows:
        assert 0 <= r["part_no"] < 8
        parts[r["user_name"]].add(r["part_no"])
    assert all(len(p) == 1 for p in parts.values())
    log = pq.read_table(os.path.join(mid_dir, "click_log.parquet"), columns=["seq"]).column(0).to_pylist()
    assert Counter(r["seq"] for r in rows) == Counter(log)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebalance_layout(spark, data_root, folder):
    mid_dir = os.path.join(data_root, folder)
    rows = Y.rebalance_layout(spark, mid_dir, 8).collect()
    n = len(rows)
    sizes = Counter(r["part_no"] for r in rows)
    assert all(0 <= p < 8 for p in sizes) and max(sizes.values()) <= 1.1 * n / 8 + 1
    log = pq.read_table(os.path.join(mid_dir, "click_log.parquet"), columns=["seq"]).column(0).to_pylist()
    assert Counter(r["seq"] for r in rows) == Counter(log)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partition_map_tagging(spark, data_root, folder):
    mid_dir = os.path.join(data_root, folder)
    df = Y.partition_map_tagging(spark, mid_dir)
    rows = df.collect()
    log = pq.read_table(os.path.join(mid_dir, "click_log.parquet")).to_pylist()
    assert len(rows) == len(log)
    want = Counter((r["seq"], r["user_name"], None if r["url"] is None else len(r["url"])) for r in log)
    assert Counter((r["seq"], r["user_name"], r["url_len"]) for r in rows) == want


def test_buffered_chunks_hold_every_row(spark, small_dir, scratch):
    from tidemark.operators.custom import FolderSink, deliver_chunks

    df = Y.buffered_chunk_writer(spark, small_dir, 10)
    rows = df.collect()
    log = pq.read_table(os.path.join(small_dir, "click_log.parquet")).to_pylist()
    assert Counter((r["seq"], r["ts_ms"]) for r in rows) == Counter((r["seq"], r["ts_ms"]) for r in log)
    by_chunk = Counter(r["chunk_id"] for r in rows)
    assert max(by_chunk.values()) <= 10
    short = defaultdict(int)
    for cid, c in by_chunk.items():
        if c < 10:
            short[cid.rsplit("-", 1)[0]] += 1
    assert all(v == 1 for v in short.values())
    out = os.path.join(scratch, "chunks")
    first = deliver_chunks(df, FolderSink(out)).collect()
    again = deliver_chunks(df, FolderSink(out)).collect()  # a replay replaces, it does not add
    assert sorted(first) == sorted(again)
    assert sum(r["rows"] for r in first) == len(log)
    files = os.listdir(out)
    assert len(files) == len(by_chunk)
    delivered = spark.read.json(out)
    assert delivered.count() == len(log)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_hourly_uv_within_bound(spark, data_root, folder):
    mid_dir = os.path.join(data_root, folder)
    got = {r["hour_start"]: r["uv_est"] for r in A.approx_hourly_uv(spark, mid_dir).collect()}
    _, exact = duck_rows(
        "SELECT make_timestamp((ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000)) * 1000) AS h,"
        " count(DISTINCT user_name) FROM click_log WHERE user_name IS NOT NULL GROUP BY ALL", mid_dir)
    exact = dict(exact)
    assert set(got) == set(exact)
    for h, v in exact.items():
        assert abs(got[h] - v) <= max(0.1 * v, 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_lag_percentiles_rank_bound(spark, data_root, folder):
    mid_dir = os.path.join(data_root, folder)
    got = {r["hour_start"]: r for r in A.approx_lag_percentiles(spark, mid_dir).collect()}
    _, rows = duck_rows(
        "SELECT make_timestamp((arrival_ms - (((arrival_ms % 3600000) + 3600000) % 3600000)) * 1000) AS h,"
        " list(arrival_ms - ts_ms) FROM (SELECT DISTINCT seq, ts_ms, arrival_ms FROM click_log) GROUP BY ALL",
        mid_dir)
    assert set(got) == {h for h, _ in rows}
    for h, delays in rows:
        n = len(delays)
        r = got[h]
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            assert sum(d <= v for d in delays) >= (q - 0.01) * n
            assert sum(d < v for d in delays) <= (q + 0.01) * n


@pytest.mark.parametrize("text, city", [
    ('{"city":"a"}{"city":"b"}', None), ('{"city":"a"} x}', None), ("{'city':'a'}", None), ('{"city":"a\tb"}', None),
    ('{"city":"a"}] x', None), ('{"city":"a"},{"city":"b"}', None), ('["a"]', None), ("", None), (None, None),
    ('{"city":"a"}\n', "a"), ('{"x":{"city":1.5},"city":"abc"}', "abc"), ('{"city":1.50}', "1.50"),
    ('{"city":-1e+05,"x":[1]}', "-1e+05"), ('{"city":" q\\"1\\u00e9, 2"}', ' q"1\u00e9, 2'),
])
def test_city_json_takes_whole_objects_and_top_level_members(spark, text, city):
    row = H.parse_city_json(spark.createDataFrame([(1, text)], "doc_id BIGINT, value STRING")).first()
    assert (row["accepted"], row["city"] if row["accepted"] else None) == (city is not None, city)


def test_chunks_do_not_depend_on_how_the_input_is_split(spark, small_dir):
    clicks = spark.read.parquet(f"{small_dir}/click_log.parquet").select("seq", "url")
    chunks = [sorted(map(tuple, chunk_rows(clicks.repartition(n), 10, "seq BIGINT, url STRING, chunk_id STRING").collect()), key=str)
              for n in (2, 5)]
    assert chunks[0] == chunks[1] and len(chunks[0]) == clicks.count()
