"""Operators on small made-up rows, checked against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators.custom import window_aggregate_udf, window_process
from tidemark.operators.layout import partition_by_expr, with_partition_id
from tidemark.operators.routing import select_tag, split_even_odd
from tidemark.operators.scan import Running, keyed_scan, trailing_frame
from tidemark.sources.basic import sequence_scan, write_text


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A hot key with about a third of the rows, a few cold keys, NULL values mixed in.
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 6)}"
        val = None if rnd.random() < 0.05 else rnd.randint(-50, 50)
        rows.append((i, key, val))
    return rows


def _brute(rows):
    out = {}
    state = defaultdict(lambda: {"n": 0, "s": None, "mx": None, "first": None, "prev": None})
    for seq, key, val in rows:
        st = state[key]
        prev = st["prev"]
        st["n"] += 1
        if val is not None:
            st["s"] = (st["s"] or 0) + val
            st["mx"] = val if st["mx"] is None else max(st["mx"], val)
        if st["first"] is None and st["n"] == 1:
            st["first"] = ("set", val)
        out[seq] = (st["n"], st["s"], st["mx"], st["first"][1], prev)
        st["prev"] = val
    return out


def test_keyed_scan_matches_brute_force_for_any_bucket_width(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING, v INT")
    want = _brute(rows)
    by_key = defaultdict(list)
    for seq, key, val in rows:
        by_key[key].append((seq, val))
    nxt = {}
    for items in by_key.values():
        for i, (seq, _) in enumerate(items):
            nxt[seq] = items[i + 1][1] if i + 1 < len(items) else None
    for width in (1, 7, 50, 10_000):
        got = keyed_scan(df, ["key"], ["seq"], F.floor(F.col("seq") / width), [
            Running("n", "count"), Running("s", "sum", F.col("v")), Running("mx", "max", F.col("v")),
            Running("first", "first", F.col("v")), Running("prev", "previous", F.col("v")),
            Running("nxt", "next", F.col("v")),
        ]).collect()
        assert {r["seq"]: (r["n"], r["s"], r["mx"], r["first"], r["prev"]) for r in got} == want, width
        assert {r["seq"]: r["nxt"] for r in got} == nxt, width


def test_trailing_frame_matches_brute_force(spark):
    rows = _rows(300, 5)
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING, v INT")
    numbered = keyed_scan(df, ["key"], ["seq"], F.floor(F.col("seq") / 13), [Running("pos", "count")])
    got = trailing_frame(numbered, ["key"], "pos", 4, {"c": lambda w: F.count(F.lit(1)).over(w),
                                                        "s": lambda w: F.sum("v").over(w)}, chunk=5).collect()
    hist = defaultdict(list)
    want = {}
    for seq, key, v in rows:
        hist[key].append(v)
        last = hist[key][-4:]
        vals = [x for x in last if x is not None]
        want[seq] = (len(last), sum(vals) if vals else None)
    assert {r["seq"]: (r["c"], r["s"]) for r in got} == want


def test_split_select_and_sequence(spark):
    tagged = split_even_odd(sequence_scan(spark, 1, 100, 4), "id")
    first = sorted(r["id"] for r in select_tag(tagged, "first").collect())
    assert first == list(range(2, 101, 2))
    assert select_tag(tagged, "second").count() == 50


def test_custom_partitioning_puts_rows_where_asked(spark):
    df = sequence_scan(spark, 0, 99, 3)
    placed = with_partition_id(partition_by_expr(df, 2, (F.col("id") % 2).cast("int"))).collect()
    assert all(r["part_no"] == r["id"] % 2 for r in placed)


def test_text_sink_file_count(spark, scratch):
    import os

    out = os.path.join(scratch, "text-out")
    write_text(sequence_scan(spark, 1, 50), out, 2)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 2
    assert sorted(int(x["value"]) for x in spark.read.text(out).collect()) == list(range(1, 51))


def test_text_sink_keeps_fields_in_place_and_older_files(spark, scratch):
    import os

    out = os.path.join(scratch, "text-fields")
    df = spark.createDataFrame([("a", None, 3), (None, "b", None)], "x STRING, y STRING, z INT")
    write_text(df, out, 1)
    with pytest.raises(Exception, match="(?i)already exists"):
        write_text(df, out, 1)
    assert {r["value"] for r in spark.read.text(out).collect()} == {"a\t\t3", "\tb\t"}


def test_grouped_udf_and_window_process(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", 2), ("b", 2), ("b", 9)], "k STRING, v BIGINT")

    def spread(s: pd.Series) -> float:
        return float(s.max() - s.min())

    got = {r["k"]: r["spread"] for r in window_aggregate_udf(df, ["k"], "v", spread, "double", "spread").collect()}
    assert got == {"a": 4.0, "b": 7.0}

    def summary(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [key[0]], "n": [len(rows)], "path": [",".join(map(str, sorted(rows["v"])))]})

    out = {r["k"]: (r["n"], r["path"]) for r in window_process(df, ["k"], summary, "k STRING, n BIGINT, path STRING")
           .collect()}
    assert out == {"a": (2, "1,5"), "b": (3, "2,2,9")}


def test_sessions_match_brute_force_for_any_bucket_width(spark):
    from tidemark.operators.windows import assign_sessions

    rnd = random.Random(11)
    rows, t = [], {}
    for i in range(500):
        key = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(0, 5)}"
        t[key] = t.get(key, 0) + rnd.choice([0, 500, 1000, 1999, 2000, 2001, 3000, 9000])
        rows.append((i, key, t[key]))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING, ts BIGINT")
    want = {}
    for key in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        start, last = None, None
        for seq, _, ts in mine:
            if last is None or ts - last > 2000:
                start = ts
            want[seq] = start
            last = ts
    for width in (1, 7, 60, 10**9):
        got = assign_sessions(df, ["key"], "ts", "seq", 2000, bucket_rows=width).collect()
        assert {r["seq"]: r["session_start_ms"] for r in got} == want, width


def test_position_in_runs_matches_brute_force(spark):
    from tidemark.operators.scan import position_in_runs

    rnd = random.Random(21)
    rows = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(0, 4)}"
        rows.append((i, key, rnd.randint(0, 30)))
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING, v BIGINT")
    want, last, pos = {}, {}, {}
    for seq, key, v in rows:
        if key not in last or abs(v - last[key]) >= 20:
            pos[key] = 1
        else:
            pos[key] += 1
        last[key] = v
        want[seq] = pos[key]
    for width in (1, 9, 64, 10_000):
        got = position_in_runs(df, ["key"], ["seq"], F.floor(F.col("seq") / width), "v",
                               lambda p, c: F.abs(c - p) >= 20).collect()
        assert {r["seq"]: r["run_pos"] for r in got} == want, width


def test_random_placement_keeps_every_row(spark):
    from tidemark.operators.layout import shuffle_randomly

    df = sequence_scan(spark, 1, 1000, 4)
    placed = with_partition_id(shuffle_randomly(df, 5, seed=3)).collect()
    assert sorted(r["id"] for r in placed) == list(range(1, 1001))
    assert {r["part_no"] for r in placed} <= set(range(5))


def test_hot_key_is_split_by_bucket_in_the_plan(spark):
    # A key holding a third of the rows must not be shuffled by the key alone.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 17}") for i in range(3000)]
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING")
    scanned = keyed_scan(df, ["key"], ["seq"], F.floor(F.col("seq") / 100), [Running("n", "count")])
    scanned.write.format("noop").mode("overwrite").save()
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    big_shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning(key" in line]
    assert big_shuffles and all("_scan_bucket0" in line for line in big_shuffles[:1])
    counts = {r["seq"]: r["n"] for r in scanned.collect()}
    assert counts[2997] == sum(1 for s, k in rows if k == "hot")
