"""Small hand-checked inputs with known answers (window counts, top-N, sessions, moving
averages, timers, watermark transcripts, running extremes, levels, words, joins, lookups).

Each test writes tiny tables into a fresh data folder and runs the real jobs on it. All rows are
invented for these tests. Answers on the shared click file are worked out by plain loops over it.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from tidemark.plans import clicks as C
from tidemark.plans import lateness as L
from tidemark.plans import levels as V
from tidemark.plans import running as R
from tidemark.plans import text as X
from tidemark.plans import timers as T
from tidemark.plans import windows as W

CLICK_SCHEMA = "seq BIGINT, user_name STRING, url STRING, ts_ms BIGINT, arrival_ms BIGINT"

# A small click file in arrival (and time) order: user, url, ts_ms.
CLICK_FILE = [
    ("Nora", "./start", 400), ("Omar", "./start", 1300), ("Nora", "./basket", 1900), ("Pia", "./item?id=7", 4600),
    ("Nora", "./basket", 5200), ("Omar", "./basket", 5900), ("Nora", "./item?id=7", 8800), ("Nora", "./start", 10100),
    ("Omar", "./start", 12700), ("Nora", "./start", 14900), ("Pia", "./start", 16000), ("Nora", "./item?id=3", 16500),
    ("Nora", "./start", 21800),
]


def window_rows(size: int, slide: int) -> dict[int, list[tuple[str, str]]]:
    """(user, url) of the clicks in every window that has any, by the window's end."""
    found: dict[int, list[tuple[str, str]]] = {}
    for user, url, ts in CLICK_FILE:
        for end in range(slide, ts + size + 1, slide):
            if end - size <= ts < end:
                found.setdefault(end, []).append((user, url))
    return found


def times_of(user: str) -> list[int]:
    return [ts for u, _, ts in CLICK_FILE if u == user]


USERS = sorted({u for u, _, _ in CLICK_FILE})


def moving_averages() -> dict[str, list[int]]:
    """Mean of each click's time and the up to three before it, rounded down."""
    return {u: [sum(t[max(0, i - 3) : i + 1]) // len(t[max(0, i - 3) : i + 1]) for i in range(len(t))] for u in USERS for t in [times_of(u)]}


def ten_second_reports() -> list[tuple[str, int, int]]:
    """(user, time, clicks so far) ten seconds after each click."""
    return sorted((u, t + 10_000, sum(x <= t + 10_000 for x in times_of(u))) for u in USERS for t in times_of(u))


def _folder(spark, scratch, tables: dict[str, tuple[list, str]]) -> str:
    folder = tempfile.mkdtemp(dir=scratch)
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _clicks(rows):
    return [(i + 1, u, url, ts, ts) for i, (u, url, ts) in enumerate(rows)]


@pytest.fixture(scope="module")
def click_dir(spark, scratch):
    return _folder(spark, scratch, {"click_log": (_clicks(CLICK_FILE), CLICK_SCHEMA)})


def _t(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def _by_end(rows, label="user_name", value="cnt"):
    out = {}
    for r in rows:
        out.setdefault(r["window_end"], {})[r[label]] = r[value]
    return out


def _user_counts(size: int, slide: int) -> dict[dt.datetime, dict[str, int]]:
    return {_t(end): dict(Counter(u for u, _ in rows)) for end, rows in window_rows(size, slide).items()}


def test_tumbling_user_counts(spark, click_dir):
    got = _by_end(W.tumble_user_count(spark, click_dir).collect())
    assert got == _user_counts(10_000, 10_000)
    assert got[_t(10_000)] == {"Nora": 4, "Omar": 2, "Pia": 1}


def test_sliding_user_counts(spark, click_dir):
    got = _by_end(W.sliding_user_count(spark, click_dir, size_ms=10_000, slide_ms=5_000).collect())
    assert got == _user_counts(10_000, 5_000)


def test_cumulating_counts(spark, click_dir):
    got = _by_end(W.cumulate_user_count(spark, click_dir, step_ms=5_000, max_ms=10_000).collect())
    halves = {e: c for e, c in _user_counts(5_000, 5_000).items() if e.second % 10 == 5}
    assert got == halves | _user_counts(10_000, 10_000)


def test_cumulating_hour_windows(spark, scratch):
    m = 60_000
    rows = [("Ida", "./a", 12 * m), ("Jon", "./b", 29 * m), ("Jon", "./a", 30 * m), ("Kim", "./a", 75 * m), ("Kim", "./c", 101 * m)]
    folder = _folder(spark, scratch, {"click_log": (_clicks(rows), CLICK_SCHEMA)})
    got = {(r["window_start"], r["window_end"], r["user_name"]): r["cnt"]
           for r in W.cumulate_user_count(spark, folder).collect()}
    assert got == {
        (_t(0), _t(30 * m), "Ida"): 1, (_t(0), _t(30 * m), "Jon"): 1,
        (_t(0), _t(60 * m), "Ida"): 1, (_t(0), _t(60 * m), "Jon"): 2,
        (_t(60 * m), _t(90 * m), "Kim"): 1, (_t(60 * m), _t(120 * m), "Kim"): 2,
    }


def test_top_two_urls(spark, click_dir):
    got = {}
    for r in W.sliding_top_urls(spark, click_dir).collect():
        got.setdefault(r["window_end"], []).append((r["rank"], r["url"], r["cnt"]))
    ranked = {e: sorted(Counter(url for _, url in rows).items(), key=lambda x: (-x[1], x[0]))[:2] for e, rows in window_rows(10_000, 5_000).items()}
    assert {k: sorted(v) for k, v in got.items()} == {_t(e): [(i, url, n) for i, (url, n) in enumerate(top, 1)] for e, top in ranked.items()}


def test_group_counts_leader_and_unique_visitors(spark, click_dir):
    assert {r["user_name"]: r["cnt"] for r in R.user_group_count(spark, click_dir).collect()} == {"Nora": 8, "Omar": 3, "Pia": 2}
    leader = R.most_active_user(spark, click_dir).first()
    assert (leader["user_name"], leader["cnt"]) == ("Nora", 8)
    uv = {r["window_end"]: r["uv"] for r in W.tumble_unique_visitors(spark, click_dir).collect()}
    assert uv == {_t(10_000): 3, _t(20_000): 3, _t(30_000): 1}


def test_pv_per_uv(spark, click_dir):
    got = {r["window_end"]: (r["pv"], r["uv"]) for r in W.sliding_pv_per_uv(spark, click_dir).collect()}
    assert got == {_t(e): (len(rows), len({u for u, _ in rows})) for e, rows in window_rows(10_000, 2_000).items()}


def test_sessions(spark, click_dir):
    got = sorted((r["user_name"], r["session_start"], r["session_end"], r["cnt"])
                 for r in W.session_user_count(spark, click_dir).collect())
    want = []
    for user in USERS:
        runs = []
        for ts in times_of(user):
            if runs and ts - runs[-1][-1] < 2000:
                runs[-1].append(ts)
            else:
                runs.append([ts])
        want += [(user, _t(run[0]), _t(run[-1] + 2000), len(run)) for run in runs]
    assert got == sorted(want)


def test_moving_average(spark, click_dir):
    got = {}
    for r in sorted(R.moving_avg_ts(spark, click_dir).collect(), key=lambda r: r["seq"]):
        got.setdefault(r["user_name"], []).append(r["avg_ts"])
    assert got == moving_averages()
    assert got["Omar"] == [1300, 3600, 6633]


def test_periodic_reports(spark, click_dir):
    got = sorted((r["user_name"], r["timer_ms"], r["pv"]) for r in T.periodic_user_pv(spark, click_dir).collect())
    assert got == ten_second_reports()


def test_every_fifth_and_changelog(spark, click_dir):
    fifth = [(r["user_name"], r["avg_ts"]) for r in R.every_fifth_avg_ts(spark, click_dir).collect()]
    assert fifth == [("Nora", (400 + 1900 + 5200 + 8800 + 10100) // 5)]
    omar = sorted((r["seq"], r["op"], r["cnt"]) for r in R.user_count_changelog(spark, click_dir).collect()
                  if r["user_name"] == "Omar")
    assert [(op, c) for _, op, c in sorted(omar, key=lambda x: (x[0], x[1] != "-U"))] == [
        ("+I", 1), ("-U", 1), ("+U", 2), ("-U", 2), ("+U", 3)]


def test_average_of_many_clicks_is_rounded_down(spark, scratch):
    # Two million clicks whose mean lies less than a millionth below a whole number.
    n = 2_000_005
    clicks = spark.range(1, n + 1).selectExpr(
        "id AS seq", "'Ida' AS user_name", "'./a' AS url", f"CASE WHEN id = {n} THEN 6 ELSE 7 END AS ts_ms", "id AS arrival_ms"
    ).selectExpr("seq", "user_name", "url", "CAST(ts_ms AS BIGINT) AS ts_ms", "arrival_ms")
    folder = tempfile.mkdtemp(dir=scratch)
    clicks.write.parquet(os.path.join(folder, "click_log.parquet"))
    last = R.every_fifth_avg_ts(spark, folder).filter(f"n = {n}").first()
    assert last["avg_ts"] == 6


def test_watermark_transcript(spark, scratch):
    # The window up to 10 s closes once a click at 15 s or later has come; the next one stays open.
    rows = [("Ida", "./a", 700), ("Jon", "./a", 9300), ("Ida", "./b", 4100), ("Ida", "./a", 9999), ("Jon", "./b", 15_001)]
    folder = _folder(spark, scratch, {"click_log": (_clicks(rows), CLICK_SCHEMA)})
    got = sorted((r["window_start"], r["user_name"], r["cnt"])
                 for r in L.watermarked_tumble_user_count(spark, folder).collect())
    assert got == [(_t(0), "Ida", 3), (_t(0), "Jon", 1)]


def test_out_of_order_watermark_and_late_rows(spark, scratch):
    rows = [("Ida", "./a", 4200), ("Jon", "./b", 5100), ("Jon", "./a", 4700), ("Ida", "./b", 6050), ("Ida", "./a", 5800)]
    folder = _folder(spark, scratch, {"click_log": (_clicks(rows), CLICK_SCHEMA)})
    wm = [r["wm"] for r in sorted(L.watermark_lag_audit(spark, folder).collect(), key=lambda r: r["seq"])]
    assert wm == [None, 4199, 5099, 5099, 6049]
    late = L.late_click_side_output(spark, folder, delay_ms=0, size_ms=1000, grace_ms=0).collect()
    assert sorted(r["ts_ms"] for r in late) == [4700, 5800]


def _topic(rows):
    # Kafka-shaped records: value monitor \t car \t time \t speed, arriving one second apart.
    out = []
    for i, (k, a, v) in enumerate(rows):
        value = f"{k}\t{a}\t2026-03-02 00:00:{i:02d}\t{v}".encode()
        out.append((str(k).encode(), value, "t", 0, i, dt.datetime(2026, 3, 2, 0, 0, i), 0))
    return out


TOPIC_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
                "timestampType INT")


def test_latest_levels(spark, scratch):
    levels = [(5000, "u1", 300), (6000, "u2", 300), (7000, "u3", 500), (5500, "u3", 900)]
    folder = _folder(spark, scratch, {"level_log": (levels, V.LEVEL_SCHEMA)})
    dist = sorted(tuple(r) for r in V.latest_level_distribution(spark, folder).collect())
    assert dist == [(300, 2, 6000), (500, 1, 7000)]
    folder = _folder(spark, scratch, {"level_log": ([*levels, (8000, "u2", 500)], V.LEVEL_SCHEMA)})
    dist = sorted(tuple(r) for r in V.latest_level_distribution(spark, folder).collect())
    assert dist == [(300, 1, 5000), (500, 2, 8000)]


def test_words(spark, scratch):
    lines = [("w.txt", 1, "copper kite"), ("w.txt", 2, "copper"), ("w.txt", 3, "seven copper lanterns"),
             ("w.txt", 4, ""), ("w.txt", 5, "   "), ("w.txt", 6, " a  b\t c ")]
    folder = _folder(spark, scratch, {"word_lines": (lines, "file_name STRING, line_no BIGINT, line STRING")})
    counts = {r["word"]: r["cnt"] for r in X.word_count_batch(spark, folder).collect()}
    assert counts == {"copper": 3, "kite": 1, "seven": 1, "lanterns": 1, "": 3, "a": 1, "b\t": 1, "c": 1}
    runs = [r["cnt"] for r in sorted(X.word_count_running(spark, folder).collect(),
                                     key=lambda r: (r["line_no"], r["pos"])) if r["word"] == "copper"]
    assert runs == [1, 2, 3]
    toks = [(r["line_no"], r["pos"], r["word"]) for r in X.tokenize_lines(spark, folder).collect()
            if r["line_no"] >= 4]
    assert sorted(toks) == [(4, 1, ""), (6, 1, ""), (6, 2, "a"), (6, 3, ""), (6, 4, "b\t"), (6, 5, "c")]


def test_number_routes(spark, scratch):
    values = [(1, "101"), (2, "100"), (3, "abc"), (4, "101.5"), (5, " 101"), (6, "+102"), (7, None), (8, "")]
    folder = _folder(spark, scratch, {"number_text": (values, "seq BIGINT, value STRING")})
    routes = {r["seq"]: r["route"] for r in X.number_side_output(spark, folder).collect()}
    assert routes == {1: "main", 2: "side", 3: "side", 4: "side", 5: "side", 6: "main", 7: "side", 8: "side"}


def test_fanout_strings(spark, scratch):
    rows = [("Marry", "./home", 2000), ("Bob", None, 2050), ("Cy", "./x", 2345)]
    folder = _folder(spark, scratch, {"click_log": (_clicks(rows), CLICK_SCHEMA)})
    got = sorted((r["seq"], r["ord"], r["text"]) for r in C.click_fanout(spark, folder).collect())
    assert got == [
        (1, 1, "Marryclick:./home"), (1, 2, "Event{user='Marry', url='./home', timestamp=1970-01-01 00:00:02.0}"),
        (2, 1, "Bob"), (2, 2, "Bob"), (2, 3, "Event{user='Bob', url='null', timestamp=1970-01-01 00:00:02.05}"),
        (3, 1, "Event{user='Cy', url='./x', timestamp=1970-01-01 00:00:02.345}"),
    ]
