"""Event-time timers on streams: ten seconds after each click, report that user's
lifetime click count up to the report time.

A ``transformWithStateInPandas`` processor per user keeps the clicks not yet covered
by a fired report (a map from event time to count) and the count already reported.
Each click registers a timer at ``ts + delay``; equal timers of a user collapse into
one. When the watermark passes a timer, the clicks at or before it are folded into
the reported count and one row is emitted. State and timers live in the checkpoint,
so they survive restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.functions.time import ms_to_ts
from tidemark.operators.windows import duration

REPORT_SCHEMA = "user_name STRING, timer_ms BIGINT, pv BIGINT"


class PeriodicCountProcessor(StatefulProcessor):
    """Per-user reports ``delay_ms`` of event time after each click."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.reported = handle.getValueState("reported", "n BIGINT")
        self.pending = handle.getMapState("pending", "ts BIGINT", "n BIGINT")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for ts, n in batch.groupby("ts_ms").size().items():
                k = (int(ts),)
                old = self.pending.getValue(k) if self.pending.containsKey(k) else None
                self.pending.updateValue(k, (int(n) + (old[0] if old else 0),))
                self.handle.registerTimer(int(ts) + self.delay_ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fire = expiredTimerInfo.getExpiryTimeInMs()
        total = self.reported.get()[0] if self.reported.exists() else 0
        due = [(k, v) for k, v in self.pending.iterator() if k[0] <= fire]
        for k, v in due:
            total += v[0]
            self.pending.removeKey(k)
        self.reported.update((total,))
        yield pd.DataFrame({"user_name": [key[0]], "timer_ms": [fire], "pv": [total]})

    def close(self) -> None:
        pass


def periodic_user_pv_stream(clicks: DataFrame, delay_ms: int = 10_000, disorder_ms: int = 5_000) -> DataFrame:
    """Reports per user and timer as the event-time watermark passes each timer.

    ``disorder_ms`` bounds how late a click may arrive and still be counted.
    """
    timed = clicks.where(F.col("user_name").isNotNull()).select(
        "user_name", "ts_ms", ms_to_ts(F.col("ts_ms")).alias("ts")
    ).withWatermark("ts", duration(disorder_ms))
    return timed.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=PeriodicCountProcessor(delay_ms),
        outputStructType=REPORT_SCHEMA,
        outputMode="Append",
        timeMode="EventTime",
    )


TIMER_EVENT_SCHEMA = "kind STRING, user_name STRING, seq BIGINT, time_ms BIGINT"


class ArrivalAndTimerProcessor(StatefulProcessor):
    """Emit an ``arrival`` row per click and a ``fired`` row per distinct per-user timer."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for ts in batch["ts_ms"].unique():
                self.handle.registerTimer(int(ts) + self.delay_ms)
            yield pd.DataFrame({"kind": "arrival", "user_name": key[0], "seq": batch["seq"].astype("int64"),
                                "time_ms": batch["ts_ms"].astype("int64")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"kind": ["fired"], "user_name": [key[0]], "seq": pd.array([None], dtype="Int64"),
                            "time_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


def event_time_timers_stream(clicks: DataFrame, delay_ms: int = 10_000, disorder_ms: int = 5_000) -> DataFrame:
    """Arrival rows as clicks come in; fired rows as the watermark passes each timer."""
    timed = clicks.where(F.col("user_name").isNotNull()).select(
        "seq", "user_name", "ts_ms", ms_to_ts(F.col("ts_ms")).alias("ts")
    ).withWatermark("ts", duration(disorder_ms))
    return timed.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=ArrivalAndTimerProcessor(delay_ms),
        outputStructType=TIMER_EVENT_SCHEMA,
        outputMode="Append",
        timeMode="EventTime",
    )


MOVING_AVG_SCHEMA = "seq BIGINT, user_name STRING, ts_ms BIGINT, avg_ts BIGINT"


class MovingAverageProcessor(StatefulProcessor):
    """Per user, the floored mean event time of each click and the ``preceding`` before it,
    in (second, seq) order.

    Clicks wait in a list until the watermark has passed the end of their second, so
    every click of that second is present; they are then emitted in order and the last
    ``preceding`` event times are kept for the next ones.
    """

    def __init__(self, preceding: int = 3):
        self.preceding = preceding

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", "ts_ms BIGINT, seq BIGINT")
        self.recent = handle.getValueState("recent", "ts ARRAY<BIGINT>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            self.pending.appendList([(int(t), int(s)) for t, s in zip(batch["ts_ms"], batch["seq"])])
            for sec in (batch["ts_ms"] // 1000).unique():
                self.handle.registerTimer(int(sec) * 1000 + 999)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fire = expiredTimerInfo.getExpiryTimeInMs()
        rows = list(self.pending.get()) if self.pending.exists() else []
        due = sorted((r for r in rows if (r[0] // 1000) * 1000 + 999 <= fire), key=lambda r: (r[0] // 1000, r[1]))
        if not due:
            return
        recent = list(self.recent.get()[0]) if self.recent.exists() else []
        out = []
        for ts, seq in due:
            window = recent[-self.preceding:] + [ts]
            out.append((seq, key[0], ts, sum(window) // len(window)))
            recent = window
        self.recent.update((recent[-self.preceding:],))
        rest = [r for r in rows if (r[0] // 1000) * 1000 + 999 > fire]
        if rest:
            self.pending.put(rest)
        else:
            self.pending.clear()
        yield pd.DataFrame(out, columns=["seq", "user_name", "ts_ms", "avg_ts"])

    def close(self) -> None:
        pass


def moving_avg_stream(clicks: DataFrame, preceding: int = 3, disorder_ms: int = 5_000) -> DataFrame:
    """Moving average of event times per user, emitted as the watermark closes each second."""
    timed = clicks.where(F.col("user_name").isNotNull()).select(
        "seq", "user_name", "ts_ms", ms_to_ts(F.col("ts_ms")).alias("ts")
    ).withWatermark("ts", duration(disorder_ms))
    return timed.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=MovingAverageProcessor(preceding),
        outputStructType=MOVING_AVG_SCHEMA,
        outputMode="Append",
        timeMode="EventTime",
    )


FOLLOWUP_SCHEMA = "user_name STRING, fire_ms BIGINT, clicks BIGINT"


class FollowUpProcessor(StatefulProcessor):
    """A follow-up ``delay_ms`` of processing time after clicks arrive, one per user and time.

    Clicks arriving in the same micro-batch share one timer (their processing time is
    the batch's); the count of clicks per timer is kept in state until it fires.
    """

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "fire BIGINT", "n BIGINT")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        fire = timerValues.getCurrentProcessingTimeInMs() + self.delay_ms
        n = sum(len(batch) for batch in rows)
        old = self.waiting.getValue((fire,)) if self.waiting.containsKey((fire,)) else None
        self.waiting.updateValue((fire,), (n + (old[0] if old else 0),))
        self.handle.registerTimer(fire)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fire = expiredTimerInfo.getExpiryTimeInMs()
        n = self.waiting.getValue((fire,))[0] if self.waiting.containsKey((fire,)) else 0
        self.waiting.removeKey((fire,))
        yield pd.DataFrame({"user_name": [key[0]], "fire_ms": [fire], "clicks": [n]})

    def close(self) -> None:
        pass


def processing_time_followups_stream(clicks: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Follow-ups ``delay_ms`` of processing time after each user's clicks arrive."""
    users = clicks.where(F.col("user_name").isNotNull()).select("seq", "user_name")
    return users.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=FollowUpProcessor(delay_ms),
        outputStructType=FOLLOWUP_SCHEMA,
        outputMode="Append",
        timeMode="ProcessingTime",
    )
