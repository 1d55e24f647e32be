"""Aggregates written in Python give the same result for any split of the rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pytest

from tidemark.operators import aggregates


class MostFrequent(aggregates.Accumulator):
    """The most frequent value and its count, the smallest among equals."""

    def create(self) -> Counter:
        return Counter()

    def add(self, state: Counter, rows: pd.DataFrame) -> Counter:
        state.update(rows["url"].dropna())
        return state

    def merge(self, state: Counter, other: Counter) -> Counter:
        return state + other

    def finish(self, state: Counter) -> str | None:
        return min(state, key=lambda url: (-state[url], url)) if state else None


@pytest.mark.parametrize("parts, in_task", [(1, 50_000), (7, 50_000), (5, 2)])
def test_result_does_not_depend_on_the_split(spark, monkeypatch, parts, in_task):
    monkeypatch.setattr(aggregates, "GROUPS_IN_TASK", in_task)
    big = 2**60 + 1
    rows = [(("a", "b", None)[i % 3], big if i % 5 else None, f"/{i * i % 7}" if i % 4 else None) for i in range(600)] + [("only nulls", 1, None)]
    groups = defaultdict(Counter)
    for user, number, url in rows:
        groups[user, number].update([url] if url else [])
    df = spark.createDataFrame(rows, "user STRING, number BIGINT, url STRING").repartition(parts)
    got = aggregates.aggregate_with(df, ["user", "number"], ["url"], MostFrequent(), "string", "top").collect()
    assert len(got) == len(groups)
    assert {(r["user"], r["number"]): r["top"] for r in got} == {k: MostFrequent().finish(c) for k, c in groups.items()}
    assert aggregates.aggregate_with(df.limit(0), ["user"], ["url"], MostFrequent(), "string", "top").count() == 0
