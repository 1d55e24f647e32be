"""Connected components against a plain search, in one task and in many."""

from __future__ import annotations

import random

import pytest

from tidemark.llm.components import connected_components


@pytest.mark.parametrize("one_task", [0, 60, 10**6])
def test_components_equal_a_plain_search(spark, one_task):
    pick = random.Random(4)
    edges = [(pick.randrange(200), pick.randrange(200)) for _ in range(110)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5), (7, 5000), (5000, 7)]
    group = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in group:
        for a, b in edges:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5), one_task).collect()
    assert {r.node: r.component for r in found} == group and len(found) == len(group)
    assert connected_components(spark.createDataFrame([], "a long, b long"), one_task).count() == 0


def test_few_links_take_few_jobs(spark):
    context = spark.sparkContext
    context.setJobGroup("chain of links", "")
    found = connected_components(spark.range(1000).selectExpr("id as a", "id + 1 as b"))
    assert found.filter("component = 0").count() == 1001
    assert len(context.statusTracker().getJobIdsForGroup("chain of links")) < 12
    context.setLocalProperty("spark.jobGroup.id", None)
