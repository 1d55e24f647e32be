"""Every stage of the corpus pipeline over odd rows. All texts, the credential among them, are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

from .test_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, copy string, of string, document string, score double"
SECRET = "password=abcdefgh1234"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels by which texts with one word are toxic, and the labelled texts."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, prose(i, 60) + (" vile scum" * 3 if i % 2 else ""), "en", "a", None, 7, "c", "o", "d", 0.5) for i in range(200)]
    spark.createDataFrame(texts, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(None, prose(900, 50)), (901, None), (902, ""), (903, " \n"), (904, prose(1, 30_000)), (905, prose(5, 80)), (906, prose(5, 80)),
             (907, prose(7, 40)), (907, prose(7, 40)), (908, prose(8, 40) + " " + SECRET), (909, "x" * 200_000)]
    rows = [(i, t, None, "ab"[n % 2] if n else None, None, 7, "c", "o", "d", 0.5) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(found) -> Counter:
    return Counter(r.doc_id for r in found)


def test_stages_keep_columns_and_handle_odd_rows(spark, folder, docs):
    everything = ids(docs.collect())
    expected = {"toxicity": everything, "near copies": everything - Counter([906]), "secrets": everything}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and found.dtypes == docs.dtypes, name
        rows = found.collect()
        assert all(r[5:] == (7, "c", "o", "d", 0.5) for r in rows), name
        if name in expected:
            assert ids(rows) == expected[name], name
        if name == "secrets":
            assert not any(SECRET in (r.text or "") for r in rows)
        if name == "source mix":
            assert rows and max(ids(rows).values()) <= 6
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert ids(tokens) == everything and all(r.restored for r in tokens)


def test_stages_take_empty_tables(spark, folder, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.filter("false"), folder).count() == 0, name


def test_the_pipeline_drops_toxic_documents(spark, folder):
    assert set(ids(corpus_pipeline.run(spark, folder).collect())) <= set(range(0, 200, 2))
