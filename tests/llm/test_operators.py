"""The training-data operators on small tables built here, against brute force, round trips and held-out rows.

All texts, secrets among them, are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidemark.llm import (
    fingerprints,
    language,
    language_model,
    mixing,
    neighbour_graph,
    ngram_join,
    piece_codec,
    secret_scan,
    substring_dedup,
    toxicity,
)
from tidemark.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, slice string"
WORDS = "alpha bravo delta echo golf hotel india kilo lima mike oscar papa romeo sierra tango victor yankee zulu".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def frame(spark, texts: dict[int | None, str | None] | list[tuple], source: str = "s"):
    """Documents with further columns whose names the operators also use."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, source, None, "x", "y") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, a null id, a repeated row, one very long text and characters beyond the BMP."""
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, prose(1, 40)), (5, prose(2, 60)), (5, prose(2, 60)), (6, "x" * 300_000), (7, "é😀 漢字 %41"), (8, prose(3, 5000))]
    return frame(spark, rows)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.filter("false")


def test_words_match_the_pattern():
    texts = ["", None, "a  b\x0bc", "\x1fd é f ", prose(4, 9)]
    words = split_words(pa.array(texts))
    assert words.counts.tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert split_words(pa.array(["Ab aB"]), lower=True).hashes.tolist() == [split_words(pa.array(["ab"])).hashes[0]] * 2


def variants(bases: int, documents: int, edits: int) -> dict[int, str]:
    """Texts of 80 words, each a copy of one of the first ``bases`` with fewer than ``edits`` words changed."""
    texts = {i: prose(i % bases, 80) for i in range(documents)}
    for i in range(bases, documents):
        words = texts[i].split()
        for at in random.Random(i).sample(range(80), i % edits):
            words[at] = f"changed{i % 7}"
        texts[i] = " ".join(words).upper() if i % 2 else " ".join(words)
    return texts


def assert_grouped(spark, texts: dict[int, str]) -> None:
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in texts.items() for w in [t.lower().split()]}
    links = [(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group, before = {i: i for i in texts}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(frame(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}


def test_similar_documents_match_brute_force(spark, odd, empty):
    assert_grouped(spark, variants(bases=25, documents=100, edits=4))
    rows = ngram_join.similar_documents(odd).collect()
    assert len(rows) == 9 and all(r["component_id"] == r["doc_id"] for r in rows)
    assert ngram_join.similar_documents(empty).count() == 0


@pytest.mark.parametrize("block", [1_000, 200_000])
def test_many_variants_of_a_text_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "LONG_LIST", 5)
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
    assert_grouped(spark, variants(bases=3, documents=200, edits=6))


def test_frequent_ngrams_stand_out_among_a_billion():
    """An n-gram of a long list hardly ever counts among the rarest of a text, whatever else shares its count."""
    others = np.random.default_rng(1).poisson(1.4e9 / ngram_join.COUNTS, 1_000_000)
    assert np.mean(others + ngram_join.LONG_LIST < np.quantile(others, 0.15)) < 0.0005


def test_lists_in_parts_match_brute_force(spark, monkeypatch):
    """Texts with many exact copies and one near copy: two sets, whose common n-grams are sorted in two parts."""
    monkeypatch.setattr(ngram_join, "LIST_ROWS", 5)
    texts = {i: prose(i % 12, 80) for i in range(144)}
    assert_grouped(spark, texts | {144 + i: f"{texts[i]} changed" for i in range(12)})


def test_remove_repeats_matches_brute_force(spark, odd, empty):
    shared = prose(99, 30)
    texts = {i: f"{prose(i + 200, 20 + i)} {shared if i % 3 else ''} {prose(i // 2 + 300, 15)}" for i in range(30)}
    seen, want = {}, {}
    for i, text in texts.items():
        words = text.split()
        gone = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in substring_dedup.remove_repeats(frame(spark, texts)).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 300
    assert [r["n_removed"] for r in substring_dedup.remove_repeats(odd).collect()] == [0] * 9
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_toxic_texts_are_told_apart(spark, odd, empty):
    texts = {i: prose(i, 50) + (" you rotten wretch, begone" if i % 4 == 0 else " thank you") for i in range(400)}
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1000, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(labels, docs)
    held_out = [r for r in toxicity.score_toxicity(docs, model).collect() if r["doc_id"] >= 300]
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in held_out]) > 0.95
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.score_toxicity(odd, toxicity.fit_toxicity(labels.filter("false"), empty)).count() == 9


def test_mix_meets_targets(spark, odd, empty):
    docs = frame(spark, {i: prose(i, 5 + i % 40) for i in range(600)}, "a").unionByName(frame(spark, {1000 + i: prose(i, 20) for i in range(60)}, "b"))
    mixed = mixing.mix_documents(docs, mixing.word_count(F.col("text")), F.lit(1.0))
    rows = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect()
    size = {r["source"]: r["size"] for r in rows}
    # Two sevenths would be more than three times what b holds.
    assert {r["source"]: r["target"] for r in rows} == pytest.approx({"a": size["a"] - 2 * size["b"], "b": 3 * size["b"]})
    assert all(abs(r["taken"] - r["target"]) <= 45 for r in rows) and mixed.filter("taken > 3 * size").count() == 0
    assert sorted(mixed.collect()) == sorted(mixing.mix_documents(docs.repartition(5), mixing.word_count(F.col("text")), F.lit(1.0)).collect())
    assert mixing.mix_documents(odd, mixing.word_count(F.col("text")), F.lit(None).cast("double")).count() == 9
    assert mixing.mix_documents(empty, mixing.word_count(F.col("text")), F.lit(1.0)).count() == 0


def test_secrets_under_layers():
    secret = "password=hunter2hunter2"
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for hidden in (secret.replace("=", "%3D"), secret.replace("=", "\\u003d"), base64.b64encode(secret.encode()).decode(), packed, base64.b64encode(packed.encode()).decode()):
        text = f"see é {hidden} there"
        plain, found = secret_scan.find_secrets(text)
        assert not plain and [(text[a:b], kind) for a, b, kind in found] == [(hidden, "assign")]
        assert secret_scan.mask_secrets(text) == "see é [assign] there"
    assert secret_scan.find_secrets("token: short, AKIA" + "B" * 12 + " " + "0f" * 16)[0] == [(14, 30, "access"), (31, 63, "hex")]


def test_encoded_secrets_are_found_at_every_place():
    one, two = (base64.b64encode(t.encode()).decode() for t in ("password=hunter2hunter2", "password%3Dhunter2hunter2"))
    text = f"{one} and {two} or {one}, {base64.b64encode(f'{one} {two}'.encode()).decode()} {two}"
    assert [text[a:b] for a, b, _ in secret_scan.find_secrets(text)[1]] == re.findall(r"[\w=]{20,}", text)
    assert secret_scan.mask_secrets(text) == "[assign] and [assign] or [assign], [assign] [assign]"


def test_secrets_in_any_decoded_text():
    secret, noise = "password=hunter2hunter2", random.Random(3).randbytes(300).hex(" ")
    contents = [f"{c} {secret}" for c in ("\ufeff", "soft\u00adhyphen", "👩\u200d💻", "\x1b[31m")] + ["token=abcdefgh"]
    contents += [f"{'.' * n} {secret} {'.' * 90}" for n in range(30, 60)]
    for content in [*map(str.encode, contents), gzip.compress(f"{noise} {secret}".encode())]:
        for packed in (base64.b64encode(content).decode(), base64.encodebytes(content).decode().strip().replace("\n", "\r\n  ")):
            text = f"see\n{packed}\n\nthere"
            assert [(text[a:b], kind) for a, b, kind in secret_scan.find_secrets(text)[1]] == [(packed, "assign")]
            assert secret_scan._suspect(pa.array([text])) == [True]
    each = base64.b64encode(b"token=abcdefghi").decode()
    assert secret_scan.mask_secrets(f"{each}\n{each}\n{each}") == "[assign]\n[assign]\n[assign]"


def test_secret_scan_of_odd_rows(odd, empty):
    assert {r["spans"] for r in secret_scan.scan_secrets(odd).collect()} == {""}
    assert secret_scan.scan_secrets(empty).count() == 0 and secret_scan.mask_documents(odd).columns == odd.columns


def test_languages_of_spans(spark, odd, empty):
    one, two = ("ba", "do", "gi", "lu"), ("sch", "ung", "keit", "zw")
    text = lambda parts, i: " ".join("".join(random.Random(i * 99 + k).choices(parts, k=3)) for k in range(30))
    docs = spark.createDataFrame([(i, text(one if i % 2 else two, i), "aa" if i % 2 else "bb") for i in range(80)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.filter("doc_id < 60"))
    got = language.identify_languages(docs, model).collect()
    assert all(r["lang_pred"] == ("aa" if r["doc_id"] % 2 else "bb") for r in got)
    labels, _, bounds = model.label(pa.record_batch({"text": [text(one, 1) + " " + text(two, 2), ""]}))
    assert labels.tolist() == [0] * 30 + [1] * 30 and bounds.tolist() == [0, 60, 60]
    assert {r["doc_id"] for r in language.identify_languages(odd, model).collect() if r["lang_pred"] == "und"} == {1, 2, 3}
    assert language.identify_languages(odd, language.fit_languages(empty)).filter("lang_pred <> 'und'").count() == 0


def test_more_than_128_languages():
    scores = np.where(np.eye(140), 0, -50).astype(np.float32)
    model = language.LanguageModel([f"l{i}" for i in range(140)], np.zeros((language.TRIPLES, 140), np.float32), np.zeros((9, 140), np.float32), 12.0)
    assert model._best_path(scores, np.array([0, 70, 140])).tolist() == list(range(140))


def test_language_model_beats_unigrams_on_ordered_text(spark, odd, empty):
    docs = frame(spark, {i: " ".join(WORDS[(i + k) % len(WORDS)] for k in range(60)) for i in range(200)})
    rows = language_model.score_texts(docs, F.col("doc_id") < 150).filter("doc_id >= 150").collect()
    assert all(r["score"] > 0.7 * r["base_score"] and r["n_tokens"] == r["n_known"] == 61 and r["train_tokens"] == 150 * 61 for r in rows)
    model = language_model.LogBilinear(np.arange(1, 21))
    model.learn([tuple(np.random.default_rng(1).integers(0, 20, (2, 5000)))])
    scores = model.context @ model.token.T - model.log_totals(np.arange(20))[:, None]
    assert np.exp(scores).sum(axis=1) == pytest.approx(np.ones(20), abs=1e-4)
    assert sorted(r["n_tokens"] for r in language_model.score_texts(odd, F.col("doc_id") > 4).collect())[:3] == [1, 1, 1]
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_token_counts_and_base_score_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(language_model, "ROOT_BYTES", 2)  # words need several uses, so that some have no vector
    texts = {i: " ".join(f"W{(i * k) % 37 if k % 3 else i * k}" for k in range(i % 23)) for i in range(80)} | {80: None, 81: " \t", 82: "w1\u00a0x W1"}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in texts.items()}
    counts = Counter(t for i, ts in tokens.items() if i % 2 for t in ts)
    total, size = sum(counts.values()), len(counts)
    rows = language_model.score_texts(frame(spark, texts), F.col("doc_id") % 2 == 1).collect()
    assert len(rows) == len(texts)
    for r in rows:
        mine = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(mine), sum(counts[t] > 0 for t in mine), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + size + 1)) for t in mine))
        assert r["score"] < 0


def test_pieces_match_the_library_and_decode(odd, empty):
    path = piece_codec.default_model()
    pieces = piece_codec.load_pieces(path)
    texts = ["", None, "a", "  two  spaces   ", "tabs\t\tand\nlines", "aaaaaaaaaaaaaaaaa", "漢字 😀 été", " " * 40, *(r["text"] for r in odd.collect()), prose(7, 300)]
    tokens, bounds = pieces.encode(pa.array(texts, pa.string()))
    library = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
    assert [tokens[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == library.encode([t or "" for t in texts])
    assert pieces.decode(tokens, bounds).to_pylist() == [t or "" for t in texts]
    assert piece_codec.encode_documents(odd, pieces).filter("restored").count() == 9
    assert piece_codec.encode_documents(empty, pieces).count() == 0


def test_fingerprints(spark, odd, empty):
    texts = {i: " the ".join(prose(i // 2, 60).split()) for i in range(40)}
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(frame(spark, texts)).collect()}
    assert all(rows[i]["fingerprint"] == rows[i + 1]["fingerprint"] for i in range(0, 40, 2))
    assert all(rows[i]["near_next"] == 1 for i in range(1, 40, 2)) and all(rows[i]["near_next"] < rows[i]["near_edited"] < 1 for i in range(2, 40, 2))
    assert fingerprints.fingerprint_documents(odd).count() == 9 and fingerprints.fingerprint_documents(empty).count() == 0


def test_fingerprints_with_few_and_many_chains_are_comparable():
    """A text with 14 to 17 chains is more like itself with one more sentence than like another text."""
    for n in range(14, 18):
        text, other = (" the ".join(map("".join, zip(prose(seed, n + 2).split(), prose(seed + 1, n + 2).split(), strict=True))) for seed in (1, 5))
        prints, bounds = fingerprints.spot_signatures(pa.array([text, f"{text} the quick fox and the lazy dog sleep", other]))
        own, longer, apart = (prints[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
        assert fingerprints.likeness(own, longer) > 0.6 > fingerprints.likeness(own, apart)


def test_neighbours_match_brute_force(spark):
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(900, 12)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (2000, None), (2020, [0.0] * 12), (2040, [float("nan")] + [1.0] * 11), (None, [1.0] * 12)], "vec_id long, embedding array<float>")
    got = {}
    for r in neighbour_graph.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    wide = vectors.astype(float)
    right = []
    for q in range(0, 900, 20):
        scores = (wide * wide[q]).sum(axis=1)
        scores[q] = -np.inf
        right.append(len(set(np.lexsort((np.arange(900), -scores))[:10].tolist()) & set(got[q])) / 10)
    assert len(got) == 45 and np.mean(right) >= 0.9
    assert got[120] == [i for i in range(100, 111) if i != 120][:10]
    assert neighbour_graph.nearest_vectors(table.filter("false"), F.lit(True)).count() == 0


def test_neighbours_have_the_same_length(spark):
    rows = [(i, [1.0 + i] * (2 + i % 2)) for i in range(8)] + [(8, [1.0]), (9, []), (10, None)]
    found = neighbour_graph.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.lit(True), k=5).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(i, j) for i in range(8) for j in range(8) if i != j and i % 2 == j % 2}
