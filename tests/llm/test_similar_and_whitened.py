"""Fingerprint groups, the audit of filter orders and whitened vectors against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tidemark.llm import filter_audit, simhash, whitening

from .test_operators import empty, frame, odd, prose


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    while True:
        linked = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= distance) for i in prints}
        if linked == group:
            return group
        group = linked


def variants(seed: int, n: int) -> list[str]:
    """One text, with a word changed in each copy."""
    words = prose(seed, 30).split()
    return [" ".join([*words[: i % 30], f"New{i}", *words[i % 30 + 1 :]]) for i in range(n)]


@pytest.mark.parametrize("long_list", [1000, 3])
def test_fingerprint_groups_equal_brute_force(spark, long_list):
    texts = dict(enumerate([*variants(1, 60), *variants(2, 40), *(prose(s, 12) for s in range(30)), "one two", "One\tTWO", None, "", " "]))
    found = simhash.near_copies(frame(spark, texts), long_list=long_list).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_groups(prints, 4)


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
@pytest.mark.parametrize("long_list", [1000, 2])
def test_links_join_all_fingerprints_within_the_distance(spark, distance, long_list):
    pick = np.random.default_rng(distance)
    prints = {0: 0, 1: (1 << 64) - 1}
    for i in range(2, 60 if distance < 5 else 16):
        flips = sum({1 << int(b) for b in pick.integers(0, 64, pick.integers(0, 7))})
        prints[i] = prints[int(pick.integers(0, i))] ^ flips
    signed = {i: p - (1 << 64) if p >> 63 else p for i, p in prints.items()}
    rows = spark.createDataFrame([(p,) for p in set(signed.values())], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.similar_fingerprints(rows, distance, long_list).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= distance for a, b in links)
    group = {p: p for p in signed.values()}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    want = plain_groups(prints, distance)
    same = lambda g: {tuple(g[i] == g[j] for j in prints) for i in prints}
    assert same({i: group[signed[i]] for i in prints}) == same(want)


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = prose(4, 500)
    monkeypatch.setattr(simhash, "BLOCK", 64)
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_odd_rows_have_fingerprints_and_groups(odd, empty):
    found = simhash.near_copies(odd).collect()
    assert len(found) == odd.count()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 1, None: None, 5: 5, 6: 6, 7: 7, 8: 8}
    assert simhash.near_copies(empty).count() == 0


def test_survivors_of_every_subset():
    cells = np.random.default_rng(0).integers(0, 50, (32, 3))
    passed = filter_audit.survivors(cells)
    for subset in range(32):
        assert (passed[subset] == sum(cells[m] for m in range(32) if not m & subset)).all()


def test_filter_orders_equal_a_run_of_every_order(spark):
    pick = np.random.default_rng(1)
    rows = [(["x", None, ""][i % 3], *map(bool, pick.integers(0, 2, 5))) for i in range(200)]
    flags = spark.createDataFrame(rows, "part string, good boolean, toxic boolean, P boolean, Q boolean, R boolean")
    want = []
    for part in ("x", ""):
        inside = [r[1:] for r in rows if (r[0] or "") == part]
        steps, removed = [], dict.fromkeys("PQR", 0)
        for order in permutations("PQR"):
            left = inside
            for step, name in enumerate(order, 1):
                at = 2 + "PQR".index(name)
                gone, left = [r for r in left if r[at]], [r for r in left if not r[at]]
                removed[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone), sum(r[at] for r in inside) - len(gone),
                              sum(r[at] and sum(r[2:]) == 1 for r in inside), sum(r[0] for r in gone), sum(r[1] for r in gone)))
        want += [(*s, removed[s[1][s[2] - 1]]) for s in steps]
    assert sorted(map(tuple, filter_audit.audit_filters(flags, "PQR").collect())) == sorted(want)
    assert filter_audit.audit_filters(flags.filter("false"), "PQR").count() == 0


def test_quality_flags(spark):
    long = " ".join(f"w{i}" for i in range(200))
    texts = {3: long, 1: long, 2: "a b", 4: "a " * 300, 5: long + " AB" * 40, 6: long + " $", 7: None, 8: ""}
    docs = frame(spark, [*texts.items(), (None, "a b")])
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (2, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in filter_audit.quality_flags(docs, labels).collect()}
    failed = {i: "".join(n for n in "ABCDE" if r[n]) for i, r in found.items()}
    assert failed == {1: "", 2: "A", 3: "E", 4: "B", 5: "C", 6: "D", 7: "A", 8: "AE", None: "AE"}
    assert (found[1].good, found[1].toxic, found[2].toxic, found[3].good, found[None].good) == (True, True, True, None, None)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, x array<long>")


def test_whitening_is_exact(spark):
    pick = np.random.default_rng(2)
    x = 10**9 + (pick.normal(size=(300, 6)) @ pick.normal(size=(6, 6)) * 100).astype(np.int64)
    rows = vectors(spark, [(i, v.tolist()) for i, v in enumerate(x)]).repartition(5)
    model = whitening.fit_whitening(rows)
    n, sums = len(x), x.sum(axis=0)
    centred = n * x - sums
    covariance = [[float(Fraction(int(a), n**3)) for a in line] for line in centred.astype(object).T @ centred.astype(object)]
    values, _ = np.linalg.eigh(covariance)
    assert model.variances == pytest.approx(values[::-1], rel=1e-10)
    found = sorted(whitening.whiten(rows, model, "vec_id", components=4).collect())
    assert [int(r.deviation) for r in found] == (centred**2).sum(axis=1).tolist()
    white = np.array([r.whitened for r in found])
    assert white.shape == (300, 4)
    assert np.abs(white.T @ white / n - np.eye(4)).max() < 1e-9
    assert whitening.identity_error(rows, model) < 1e-9


def test_whitening_of_large_entries_and_dependent_dimensions(spark):
    rows = vectors(spark, [(i, [i * 10**14, 2 * i * 10**14, (i * 7) % 5]) for i in range(20)])
    model = whitening.fit_whitening(rows)
    assert len(model.variances) == 1
    first = whitening.whiten(rows, model, "vec_id").filter("vec_id = 0").first()
    assert int(first.deviation) == sum((20 * x - s) ** 2 for x, s in zip((0, 0, 0), (190 * 10**14, 380 * 10**14, 40)))


def test_odd_embeddings(spark, tmp_path):
    nan, far = float("nan"), float("inf")
    rows = [(1, [0.1, 0.5]), (2, [0.9, -0.2]), (3, [-0.4, 0.3]), (3, [-0.4, 0.3]), (4, None), (5, [None, 1.0]), (6, [nan, 1.0]), (7, [far, 1.0]), (8, []), (9, [1.0]), (None, [0.3, 0.3])]
    table = spark.createDataFrame([(*r, "a") for r in rows], "vec_id long, embedding array<float>, x string")
    table.write.parquet(f"{tmp_path}/odd/embeddings.parquet")
    table.filter("false").write.parquet(f"{tmp_path}/empty/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, f"{tmp_path}/odd").collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == sorted((i, c) for i in (1, 2, 3, 3, 0) for c in (1, 2))
    assert {r.n for r in found} == {5} and {r.identity_error < 1e-9 for r in found} == {True}
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/empty").count() == 0
