"""Remove passages that already stand in an earlier document.

Seed and extend: every run of ``WINDOW`` words holds one seed, its ``SEED``-word run with the lowest hash, so
two documents that share a passage of that length share a seed (winnowing). Around seeds that occur in more
than one slice of the documents, or in several documents of one, the matches are extended to whole windows,
and each window is kept in the document with the smallest id alone. Overlapping windows join into maximal
repeats.

A slice of documents sends each distinct hash once and gets one bit back for each, so a passage in a third of
all documents costs no more than one entry a slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.exchange import answers, in_slices, packed, unpacked
from tidemark.llm.words import sequence_hashes, slices, split_words

SEED = 5
_SEEDS = "slice long, part long, keys binary"
_WINDOWS = f"{_SEEDS}, ids binary"
_BITS = "slice long, part long, kind string, bits binary"


def _windows(table: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    """Of every window in the slice: its hash, its seed's hash, its row and its first word within the row."""
    found, row = [], 0
    for batch in table.combine_chunks().to_batches():
        for part in slices(batch):
            words = split_words(part.column("text"))
            hashes, at = sequence_hashes(words, window)
            seeds = np.zeros(len(words.hashes), np.uint64)
            seed, seed_at = sequence_hashes(words, min(SEED, window))
            seeds[seed_at] = seed
            lowest = seeds[at]
            for j in range(1, window - min(SEED, window) + 1):
                np.minimum(lowest, seeds[at + j], out=lowest)
            rows = words.rows[at]
            found.append((hashes, lowest, rows + row, at - words.bounds[rows]))
            row += part.num_rows
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _least(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest and largest id of each, and where each key of the input is among them."""
    distinct, which = np.unique(keys, return_inverse=True)
    order = np.argsort(which, kind="stable")
    starts = np.searchsorted(which[order], np.arange(len(distinct)))
    if not len(distinct):
        return distinct, ids[:0], ids[:0], which
    return distinct, np.minimum.reduceat(ids[order], starts), np.maximum.reduceat(ids[order], starts), which


def _bits(replies: pa.Table, kind: str, keys: int) -> np.ndarray:
    """The answers for a slice's sorted keys."""
    rows = [r for r in replies.select(["part", "kind", "bits"]).to_pylist() if r["kind"] == kind]
    found = answers([r["part"] for r in rows], [r["bits"] for r in rows], np.bool_)
    return np.zeros(keys, bool) if found is None else found


class _Slice:
    """The windows of one slice; rows without an id take no part."""

    def __init__(self, table: pa.Table, window: int) -> None:
        self.ids = table.column("doc_id").combine_chunks()
        known = np.asarray(self.ids.is_valid())
        self.ids = self.ids.fill_null(0).to_numpy()
        hashes, seeds, rows, at = _windows(table, window)
        keep = known[rows]
        self.hashes, self.seeds, self.rows, self.at = hashes[keep], seeds[keep], rows[keep], at[keep]

    def extend(self, replies: pa.Table) -> None:
        """Keep the windows around seeds that several documents hold."""
        distinct, low, high, which = _least(self.seeds, self.ids[self.rows])
        shared = ((low < high) | _bits(replies, "seed", len(distinct)))[which]
        self.hashes, self.rows, self.at = self.hashes[shared], self.rows[shared], self.at[shared]


def _send_seeds(window: int, parts: int) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        seeds = np.unique(_Slice(table, window).seeds)
        return packed(key[0].as_py(), parts, seeds)

    return run


def _send_windows(window: int, parts: int) -> Callable:
    def run(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        own = _Slice(table, window)
        own.extend(replies)
        distinct, low, _, _ = _least(own.hashes, own.ids[own.rows])
        return packed(key[0].as_py(), parts, distinct, ids=low)

    return run


def _reply(table: pa.Table, kind: str, bits: np.ndarray, ends: np.ndarray) -> pa.Table:
    return pa.table({
        "slice": table.column("slice"), "part": table.column("part"), "kind": pa.array([kind] * table.num_rows, pa.string()),
        "bits": pa.array([b.tobytes() for b in np.split(bits, ends[:-1])], pa.binary()),
    })


def _in_many(table: pa.Table) -> pa.Table:
    """Whether another slice holds a seed as well."""
    seeds = unpacked(table.column("keys"), np.uint64)
    _, which = np.unique(np.concatenate(seeds), return_inverse=True)
    return _reply(table, "seed", np.bincount(which)[which] > 1, np.cumsum([len(h) for h in seeds]))


def _earlier(table: pa.Table) -> pa.Table:
    """Whether another slice has a smaller document id for a window."""
    hashes = unpacked(table.column("keys"), np.uint64)
    ids = np.concatenate(unpacked(table.column("ids"), np.int64))
    _, low, _, which = _least(np.concatenate(hashes), ids)
    return _reply(table, "window", low[which] < ids, np.cumsum([len(h) for h in hashes]))


def _remove(window: int) -> Callable:
    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        own = _Slice(table, window)
        own.extend(replies)
        ids = own.ids[own.rows]
        distinct, low, _, which = _least(own.hashes, ids)
        gone = (ids > low[which]) | _bits(replies, "window", len(distinct))[which] if len(distinct) else np.zeros(0, bool)
        rows, at = own.rows[gone], own.at[gone]
        order = np.argsort(rows, kind="stable")
        rows, at = rows[order], at[order]
        bounds = np.searchsorted(rows, np.arange(table.num_rows + 1))
        total, removed, kept = [], [], []
        for r, text in enumerate(table.column("text")):
            # bytes.split() parts words at the same six characters.
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            total.append(len(words))
            first = at[bounds[r] : bounds[r + 1]]
            if len(first):
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, first, 1)
                np.add.at(edge, first + window, -1)
                words = list(compress(words, (np.cumsum(edge)[:-1] == 0).tolist()))
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return pa.table({
            "doc_id": table.column("doc_id"), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string()),
        })

    return run


def _digest(run: Callable) -> Callable:
    """The same with the SHA-256 of the kept words in place of the words."""

    def digested(table: pa.Table, replies: pa.Table) -> pa.Table:
        found = run(table, replies)
        digests = [hashlib.sha256(x.as_py().encode()).hexdigest() for x in found.column("kept")]
        return found.set_column(3, "kept_sha256", pa.array(digests, pa.string()))

    return digested


def remove_repeats(docs: DataFrame, window: int = 13, digest: bool = False) -> DataFrame:
    """Cut every word that a ``window`` of words covers which a document with a smaller id holds as well.

    Returns (doc_id, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text), the kept words joined
    by one space; with ``digest`` their SHA-256 as ``kept_sha256``. Null and empty texts have no words. Rows
    without an id lose nothing, and rows with the same id are no repeats of each other.
    """
    texts, parts = in_slices(docs)
    by_slice = texts.groupBy("slice")
    seeds = by_slice.applyInArrow(_send_seeds(window, parts), _SEEDS).groupBy("part").applyInArrow(_in_many, _BITS).withColumnRenamed("slice", "of")
    windows = by_slice.cogroup(seeds.groupBy("of")).applyInArrow(_send_windows(window, parts), _WINDOWS)
    windows = windows.groupBy("part").applyInArrow(_earlier, _BITS).withColumnRenamed("slice", "of")
    run, last = _remove(window), "kept"
    if digest:
        run, last = _digest(run), "kept_sha256"
    return by_slice.cogroup(seeds.unionByName(windows).groupBy("of")).applyInArrow(run, f"doc_id long, n_words long, n_removed long, {last} string")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier ones."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), digest=True)
