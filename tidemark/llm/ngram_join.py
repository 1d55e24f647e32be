"""Join documents whose sets of word n-grams overlap by a given Jaccard similarity.

The documents' sets are the rows of a sparse document by n-gram matrix, and the overlap of two documents is
an entry of its product with itself. Only entries that can reach the threshold are computed:

* Documents with equal sets are one row.
* Two similar sets share an n-gram among the first few of each in any common order. The order here is from
  rare to frequent, by a table of counts of fixed size, so passages that many documents quote come last.
* Each row is first compared with one or two smaller ones that follow it most often in the lists of such
  n-grams. The components of these links settle large groups of near copies.
* Sets that are still apart and hold n-grams of long lists, as the variants of one text do, are multiplied block
  by block. A column that most rows of a block hold is stored by the rows without it, so variants cost their
  differences, and a block returns only the links that join its groups.
* Other pairs that are still apart add up how many of those n-grams they share. Few reach the bound that their
  sizes set, and only these are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import cut_lineage, semi_join
from tidemark.llm.words import mix, sequence_hashes, signed, slices, split_words

#: Counts in the frequency table, and how many of them travel in one row. Where many n-grams share a count, frequent
#: ones pass for rare, and the long lists that they then have join unrelated documents to one large family.
COUNTS = 1 << 22
COUNTS_IN_ROW = 1 << 16
#: Rows of one n-gram that are sorted in one task, and pairs in a block on average.
LIST_ROWS = 50_000
BLOCK_PAIRS = 1_000
#: Sets that share an n-gram, from which on they are multiplied in blocks, and n-grams of a block's side on average.
LONG_LIST = 50
BLOCK_NGRAMS = 200_000


def _ngram_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text, sorted by text and hash, and the bounds of each text's.

    A text of fewer words has its whole sequence as its only n-gram; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes, at = sequence_hashes(words, length)
    rows = words.rows[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for j in range(length - 1):
            place = np.minimum(words.bounds[short] + j, len(words.hashes) - 1)
            total = np.where(j < words.counts[short], mix(total + words.hashes[place]), total)
        hashes, rows = np.concatenate([hashes, total]), np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each text's whole set; 0 for an empty set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    sizes = np.diff(bounds)
    return np.where(sizes > 0, mix(total[bounds[1:]] - total[bounds[:-1]] + sizes.astype(np.uint64)), np.uint64(0))


def _needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap with any set that is similar enough."""
    return -(-sizes * percent // 100)


def _documents_and_counts(length: int):
    """(doc_id, n, set_id) of each document, and the task's n-gram counts in a few further rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTS, np.int64)
        names = ["doc_id", "n", "set_id", "block", "counts"]
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = _ngram_sets(part.column("text"), length)
                counts += np.bincount((hashes % np.uint64(COUNTS)).astype(np.int64), minlength=COUNTS)
                none = pa.nulls(part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(signed(_set_ids(hashes, bounds))), none.cast(pa.int32()), none.cast(pa.binary())],
                    names=names,
                )
        filled = [b for b in range(COUNTS // COUNTS_IN_ROW) if counts[b * COUNTS_IN_ROW : (b + 1) * COUNTS_IN_ROW].any()]
        if filled:
            none = pa.nulls(len(filled)).cast(pa.int64())
            packed = [np.minimum(counts[b * COUNTS_IN_ROW : (b + 1) * COUNTS_IN_ROW], 65535).astype(np.uint16).tobytes() for b in filled]
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(filled, pa.int32()), pa.array(packed, pa.binary())], names=names)

    return run


def _add_counts(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), np.uint16).astype(np.int64) for c in group.column("counts"))
    narrow = total.astype(np.min_scalar_type(total.max()))
    return pa.table({"block": group.column("block")[:1], "counts": pa.array([narrow.tobytes()], pa.binary())})


def _frequencies(rows: DataFrame) -> np.ndarray:
    """The counts of all tasks added up: a table of fixed size, in numbers no wider than the largest count needs."""
    found = rows.groupBy("block").applyInArrow(_add_counts, "block int, counts binary").collect()
    width = lambda row: len(row["counts"]) // COUNTS_IN_ROW
    table = np.zeros(COUNTS, f"u{max(map(width, found), default=1)}")
    for row in found:
        at = row["block"] * COUNTS_IN_ROW
        table[at : at + COUNTS_IN_ROW] = np.frombuffer(row["counts"], f"u{width(row)}")
    return table


def _rarest_ngrams(length: int, percent: int, table) -> object:
    """(ngram, salt, n, set_id) for the n-grams of a set of which any similar set must share one.

    The salt is 0 for a list that is sorted in one task, and from 1 on for the parts of a longer one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = table.value
        usual = int(np.median(counts))
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = _ngram_sets(part.column("text"), length)
                ids, sizes = _set_ids(hashes, bounds), np.diff(bounds)
                _, first = np.unique(ids, return_index=True)
                taken = np.zeros(len(ids), np.int64)
                taken[first] = np.where(sizes[first] > 0, sizes[first] - _needed(sizes[first], percent) + 1, 0)
                rows = np.repeat(np.arange(len(ids)), sizes)
                often = counts[(hashes % np.uint64(COUNTS)).astype(np.int64)].astype(np.int64)
                order = np.lexsort((hashes, often, rows))
                rank = np.arange(len(hashes)) - bounds[rows]
                keep = order[rank < taken[rows]]
                parts = np.maximum(1, (often[keep] - usual) // LIST_ROWS).astype(np.uint64)
                salt = np.where(parts > 1, ids[rows[keep]] % parts + np.uint64(1), np.uint64(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(hashes[keep])), pa.array(salt.astype(np.int32)), pa.array(sizes[rows[keep]]), pa.array(signed(ids[rows[keep]]))],
                    names=["ngram", "salt", "n", "set_id"],
                )

    return run


def _sets_of(length: int):
    """(set_id, ngrams) of each text, the hashes as sorted 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = _ngram_sets(part.column("text"), length)
                data = hashes.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(_set_ids(hashes, bounds))), pa.array([data[8 * a : 8 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                    names=["set_id", "ngrams"],
                )

    return run


def _overlaps(percent: int):
    """The pairs of a block that are similar enough: the block's sparse matrix times itself, at the given places."""

    def run(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        ids = sets.column("set_id").to_numpy()
        order = np.argsort(ids)
        grams = [np.frombuffer(x.as_py(), np.uint64) for x in sets.column("ngrams")]
        sizes = np.array([len(g) for g in grams], np.int64)
        every, column = np.unique(np.concatenate(grams), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        filled = np.sort(np.repeat(np.arange(len(ids)), sizes) * len(every) + column)
        a, b = (order[np.searchsorted(ids[order], pairs.column(c).to_numpy())] for c in ("a", "b"))
        overlap = np.zeros(len(a), np.int64)
        for i, (x, y) in enumerate(zip(a, b, strict=True)):
            places = x * len(every) + column[bounds[y] : bounds[y + 1]]
            at = np.minimum(np.searchsorted(filled, places), len(filled) - 1)
            overlap[i] = np.count_nonzero(filled[at] == places)
        similar = 100 * overlap >= percent * (sizes[a] + sizes[b] - overlap)
        return pairs.select(["a", "b"]).filter(pa.array(similar))

    return run


def _joining_links(percent: int):
    """The links between sets of a block that join groups which were apart: fewer than the block has sets."""

    def run(block: pa.Table) -> pa.Table:
        ids, side = block.column("set_id").to_numpy(), block.column("side").to_numpy()
        group = np.unique(block.column("component").to_numpy(), return_inverse=True)[1]
        grams = [np.frombuffer(x.as_py(), np.uint64) for x in block.column("ngrams")]
        sizes = np.array([len(g) for g in grams], np.int64)
        every, column = np.unique(np.concatenate(grams), return_inverse=True)
        row, held = np.repeat(np.arange(len(ids)), sizes), np.bincount(column)
        usual = np.flatnonzero(2 * held > len(ids))
        is_usual, is_shared = 2 * held[column] > len(ids), held[column] > 1
        lacks = np.ones((len(ids), len(usual)), bool)
        lacks[row[is_usual], np.searchsorted(usual, column[is_usual])] = False
        lacking, lacked = np.nonzero(lacks)
        rows = np.concatenate([row[is_shared & ~is_usual], lacking])
        columns = np.concatenate([column[is_shared & ~is_usual], usual[lacked]])
        by_row, by_column = np.argsort(rows, kind="stable"), np.argsort(columns, kind="stable")
        of_row, of_column = columns[by_row], rows[by_column]
        row_at = np.searchsorted(rows[by_row], np.arange(len(ids) + 1))
        column_at = np.searchsorted(columns[by_column], np.arange(len(every) + 1))
        missing = lacks.sum(axis=1)
        links = []
        for x in np.flatnonzero(side == side.max()):
            lists = [of_column[column_at[c] : column_at[c + 1]] for c in of_row[row_at[x] : row_at[x + 1]]]
            common = np.bincount(np.concatenate(lists), minlength=len(ids)) if lists else 0
            overlap = len(usual) - missing[x] - missing + common
            similar = 100 * overlap >= percent * (sizes[x] + sizes - overlap)
            for other in np.unique(group[similar & (group != group[x])]):
                links.append((ids[x], ids[np.argmax(similar & (group == other))]))
                group[group == other] = group[x]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def _ngrams_of(ids: DataFrame, docs: DataFrame, sets: DataFrame, length: int) -> DataFrame:
    """(set_id, ngrams) of the sets in ``ids``, from one document of each."""
    wanted = ids.select("set_id").distinct().join(sets, "set_id").select("doc_id")
    rows = semi_join(docs.select("doc_id", "text"), wanted, "doc_id").select("text").mapInArrow(_sets_of(length), "set_id long, ngrams binary")
    return rows.dropDuplicates(["set_id"])


def _links_of_variants(listed: DataFrame, docs: DataFrame, sets: DataFrame, length: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) among the sets in long lists (ngram, n, set_id, component), and the (set_id, family) they belong to.

    Sets that share an n-gram of ``listed`` are of one family.
    """
    by_set = cut_lineage(listed.groupBy("set_id").agg(F.min("ngram").alias("ngram"), F.min("n").alias("n"), F.min("component").alias("component")))
    together = listed.select("set_id", F.col("ngram").alias("a")).join(by_set.select("set_id", F.col("ngram").alias("b")), "set_id").select("a", "b").distinct()
    families = connected_components(together).select(F.col("node").alias("ngram"), F.col("component").alias("family"))
    members = by_set.join(families, "ngram", "left").withColumn("family", F.coalesce("family", "ngram")).drop("ngram")
    sides = members.groupBy("family").agg((F.sum("n") / BLOCK_NGRAMS).cast("int").alias("last"))
    members = cut_lineage(members.join(sides, "family").withColumn("side", F.pmod(F.xxhash64("set_id"), F.col("last") + 1).cast("int")))
    blocks = members.withColumn("with", F.explode(F.sequence(F.lit(0), "last"))).select(
        "set_id", "component", "family", "side", F.least("side", "with").alias("low"), F.greatest("side", "with").alias("high")
    )
    links = blocks.join(_ngrams_of(members, docs, sets, length), "set_id").groupBy("family", "low", "high").applyInArrow(_joining_links(percent), "a long, b long")
    return cut_lineage(links), members.select("set_id", "family")


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that are similar enough."""
    pairs = cut_lineage(pairs.distinct())
    side = math.isqrt(pairs.count() // BLOCK_PAIRS) + 1
    # A square grid: where many pairs share few sets, each set is sent to one row and one column of blocks only.
    part = lambda c: F.pmod(F.xxhash64(c), F.lit(side))
    pairs = pairs.select("a", "b", (part("a") * side + part("b")).alias("block"))
    used = pairs.select(F.col("block").alias("of"), F.explode(F.array("a", "b")).alias("set_id")).distinct()
    return (
        pairs.groupBy("block")
        .cogroup(used.join(_ngrams_of(used, docs, sets, length), "set_id").groupBy("of"))
        .applyInArrow(_overlaps(percent), "a long, b long")
    )


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (doc_id, text) that are linked by ``percent`` Jaccard similarity of their word n-grams.

    Returns (doc_id, n_shingles, component_id), one row for each row of ``docs``; the component is the smallest
    doc_id that links lead to. Null, empty and blank texts have no n-grams and stay alone, as do rows without a
    doc_id. Upper-case A-Z count as lower case.
    """
    context = docs.sparkSession.sparkContext
    passed = cut_lineage(docs.select("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        _documents_and_counts(length), "doc_id long, n long, set_id long, block int, counts binary"
    ))
    members = passed.filter("block is null").select("doc_id", "n", "set_id")
    table = context.broadcast(_frequencies(passed.filter("block is not null").select("block", "counts")))
    sets = members.filter("n > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    by_size = Window.partitionBy("ngram", "salt").orderBy("n", "set_id")
    # Nearly all n-grams are in one set only. One sort serves every step up to the filter that drops them: copies of
    # a set follow each other in it. A set that is alone in its part of a list may share the n-gram with sets in the
    # other parts, so it stays.
    shared = cut_lineage(
        docs.filter("doc_id is not null").select("text").mapInArrow(_rarest_ngrams(length, percent, table), "ngram long, salt int, n long, set_id long")
        .repartition("ngram", "salt")
        .withColumn("copy_of", F.lag("set_id").over(by_size)).filter("copy_of is null or copy_of <> set_id").drop("copy_of")
        .withColumn("before", F.lag("set_id").over(by_size)).withColumn("n_before", F.lag("n").over(by_size))
        .withColumn("after", F.lead("set_id").over(by_size))
        .filter("before is not null or after is not null or salt > 0").select("ngram", "n", "set_id", "before", "n_before")
    )
    in_reach = f"100 * {{0}} >= {percent} * {{1}}"
    # Of the first n - needed + 1 n-grams of either set, those of the one that ends first are missing in the other
    # no more often than the sets may differ.
    prefix = lambda n, x, y: f"({n} - ceil({percent} * {n} / 100) + 1 - {n} + ceil({percent} * ({x} + {y}) / {100 + percent}))"
    least_common = lambda x, y: f"least({prefix(x, x, y)}, {prefix(y, x, y)})"
    often = Window.partitionBy("b").orderBy(F.desc("count"), "a")
    # Sets that follow each other by chance do so in few lists. What this misses is found among the pairs still apart.
    near = (
        shared.filter("before is not null").filter(in_reach.format("n_before", "n"))
        .groupBy(F.col("before").alias("a"), F.col("set_id").alias("b")).agg(F.count("*").alias("count"), F.min("n_before").alias("n_a"), F.min("n").alias("n_b"))
        .filter(f"4 * count >= {least_common('n_a', 'n_b')}")
        .withColumn("nth", F.row_number().over(often)).filter("nth <= 2").select("a", "b")
    )
    links = cut_lineage(_links(near, docs, sets, length, percent))

    group = connected_components(links).withColumnRenamed("node", "set_id")
    lists = shared.select("ngram", "n", "set_id").join(group, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = lists.groupBy("ngram").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("length")
    ).filter("low < high").select("ngram", "length")
    apart = cut_lineage(lists.join(mixed, "ngram"))
    of_variants, families = _links_of_variants(apart.filter(F.col("length") > LONG_LIST), docs, sets, length, percent)
    short = apart.filter(F.col("length") <= LONG_LIST).join(families, "set_id", "left")
    x, y = (short.select("ngram", F.struct("n", "set_id").alias(c), F.col("component").alias(f"of_{c}"), F.col("family").alias(f"family_{c}")) for c in "xy")
    # Sets of one family have been compared. Others share no n-gram of a long list, so their counts are whole.
    rest = (
        x.join(y, "ngram").filter("x < y and of_x <> of_y and coalesce(family_x <> family_y, true)").filter(in_reach.format("x.n", "y.n"))
        .groupBy(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
        .agg(F.count("*").alias("common"), F.min("x.n").alias("n_x"), F.min("y.n").alias("n_y"))
        .filter(f"common >= {least_common('n_x', 'n_y')}").select("a", "b")
    )
    links = links.unionByName(of_variants).unionByName(_links(rest, docs, sets, length, percent))

    first = sets.select(F.col("set_id").alias("a"), F.col("doc_id").alias("first_a"))
    other = sets.select(F.col("set_id").alias("b"), F.col("doc_id").alias("first_b"))
    by_document = links.join(first, "a").join(other, "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    group = connected_components(by_document).withColumnRenamed("node", "first")
    classes = sets.withColumnRenamed("doc_id", "first").join(group, "first", "left").select("set_id", F.coalesce("component", "first").alias("component"))
    return members.join(classes, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of those that share 85 % of their four-word sequences."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), length=4, percent=85)
