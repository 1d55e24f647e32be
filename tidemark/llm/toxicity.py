"""Toxicity by class-conditional language models.

Two Kneser-Ney bigram models, one of toxic and one of ordinary texts, are compared: a text's score is the
difference of its log-likelihoods, per word. Both models back off to the same continuation counts with the
same weights, so expressions that are rare in training, or new, speak for neither class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import cut_lineage
from tidemark.llm.words import sequence_hashes, signed, slices, split_words


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of known expressions (sorted by hash), and the line from mean ratio to log-odds."""

    keys: np.ndarray
    ratios: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.keys & np.uint64(0xFFFFF)] = True

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known hashes and their ratios."""
        at = np.flatnonzero(self.seen[hashes & np.uint64(0xFFFFF)])
        if not len(at):
            return at, np.zeros(0)
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        hit = self.keys[place] == hashes[at]
        return at[hit], self.ratios[place[hit]]

    def mean_ratio(self, texts: pa.Array) -> np.ndarray:
        """Difference of the log-likelihoods per word; 0 for texts without words."""
        words = split_words(texts, lower=True, letters=True)
        each = np.zeros(len(words.hashes) + 1)
        at, ratio = self._find(words.hashes)
        each[at] = ratio
        pairs, first = sequence_hashes(words, 2)
        at, ratio = self._find(pairs)
        each[first[at] + 1] = ratio
        total = np.concatenate([[0.0], np.cumsum(each)])
        return (total[words.bounds[1:]] - total[words.bounds[:-1]]) / np.maximum(words.counts, 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.mean_ratio(texts) + self.offset, -500, 500)))


def _expression_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and word pairs of (text, toxic) rows with the number of texts of either class that hold them."""
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"), lower=True, letters=True)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)[words.rows]
            pairs, first = sequence_hashes(words, 2)
            none = np.zeros(len(words.hashes), np.uint64)
            rows = np.concatenate([words.rows, words.rows[first]])
            keys = np.concatenate([words.hashes, pairs])
            # Once for each text, so that a line repeated within one text says no more than one use.
            order = np.lexsort((rows, keys))
            once = order[np.concatenate([[True], (np.diff(keys[order]) != 0) | (np.diff(rows[order]) != 0)])[: len(order)]]
            keys, at, which = np.unique(keys[once], return_index=True, return_inverse=True)
            at = once[at]
            before = np.concatenate([none, words.hashes[first]])[at]
            word = np.concatenate([none, words.hashes[first + 1]])[at]
            in_toxic = np.bincount(which, np.concatenate([toxic, toxic[first]])[once], len(keys)).astype(np.int64)
            columns = [signed(keys), signed(before), signed(word), in_toxic, np.bincount(which, minlength=len(keys))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "before", "word", "toxic", "all"])


def _telling(totals: tuple[int, int]) -> Column:
    """How strongly an expression's counts (toxic, all) speak against equal use in both classes (log-likelihood ratio test)."""
    share = totals[0] / max(sum(totals), 1)
    classes = (F.col("toxic"), F.col("all") * share), (F.col("all") - F.col("toxic"), F.col("all") * (1 - share))
    return 2 * sum(n * F.ln(F.greatest(n, F.lit(1)) / F.greatest(expected, F.lit(1e-9))) for n, expected in classes)


def _class_ratios(words: pd.DataFrame, pairs: pd.DataFrame, known: int, totals: tuple[int, int], discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Log ratio of the two Kneser-Ney models for words and word pairs; ``known`` words were counted in all."""
    for counts in (words, pairs):
        for c in ("key", "before", "word"):
            counts[c] = counts[c].to_numpy().view(np.uint64)
        counts["ordinary"] = counts["all"] - counts["toxic"]
    # Where use does not clearly differ, both models take the pooled counts of a word.
    share = totals[0] / max(sum(totals), 1)
    words["toxic"] = words["toxic"].where(words["tells"], words["all"] * share)
    words["ordinary"] = words["ordinary"].where(words["tells"], words["all"] * (1 - share))
    words = words.set_index("key")
    # The shared lowest order: in how many different places a word continues another one.
    follows = pairs.groupby("word").size().reindex(words.index, fill_value=0) + 1
    shared = follows / (known + len(pairs))
    backoff = discount * 2 * known / max(sum(totals), 1)
    low = {c: (1 - backoff) * (words[c] - discount * n / max(sum(totals), 1)).clip(lower=0) / max(n, 1) + backoff * shared for c, n in zip(("toxic", "ordinary"), totals, strict=True)}
    word_ratio = np.log(low["toxic"] / low["ordinary"])
    context = words.loc[pairs["before"]]
    weight = np.clip(discount * pairs.groupby("before")["key"].transform("size").to_numpy() / context["all"].to_numpy(), 0.05, 1)
    high = {
        c: (1 - weight) * (pairs[c].to_numpy() - discount * context[c].to_numpy() / context["all"].to_numpy()).clip(min=0) / np.maximum(context[c].to_numpy(), 1) + weight * low[c].loc[pairs["word"]].to_numpy()
        for c in low
    }
    keys = np.concatenate([words.index.to_numpy(np.uint64), pairs["key"].to_numpy(np.uint64)])
    ratios = np.concatenate([word_ratio.to_numpy(), np.log(high["toxic"] / high["ordinary"])])
    order = np.argsort(keys)
    return keys[order], ratios[order]


def _fit_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Logistic regression of ``y`` on one value, lightly held back so that separable classes stay finite."""
    scale = x.std() or 1.0
    a = np.stack([x / scale, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        slope = a.T @ (weight * (y - p)) - penalty * beta
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + penalty * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_toxicity(
    labelled: DataFrame,
    docs: DataFrame,
    max_documents: int = 10_000,
    min_count: int = 3,
    evidence: float = 15.0,
    discount: float = 0.75,
) -> ToxicityModel:
    """Fit on ``labelled`` (doc_id, toxic) and the texts of ``docs``.

    At most ``max_documents`` of either class are used, those with the lowest hash of their id. A quarter of
    their different texts sets the slope and offset of the score, the others are counted. Expressions seen fewer than
    ``min_count`` times, and those whose use does not differ between the classes by a test value of
    ``evidence`` (pairs, of which there are more: ``evidence + 10``), are left to the shared counts. They stay on the executors.
    Rows with a null id, label or text are ignored. Without labelled texts every text counts as ordinary, unless all
    labels are toxic.
    """
    order = F.xxhash64("doc_id")
    known = labelled.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    sample = known.filter("toxic = 1").orderBy(order, "doc_id").limit(max_documents).unionByName(
        known.filter("toxic = 0").orderBy(order, "doc_id").limit(max_documents)
    )
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rows = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id")
        .dropDuplicates(["text"]).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4)))
    )
    counted = (
        rows.filter("part > 0").select("text", "toxic")
        .mapInArrow(_expression_counts, "key long, before long, word long, toxic long, all long")
        .groupBy("key", "before", "word").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
    )
    counts = cut_lineage(counted.filter(F.col("all") >= min_count))
    single, double = counts.filter("word = 0"), counts.filter("word <> 0")
    known, toxic, every = single.agg(F.count("*"), F.sum("toxic"), F.sum("all")).first()
    if not known:
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), 1.0, 20.0 if set(totals) == {1} else -20.0)
    sizes = toxic, every - toxic
    pairs = cut_lineage(double.filter(_telling(sizes) >= evidence + 10))
    parts = pairs.select(F.explode(F.array("before", "word")).alias("key")).distinct().withColumn("in_pair", F.lit(True))
    # A word that is used alike, and is in no telling pair, has a ratio of one.
    words = single.withColumn("tells", _telling(sizes) >= evidence).join(parts, "key", "left").filter("tells or in_pair").drop("in_pair")
    model = ToxicityModel(*_class_ratios(words.toPandas(), pairs.toPandas(), known, sizes, discount))

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(model.mean_ratio(part.column("text")))], names=["toxic", "ratio"])

    seen = rows.filter("part = 0").select("text", "toxic").mapInArrow(ratios, "toxic int, ratio double").toPandas()
    if seen["toxic"].nunique() == 2:
        kept = seen["toxic"].value_counts()
        weight = seen["toxic"].map(lambda t: totals[t] / kept[t] * len(seen) / sum(totals.values()))
        model.slope, model.offset = _fit_line(seen["ratio"].to_numpy(), seen["toxic"].to_numpy(float), weight.to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; null and empty texts score as texts without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shared.value.score(part.column("text")))], names=["doc_id", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {ids}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(shared.value.score(part.column(part.schema.get_field_index("text"))) < limit))

    return docs.mapInArrow(kept, docs.schema)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a held-out fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by models of the labelled ones outside fold 0 of 5."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(labels.filter(~in_fold(F.col("doc_id"), 5, 0)), docs)
    return score_toxicity(docs, model).select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
