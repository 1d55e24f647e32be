"""Score texts with a log-bilinear language model.

The model predicts each token from the one before: the product of the context's and the token's vectors, plus
a bias, is the log-probability up to normalisation. Every token of the training texts is learned from, with
noise-contrastive estimation: tasks go over their own texts, and their vectors are averaged. Words have vectors
of their own if they are used often enough; the others share one, and divide its probability by their counts.

The number of uses that a word needs grows with the square root of the text, and so does the largest possible
vocabulary. The model thus grows much slower than the corpus, and normalising it, which takes time in the square
of the vocabulary, keeps in step with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exchange import answers, in_slices, packed, unpacked
from tidemark.llm.storage import cut_lineage
from tidemark.llm.words import signed, slices, split_words

#: A word has a vector if it is used once for every so much of the square root of the training texts' bytes.
ROOT_BYTES = 100
DIMENSIONS = 32
#: Classes of the end of a text and of all words without vectors.
END, RARE = 0, 1
#: Stands for the end of a text among the word hashes.
_END_HASH = np.uint64(0x5EEDE7D0FFEE1234)
#: Small corpora are gone over until this many tokens were learned from.
LEAST_TOKENS = 4_000_000
#: Step sizes for the first and the second half of the texts.
RATES = 0.1, 0.02
#: Text that one task learns from at least, and as a multiple of the model that it sends back.
TASK_TEXT, TASK_MODELS = 64 << 20, 10
#: Vectors averaged by one task, in bytes.
AVERAGED = 64 << 20


def _tokens(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, object]]:
    for batch in table.combine_chunks().to_batches():
        for part in slices(batch):
            yield part, split_words(part.column("text"), lower=True)


def _send_words(parts: int) -> Callable:
    """The distinct tokens of a slice with their counts in its training texts."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        hashes, counted = [], []
        for part, words in _tokens(table):
            train = np.asarray(part.column("train"))
            hashes += [words.hashes, np.full(part.num_rows, _END_HASH)]
            counted += [train[words.rows], train]
        distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
        return packed(key[0].as_py(), parts, distinct, counts=np.bincount(which, np.concatenate(counted), len(distinct)).astype(np.int64))

    return run


def _add_up(table: pa.Table, least: int) -> pa.Table:
    """The corpus counts of every slice's tokens; the first row also has the range's totals and the words used ``least`` times."""
    keys = unpacked(table.column("keys"), np.uint64)
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(which, np.concatenate(unpacked(table.column("counts"), np.int64)), len(distinct)).astype(np.int64)
    top = np.flatnonzero((total >= least) & (distinct != _END_HASH))
    rest = table.num_rows - 1
    return pa.table({
        "slice": table.column("slice"), "part": table.column("part"),
        "counts": pa.array([c.tobytes() for c in np.split(total[which], np.cumsum([len(k) for k in keys])[:-1])], pa.binary()),
        "known": pa.array([np.count_nonzero(total)] + [0] * rest), "tokens": pa.array([total.sum()] + [0] * rest),
        "words": pa.array([signed(distinct[top]).tolist()] + [[]] * rest, pa.list_(pa.int64())),
        "uses": pa.array([total[top].tolist()] + [[]] * rest, pa.list_(pa.int64())),
    })


@dataclass
class Vocabulary:
    """Words with vectors by hash, with their classes and the uses of every class, and the size of the training corpus."""

    hashes: np.ndarray
    classes: np.ndarray
    uses: np.ndarray
    tokens: int
    known: int

    def classify(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), RARE)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.classes[at], RARE)

    def pairs(self, words: object) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of every word, of the token before it, and of each text's last token."""
        own = self.classify(words.hashes)
        before = np.concatenate([[END], own[:-1]])[: len(own)]
        filled = words.counts > 0
        before[words.bounds[:-1][filled]] = END
        last = np.full(len(filled), END)
        last[filled] = own[words.bounds[1:][filled] - 1]
        return own, before, last


def _row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of the values of each."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    return rows[starts], np.add.reduceat(values[order], starts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class LogBilinear:
    """Vectors of every class as context and as token; the last number of a token's vector is its bias.

    The biases start from the overall frequencies, so an untrained model is the unigram one.
    """

    def __init__(self, uses: np.ndarray, dimensions: int = DIMENSIONS, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        share = (uses + 1.0) / (uses.sum() + len(uses))
        self.context = random.normal(0, 0.1, (len(uses), dimensions + 1)).astype(np.float32)
        self.context[:, -1] = 1
        self.token = random.normal(0, 0.1, (len(uses), dimensions + 1)).astype(np.float32)
        self.token[:, -1] = self.frequency = np.log(share).astype(np.float32)

    def learn(self, chunks: Iterator[tuple[np.ndarray, np.ndarray]], passes: int = 1, batch: int = 1024, noise: int = 64, rate: float = 0.1, seed: int = 7) -> np.ndarray:
        """Learn to tell the (context, token) pairs of every chunk from ``noise`` tokens drawn by frequency; returns each class's number of pairs."""
        random = np.random.default_rng(seed)
        draws = np.cumsum(np.exp(self.frequency, dtype=np.float64))
        shift = self.frequency + np.float32(np.log(noise))
        squares = [np.ones(len(self.token), np.float32) for _ in range(2)]
        seen = np.zeros(len(self.token), np.int64)
        for before, own in chunks:
            seen += np.bincount(before, minlength=len(seen)) + np.bincount(own, minlength=len(seen))
            for _ in range(passes):
                order = random.permutation(len(own))
                for at in range(0, len(own), batch):
                    some = order[at : at + batch]
                    other = np.minimum(np.searchsorted(draws, random.random(noise) * draws[-1]), len(draws) - 1)
                    b, t = before[some], own[some]
                    c, q, o = self.context[b], self.token[t], self.token[other]
                    real = 1 - _sigmoid(np.einsum("ij,ij->i", c, q) - shift[t])
                    false = -_sigmoid(c @ o.T - shift[other])
                    to_context = real[:, None] * q + false @ o
                    to_context[:, -1] = 0
                    to_token = np.concatenate([real[:, None] * c, false.T @ c])
                    for value, square, at_rows, slope in (
                        (self.context, squares[0], b, to_context), (self.token, squares[1], np.concatenate([t, other]), to_token),
                    ):
                        rows, slope = _row_sums(at_rows, slope)
                        square[rows] += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
                        value[rows] += rate * slope / np.sqrt(square[rows])[:, None]
        return seen

    def log_totals(self, contexts: np.ndarray, block: int = 256) -> np.ndarray:
        """What the scores after each of the contexts must be lowered by to be log-probabilities."""
        totals = []
        for at in range(0, len(contexts), block):
            scores = self.context[contexts[at : at + block]] @ self.token.T
            top = scores.max(axis=1)
            totals.append(top + np.log(np.exp(scores - top[:, None]).sum(axis=1, dtype=np.float64)))
        return np.concatenate(totals) if totals else np.zeros(0)


def _learn_part(vocabulary: object, model: object, passes: int, rate: float, block: int) -> Callable:
    """Learn from the texts of one task; sends the vectors of the classes that occur in them, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                for part in slices(batch):
                    own, before, last = vocabulary.value.pairs(split_words(part.column("text"), lower=True))
                    yield np.concatenate([before, last]), np.concatenate([own, np.full(len(last), END)])

        mine = LogBilinear(vocabulary.value.uses)
        mine.context, mine.token = (x.copy() for x in model.value)
        seen = mine.learn(chunks(), passes, rate=rate, seed=TaskContext.get().partitionId())
        for start in range(0, len(seen), block):
            at = start + np.flatnonzero(seen[start : start + block])
            if len(at):
                vectors = np.hstack([mine.context[at], mine.token[at]])
                yield pa.RecordBatch.from_pydict({
                    "block": [start // block], "classes": [at.astype(np.int64).tobytes()], "seen": [seen[at].tobytes()], "vectors": [vectors.tobytes()],
                })

    return run


def _average(table: pa.Table) -> pa.Table:
    """The mean vectors of every class, weighted by how often each task has seen it."""
    classes = np.concatenate(unpacked(table.column("classes"), np.int64))
    seen = np.concatenate(unpacked(table.column("seen"), np.int64)).astype(np.float32)
    vectors = np.concatenate(unpacked(table.column("vectors"), np.float32)).reshape(len(classes), -1)
    rows, sums = _row_sums(classes, np.hstack([vectors * seen[:, None], seen[:, None]]))
    return pa.table({"classes": [rows.tobytes()], "vectors": [(sums[:, :-1] / sums[:, -1:]).astype(np.float32).tobytes()]})


def train_log_bilinear(texts: DataFrame, vocabulary: Vocabulary, text_bytes: int) -> tuple[LogBilinear, np.ndarray]:
    """The model learned from all of ``texts`` (text), and the log total of every context.

    One half of the texts is learned from first, in parallel; its averaged vectors are where the other half starts.
    """
    context = texts.sparkSession.sparkContext
    model = LogBilinear(vocabulary.uses)
    size = model.context.nbytes + model.token.nbytes
    tasks = text_bytes // max(TASK_TEXT, TASK_MODELS * size) + 1
    block = max(1, AVERAGED // (tasks * (size // len(vocabulary.uses))))
    passes = -(-LEAST_TOKENS // max(1, vocabulary.tokens))
    words = context.broadcast(vocabulary)
    for half, rate in enumerate(RATES):
        start = context.broadcast((model.context, model.token))
        learned = (
            texts.filter(F.pmod(F.xxhash64("text"), F.lit(2)) == half).coalesce(tasks)
            .mapInArrow(_learn_part(words, start, passes, rate, block), "block long, classes binary, seen binary, vectors binary")
            .groupBy("block").applyInArrow(_average, "classes binary, vectors binary")
        )
        for row in learned.toLocalIterator():
            at = np.frombuffer(row["classes"], np.int64)
            model.context[at], model.token[at] = np.hsplit(np.frombuffer(row["vectors"], np.float32).reshape(len(at), -1), 2)
    shared = context.broadcast(model)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.log_totals(np.asarray(batch.column(0))))], names=["id", "total"])

    contexts = len(vocabulary.uses)
    found = texts.sparkSession.range(0, contexts, 1, contexts // 2048 + 1).mapInArrow(totals, "id long, total double").toPandas()
    return model, found.sort_values("id")["total"].to_numpy()


def _score(shared: object) -> Callable:
    """Base and model score of every text of a slice, given the corpus counts of its tokens."""

    def run(texts: pa.Table, replies: pa.Table) -> pa.Table:
        vocabulary, model, totals = shared.value
        parts = list(_tokens(texts))
        distinct = np.unique(np.concatenate([w.hashes for _, w in parts] + [np.array([_END_HASH])]))
        counts = answers(replies.column("part").to_pylist(), replies.column("counts").to_pylist(), np.int64)
        unigram = np.log10((counts + 1) / (vocabulary.tokens + vocabulary.known + 1))
        rare_words = max(0, vocabulary.known - len(vocabulary.hashes) - 1)
        among_rare = np.log10((counts + 1) / (vocabulary.uses[RARE] + rare_words + 1))
        end = np.searchsorted(distinct, _END_HASH)

        def likelihood(before: np.ndarray, own: np.ndarray) -> np.ndarray:
            return (np.einsum("ij,ij->i", model.context[before], model.token[own]) - totals[before]) / np.log(10)

        found = []
        for part, words in parts:
            at = np.searchsorted(distinct, words.hashes)
            own, before, last = vocabulary.pairs(words)
            each = likelihood(before, own) + np.where(own == RARE, among_rare[at], 0)
            add = lambda x, words=words: np.bincount(words.rows, x, len(words.counts))
            found.append((
                part.column("doc_id"), words.counts + 1, add(counts[at] > 0).astype(np.int64) + int(counts[end] > 0),
                add(unigram[at]) + unigram[end], add(each) + likelihood(last, np.full(len(last), END)),
            ))
        ids, *columns = zip(*found, strict=True)
        columns = [pa.array(np.concatenate(c)) for c in columns]
        return pa.table([pa.chunked_array(ids), *columns], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    ``train`` tells which rows are learned from; null counts as no. Tokens are the words, A-Z in lower case,
    and one end. ``base_score`` is the log10 probability of the text under add-one unigrams of the training
    tokens, ``score`` that under the log-bilinear model. Null and empty texts have the end alone.
    """
    docs = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    learned = docs.filter("train").select("text")
    text_bytes, ends = learned.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    least = isqrt(text_bytes) // ROOT_BYTES + 1
    texts, parts = in_slices(docs, "train")
    by_slice = texts.groupBy("slice")
    counted = cut_lineage(
        by_slice.applyInArrow(_send_words(parts), "slice long, part long, keys binary, counts binary").groupBy("part").applyInArrow(
            lambda table: _add_up(table, least), "slice long, part long, counts binary, known long, tokens long, words array<long>, uses array<long>"
        )
    )
    known, tokens = (x or 0 for x in counted.agg(F.sum("known"), F.sum("tokens")).first())
    top = (
        counted.select(F.explode(F.arrays_zip("words", "uses")).alias("w")).select("w.words", "w.uses").toPandas()
        .sort_values(["uses", "words"], ascending=[False, True])
    )
    hashes, uses = top["words"].to_numpy(np.int64).view(np.uint64), top["uses"].to_numpy(np.int64)
    order = np.argsort(hashes)
    uses = np.concatenate([[ends, tokens - ends - uses.sum()], uses]).astype(np.int64)
    vocabulary = Vocabulary(hashes[order], order + 2, uses, tokens, known)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, *train_log_bilinear(learned, vocabulary, text_bytes)))
    scored = by_slice.cogroup(counted.select(F.col("slice").alias("of"), "part", "counts").groupBy("of")).applyInArrow(
        _score(shared), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document, learned from those outside fold 2 of 7."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fold = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, ~fold()).select(
        "doc_id", F.coalesce(fold(), F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
