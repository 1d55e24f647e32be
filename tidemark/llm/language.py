"""Language of texts, word by word.

Each word is scored under every learned language by its letter triples. The scripts of its letters narrow the
languages that come into question. The best sequence of languages (Viterbi) changes only where the words
gain more than a penalty, which labels the spans of mixed texts; a text's language is that of most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import Words, slices, split_words

TRIPLES = 1 << 16
#: First bytes of the UTF-8 characters of each script, from the first to the last; ASCII and the rest are Latin.
SCRIPTS = {
    "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7), "arabic": (0xD8, 0xDB), "indic": (0xE0, 0xE0),
    "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED),
}
UNKNOWN = "und"

_script = np.zeros(256, np.int8)
for _i, (_first, _last) in enumerate(SCRIPTS.values(), 1):
    _script[_first : _last + 1] = _i
_letter = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(256)], np.uint32)


def _triples(words: Words) -> np.ndarray:
    """The letter triple around each byte of the texts, as a number below ``TRIPLES``."""
    letters = np.concatenate([[0], _letter[words.data], [0]]).astype(np.uint32)
    return ((letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)).astype(np.int64)


def _inside(words: Words) -> np.ndarray:
    return _letter[words.data] > 0


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, feature, n): triples, then scripts, of the letters of each language."""
    for batch in batches:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batch):
            words = split_words(part.column("text"), letters=True)
            features, inside = _triples(words), _inside(words)
            sizes = np.array([len((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in part.column("text")])
            langs = part.column("lang").dictionary_encode()
            of = np.repeat(np.asarray(langs.indices), sizes)
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = inside & (of == code)
                total = totals.setdefault(lang, np.zeros(TRIPLES + len(SCRIPTS) + 1, np.int64))
                total[:TRIPLES] += np.bincount(features[own], minlength=TRIPLES)
                total[TRIPLES:] += np.bincount(_script[words.data[own]], minlength=len(SCRIPTS) + 1)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])], names=["lang", "feature", "n"])


@dataclass
class LanguageModel:
    """``scores[t, l]``: log-probability of triple t in language l; ``scripts[s, l]``: 0 where l uses script s, else very low."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    penalty: float

    def _emissions(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = split_words(texts, letters=True)
        if not len(words.hashes):
            return words, np.zeros((0, len(self.languages)), np.float32)
        features, inside = _triples(words), _inside(words)
        scores = np.stack([np.add.reduceat(np.where(inside, column[features], np.float32(0)), words.starts) for column in self.scores.T], axis=1)
        script = np.maximum.reduceat(np.where(inside, _script[words.data], 0), words.starts)
        return words, scores + self.scripts[script]

    def label(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The language of every word of the texts, its length in bytes, and the bounds of each text's words."""
        scores, lengths, counts = [], [], []
        for part in slices(batch):
            words, own = self._emissions(part.column("text"))
            scores.append(own)
            lengths.append(words.stops - words.starts)
            counts.append(words.counts)
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        return self._best_path(np.concatenate(scores), bounds), np.concatenate(lengths), bounds

    def _best_path(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The best languages for the words of many texts, all texts one word further at a time."""
        counts = np.diff(bounds)
        order = np.argsort(-counts, kind="stable")
        firsts = bounds[:-1][order]
        longer = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")  # texts with more than t words
        stay = np.zeros(scores.shape, bool)
        best = np.zeros(len(scores), np.int32)
        total = np.zeros((len(counts), scores.shape[1]), np.float32)
        for t, n in enumerate(longer):
            at = firsts[:n] + t
            now = total[:n]
            best[at] = now.argmax(axis=1)
            change = now.max(axis=1, keepdims=True) - np.float32(self.penalty)
            stay[at] = now >= change
            np.maximum(now, change, out=now)
            now += scores[at]
            now -= now.max(axis=1, keepdims=True)
        labels = np.zeros(len(scores), np.int32)
        state = total.argmax(axis=1).astype(np.int32)
        for t in range(len(longer) - 1, -1, -1):
            at, own = firsts[: longer[t]] + t, state[: longer[t]]
            labels[at] = own
            state[: longer[t]] = np.where(stay[at, own], own, best[at])
        return labels


def fit_languages(docs: DataFrame, penalty: float = 12.0, least_script: float = 0.001) -> LanguageModel:
    """Learn from all rows of ``docs`` (text, lang) where both are present.

    A language is a candidate for a script that makes up ``least_script`` of its letters. ``penalty`` is what a
    change of language must gain, in natural log units. The model has a fixed number of entries a language.
    """
    counted = docs.select("text", "lang").dropna().mapInArrow(_count_triples, "lang string, feature int, n long")
    found = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((TRIPLES + len(SCRIPTS) + 1, len(languages)))
    counts[found["feature"], np.searchsorted(languages, found["lang"]) if languages else []] = found["n"]
    triples, scripts = counts[:TRIPLES] + 0.5, counts[TRIPLES:]
    used = scripts >= least_script * np.maximum(scripts.sum(axis=0), 1)
    used |= ~used.any(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32), np.where(used, 0, -1e4).astype(np.float32), penalty)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``; the score is the share of letters in that language.

    Texts that are null or have no letter, and all texts if no language was learned, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            shares = np.zeros((batch.num_rows, max(1, len(model.languages))))
            if model.languages:
                labels, lengths, bounds = model.label(batch)
                rows = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
                shares = np.bincount(rows * len(model.languages) + labels, lengths, shares.size).reshape(shares.shape)
            texts = batch.column("text")
            letters = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)) & (shares.sum(axis=1) > 0)
            names = np.array([*model.languages, UNKNOWN], dtype=object)
            best = np.where(letters, shares.argmax(axis=1), len(names) - 1)
            score = np.where(letters, shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, lang_pred string, score double")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside fold 1 of 3."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.filter(~_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
