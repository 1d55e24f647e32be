"""SpotSigs fingerprints: texts told apart by the words that follow very common ones.

Each common word that stands in running text anchors a chain of the next content words. The chains' hashes
tell texts apart so that menus, numbers and other parts without common words leave little trace. A fingerprint
also holds the single words and letter triples: where one of two texts has few chains, both are compared by all
they hold. The measure is the Jaccard similarity, computed only where the lengths allow enough of it.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import mix, slices, split_words, text_buffer

#: The most common words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in a is that for it was on as with be by at this are from "
    "der die und das den von zu mit ist im nicht ein des auf für als auch es an werden "
    "de la le et les en un une du que est pour qui dans par sur au ne pas plus "
    "el los y se del las con por su para como al lo no más o pero sus"
).split()
CHAIN = 2
#: Texts with fewer chains are compared by their single words and letter triples as well.
FEW_CHAINS = 16
#: Set in the signatures of chains, so that they come last in a fingerprint.
_OF_CHAIN = np.uint64(1 << 31)
#: Bytes of text whose signatures are sought at once; there is one for almost every byte.
SLICE_TEXT = 1 << 17
#: Bytes of text compared in one task.
GROUP_TEXT = 8 << 20
#: Likeness that is not worth computing.
LEAST = 0.01

_anchor_hashes = np.sort(split_words(pa.array([" ".join(ANCHORS)]), lower=True, letters=True).hashes)


def _letter_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every three bytes in a row, or all of a shorter text, and the text each belongs to."""
    data, offsets = text_buffer(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    left = offsets[1:][rows] - np.arange(len(data))
    at = np.flatnonzero((left >= 3) | (np.arange(len(data)) == offsets[:-1][rows]))
    sizes = np.minimum(left[at], 3).astype(np.uint64)
    padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint64)
    triples = padded[at] | np.where(sizes > 1, padded[at + 1], 0) << np.uint64(8) | np.where(sizes > 2, padded[at + 2], 0) << np.uint64(16)
    return mix(triples + (sizes << np.uint64(24))), rows[at]


def spot_signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit signatures of every text, sorted by text, those of chains last, and the bounds of each text's."""
    words = split_words(texts, lower=True, letters=True)
    rows, n = words.rows, len(words.hashes)
    common = np.zeros(n, bool)
    if n:
        common = _anchor_hashes[np.minimum(np.searchsorted(_anchor_hashes, words.hashes), len(_anchor_hashes) - 1)] == words.hashes
    anchors, content = np.flatnonzero(common), np.flatnonzero(~common)
    following = np.searchsorted(content, anchors)
    whole = following + CHAIN <= len(content)
    anchors, following = anchors[whole], following[whole]
    if len(anchors):
        whole = rows[content[following + CHAIN - 1]] == rows[anchors]
        anchors, following = anchors[whole], following[whole]
    chains = words.hashes[anchors]
    for j in range(CHAIN):
        chains = mix(chains + words.hashes[content[following + j]])
    triples, of_triples = _letter_triples(texts)
    found = np.concatenate([words.hashes, triples, chains]) >> np.uint64(33)
    found[len(found) - len(chains) :] |= _OF_CHAIN
    keys = np.unique(np.concatenate([rows, of_triples, rows[anchors]]).astype(np.uint64) << np.uint64(32) | found)
    return keys.astype(np.uint32), np.searchsorted(keys >> np.uint64(32), np.arange(len(texts) + 1).astype(np.uint64))


def likeness(a: np.ndarray, b: np.ndarray, least: float = LEAST) -> float:
    """Jaccard similarity of two fingerprints' chains, or of all their signatures where one has few chains.

    It is 0 where the lengths alone keep it below ``least``.
    """
    chains = [x[np.searchsorted(x, np.uint32(_OF_CHAIN)) :] for x in (a, b)]
    small, large = sorted(chains if min(map(len, chains)) >= FEW_CHAINS else (a, b), key=len)
    if not len(large):
        return 1.0
    if len(small) < least * len(large):
        return 0.0
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    common = np.count_nonzero(large[at] == small)
    return common / (len(small) + len(large) - common)


def _text(prints: np.ndarray) -> str:
    return base64.b64encode(prints.tobytes()).decode()


def _compare(table: pa.Table) -> pa.Table:
    """Fingerprint a run of documents in descending order; the last row is borrowed from the next run."""
    order = sorted(range(table.num_rows), key=lambda i: (table.column("borrowed")[i].as_py(), -table.column("place")[i].as_py(), table.column("text")[i].as_py() or ""))
    own = len(order) - sum(table.column("borrowed").to_pylist())
    table = table.take(order[: own + 1]).combine_chunks()
    texts = [t or "" for t in table.column("text").to_pylist()]
    edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts[:own], texts[1 : own + 1], strict=True)]

    def signatures(values: list[str]) -> list[np.ndarray]:
        batch = pa.record_batch({"text": pa.array(values, pa.string())})
        sets = []
        for part in slices(batch, size=SLICE_TEXT):
            prints, bounds = spot_signatures(part.column("text"))
            sets += [prints[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return sets

    prints, other = signatures(texts), signatures(edited)
    return pa.table({
        "doc_id": table.column("doc_id")[:own],
        "n_chars": pa.array([len(t) for t in texts[:own]], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array(map(_text, prints[:own]), pa.string()),
        "edited_fingerprint": pa.array(map(_text, other), pa.string()),
        "near_edited": pa.array(map(likeness, prints[:own], other), pa.float64()),
        "near_next": pa.array(map(likeness, prints[:own], prints[1:]), pa.float64()),
    })


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (doc_id, text), and the same with its second half taken from the next one.

    The next document has the next smaller doc_id; the smallest is followed by the largest. Null texts count
    as empty, and two empty texts are alike. Rows without an id come last. Equal texts have equal fingerprints.

    Documents are cut into runs of ids with about the same amount of text. Each run borrows the first
    document of the next, so all rows are shuffled once and no order over the whole table is needed.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63) + 1))
    rows = docs.select("doc_id", "text").withColumn("place", place).withColumn("at", F.col("place").cast("double"))
    runs = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_TEXT + 1
    edges = sorted(set(rows.approxQuantile("at", [i / runs for i in range(1, runs)], 0.1 / runs))) if runs > 1 else []
    infinity = float("inf")
    rows = Bucketizer(splits=[-infinity, *edges, infinity], inputCol="at", outputCol="run").transform(rows) if edges else rows.withColumn("run", F.lit(0.0))
    heads = sorted((r["run"], r["head"]) for r in rows.groupBy("run").agg(F.max("place").alias("head")).collect())
    # The first document of each run is also lent to the run above; that of the lowest needs the first of all.
    lent = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    lent = docs.sparkSession.createDataFrame(lent, "place long, lent double")
    owned = F.struct("run", F.lit(False).alias("borrowed"))
    loan = F.struct(F.col("lent").alias("run"), F.lit(True).alias("borrowed"))
    rows = rows.join(F.broadcast(lent), "place", "left").withColumn("use", F.explode(F.when(F.col("lent").isNull(), F.array(owned)).otherwise(F.array(owned, loan))))
    ids = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "place", "use.run", "use.borrowed").groupBy("run").applyInArrow(
        lambda table: _compare(table.drop_columns("run")),
        f"doc_id {ids}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness."""
    return fingerprint_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
