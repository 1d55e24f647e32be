"""Near copies by SimHash fingerprints, found through an index of fingerprint halves.

Two fingerprints that differ in at most five bits differ in at most two of them in one of their halves. The
balls of radius one around that half then meet, so every fingerprint is listed under all 33 values of the ball
around each half, and only those that meet in a list are compared in full. The lists are 32 bits wide: unrelated
fingerprints hardly ever share one, and the rows grow in proportion to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import connected_components
from tidemark.llm.storage import cut_lineage, semi_join

BITS = 64
#: Word sequences hashed at once.
BLOCK = 1 << 18
#: In longer lists, members are linked by way of the points that their balls share, not pair by pair.
LONG_LIST = 1000
#: Fingerprints of at least this share of all documents are few enough to send to every executor.
COMMON = 1000


def fingerprint(text: str | None, length: int = 4, seed: int = 42) -> int:
    """The bits set in over half of the XXH64 hashes of the runs of ``length`` words; repeats count each time.

    A shorter text is one run; a text without words has no bit set. Upper-case A-Z count as lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    first, after = (starts[:-length], starts[length:]) if len(words) >= length else (starts[:1], starts[-1:])
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(first), BLOCK):
        runs = zip(first[at : at + BLOCK].tolist(), after[at : at + BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a : b - 1], seed) for a, b in runs], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, length: int = 4) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs`` (doc_id, text)."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), length) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(of_batches, "doc_id long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _balls_around_halves(print_: Column) -> Column:
    """The 33 values within one bit of either half; those of the upper half are marked by bit 32."""
    flips = [0] + [1 << b for b in range(32)]
    low, high = print_.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(print_, 32).bitwiseOR(F.lit(1 << 32))
    return F.array(*[half.bitwiseXOR(F.lit(f)) for half in (low, high) for f in flips])


def _alike(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def _joining_links(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each row's list of members, just the links that join all within ``distance``: fewer than it has members."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.zeros((0, 2), np.int64)]
            for members in batch.column("members"):
                left = members.values.to_numpy()
                reached = left[:0]
                while len(left):
                    if not len(reached):
                        reached, left = left[:1], left[1:]
                    near = np.bitwise_count((left[:, None] ^ reached).view(np.uint64)) <= distance
                    hit = near.any(axis=1)
                    links.append(np.stack([reached[near[hit].argmax(axis=1)], left[hit]], axis=1))
                    reached, left = left[hit], left[~hit]
            a, b = np.concatenate(links).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return of_batches


def _links_through_points(members: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all ``members`` within ``distance``, without comparing them in pairs.

    Members within an even distance 2 r share a point at r bits from both; within an odd one, a point at r bits
    from one and r + 1 from the other. A point has no more members than its own ball holds fingerprints.
    """
    flips = [_signed(1 << b) for b in range(BITS)]
    points = members.select("fingerprint", F.lit(0).alias("steps"), F.lit(-1).alias("last"), F.col("fingerprint").alias("point"))
    ball = points
    for _ in range((distance + 1) // 2):
        # Bits are flipped in rising order, so that each point comes up once.
        points = points.select("fingerprint", (F.col("steps") + 1).alias("steps"), "point", F.col("last").alias("before"), F.posexplode(F.array(*map(F.lit, flips)))).filter("pos > before").select(
            "fingerprint", "steps", F.col("pos").alias("last"), F.col("point").bitwiseXOR(F.col("col")).alias("point")
        )
        ball = ball.unionByName(points)
    # The nearest member first: whoever is within reach of a member is so by way of it or of a nearer one.
    nearest = ball.groupBy("point").agg(F.min(F.struct("steps", "fingerprint")).alias("centre"), F.count("*").alias("many")).filter("many > 1")
    return (
        ball.join(nearest, "point").filter(F.col("steps") + F.col("centre.steps") <= distance)
        .select(F.col("centre.fingerprint").alias("a"), F.col("fingerprint").alias("b")).filter("a <> b").distinct()
    )


def similar_fingerprints(prints: DataFrame, distance: int = 4, long_list: int = LONG_LIST) -> DataFrame:
    """Links (a, b) between the distinct ``fingerprint`` values of ``prints`` that join all within ``distance`` bits (at most 5).

    Every two values within the distance are linked, if not directly then by way of others within it.
    """
    if not 0 <= distance <= 5:
        raise ValueError("halves find fingerprints that differ in 0 to 5 bits")
    listed = prints.select("fingerprint", F.explode(_balls_around_halves(F.col("fingerprint"))).alias("list"))
    lists = cut_lineage(listed.groupBy("list").agg(F.count("*").alias("many"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).filter("many > 1"))
    of_two = lists.filter("many = 2").filter(_alike("a", "b", distance)).select("a", "b")
    more = lists.filter("many > 2").select("list", "many")
    members = cut_lineage(semi_join(listed, more, "list").join(more, "list"))
    # Fingerprints that agree in one half are listed together 33 times.
    short = members.filter(F.col("many") <= long_list).groupBy("list").agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    in_short = short.select("members").distinct().mapInArrow(_joining_links(distance), "a long, b long")
    in_long = _links_through_points(members.filter(F.col("many") > long_list).select("fingerprint").distinct(), distance)
    return of_two.unionByName(in_short).unionByName(in_long).distinct()


def near_copies(docs: DataFrame, length: int = 4, distance: int = 4, long_list: int = LONG_LIST) -> DataFrame:
    """Group the documents (doc_id, text) that links of at most ``distance`` differing bits join.

    Returns (doc_id, fingerprint, component_id), one row for each row of ``docs``: the component is the smallest
    doc_id that links lead to. Null, empty and blank texts share the fingerprint zero and are linked like any
    other; rows without a doc_id have no component. Texts of any length are read whole, repeated rows are
    repeated in the result, other columns are ignored, and an empty table gives no rows.
    """
    members = cut_lineage(fingerprints(docs, length))
    prints = cut_lineage(members.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    links = similar_fingerprints(prints, distance, long_list)
    side = lambda name: prints.select(F.col("fingerprint").alias(name), F.col("first").alias(f"first_{name}"))
    by_document = links.join(side("a"), "a").join(side("b"), "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    groups = connected_components(by_document).withColumnRenamed("node", "first")
    classes = cut_lineage(prints.join(groups, "first", "left").select("fingerprint", "copies", F.coalesce("component", "first").alias("component_id")))
    # Copies of one text may be a large share of all rows: they are looked up without moving them.
    common = F.broadcast(classes.filter(F.col("copies") * COMMON >= members.count()).drop("copies"))
    rare = members.join(common, "fingerprint", "left_anti").join(classes.drop("copies"), "fingerprint", "left")
    return members.join(common, "fingerprint").unionByName(rare).select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the group of those at most four bits apart."""
    found = near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
