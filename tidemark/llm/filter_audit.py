"""What each quality filter removes, in every order that a chain of filters can be applied in.

A chain's result depends only on which filters have run, not on their order. So the documents are counted once by
the set of filters they fail, the survivors of every subset of filters follow from those counts, and each step of
each order is the difference of two subsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import cut_lineage

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def survivors(cells: np.ndarray) -> np.ndarray:
    """What every subset of filters lets pass, from ``cells[failed]``: the documents by the set of filters they fail.

    Sets are bit masks. The subsets are walked in Gray-code order: each differs from the one before by one filter,
    so only the cells that fail it change their number of active failures, and only those whose number leaves or
    reaches zero leave or rejoin the survivors. Further axes of ``cells`` are counted side by side.
    """
    masks = np.arange(len(cells))
    failures = np.zeros(len(cells), np.int64)
    passing = cells.sum(axis=0)
    passed = np.empty_like(cells)
    passed[0] = passing
    active = 0
    for number in range(1, len(cells)):
        toggled = number & -number
        active ^= toggled
        change = 1 if active & toggled else -1
        hit = masks[(masks & toggled) > 0]
        failures[hit] += change
        changed = hit[failures[hit] == (1 if change == 1 else 0)]
        passing = passing - change * cells[changed].sum(axis=0)
        passed[active] = passing
    return passed


def _steps(part: str, cells: np.ndarray, names: Sequence[str]) -> list[tuple]:
    """The rows of one part for all orders; ``cells`` counts all, good and toxic documents."""
    passed = survivors(cells)
    total, everything = passed[0], len(cells) - 1
    rows = []
    removed_by = dict.fromkeys(range(len(names)), 0)
    for order in permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            lost = passed[before] - passed[after]
            removed_by[f] += int(lost[0])
            redundant = total[0] - passed[1 << f][0] - lost[0]
            unique = passed[everything ^ 1 << f][0] - passed[everything][0]
            rows.append((part, "".join(names[i] for i in order), step, passed[after][0], lost[0], redundant, unique, lost[1], lost[2], f))
            before = after
    return [(*row[:-1], removed_by[row[-1]]) for row in rows]


def audit_filters(flags: DataFrame, names: Sequence[str]) -> DataFrame:
    """Audit every order of the filters ``names`` over documents that are ``flags`` (part, good, toxic, and a boolean per filter).

    A filter's column is true where the document fails it; null counts as false. Returns one row for each part,
    order and step: the documents kept after the step, removed by it, failing its filter but removed earlier
    (redundant), failing no other filter (unique_fails), the good and toxic ones among those removed, and all that
    its filter removes over all orders (shapley; divided by the number of orders, it is the filter's Shapley value).
    Parts are the values of ``part``, null taken as the empty text. An empty table gives no rows. The result has as
    many rows as there are orders and steps, so at most eight filters are taken.
    """
    if not 1 <= len(names) <= 8:
        raise ValueError(f"{factorial(len(names))} orders are too many to list")
    failed = sum((F.when(F.col(n), F.lit(1 << i)).otherwise(0) for i, n in enumerate(names)), F.lit(0))
    counted = flags.groupBy(F.coalesce("part", F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    by_part = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))

    def all_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cells = np.zeros((1 << len(names), 3), np.int64)
                for c in row["cells"]:
                    cells[c["failed"]] = c["n"], c["good"], c["toxic"]
                columns = zip(*_steps(row["part"], cells, names), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in STEPS.split(", ")]).cast(_SCHEMA)

    return by_part.mapInArrow(all_orders, STEPS)


_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (f.split() for f in STEPS.split(", "))])


def repeats_earlier(docs: DataFrame, text: str = "digest", key: str = "doc_id") -> DataFrame:
    """(``text``, ``key``) of the rows that come first: no row with the same text has a smaller key."""
    return docs.filter(F.col(key).isNotNull()).groupBy(text).agg(F.min(key).alias(key))


def quality_flags(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five quality filters each row of ``docs`` (doc_id, text, lang) fails: (doc_id, part, good, toxic, A, B, C, D, E).

    A: under 200 words. B: fewer than half of the words are distinct. C: over 3 % of the characters are upper-case
    A-Z. D: markup or currency characters. E: the text equals that of a document with a smaller doc_id. Null texts
    count as empty; rows without a doc_id fail E if any document has their text. ``labels`` (doc_id, quality, toxic)
    mark the good and toxic ones; a document labelled more than once is either if any label says so.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    read = docs.select(F.col("doc_id").alias("doc_id"), F.col("lang").alias("part"), text.alias("text"), words.alias("words"))
    facts = cut_lineage(read.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    ))
    first = repeats_earlier(facts).withColumn("first", F.lit(True))
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    # Joined by text and doc_id together: many copies of one text are spread over all tasks.
    return (
        facts.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
        .select("doc_id", "part", "good", "toxic", "A", "B", "C", "D", F.col("first").isNull().alias("E"))
    )


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five quality filters over all documents, by language."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(quality_flags(docs, labels), "ABCDE")
