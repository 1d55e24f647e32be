"""Mix document sources to target weights.

Every source gets a share of the total size by its weight, at most ``max_epochs`` times what it holds.
A source whose target exceeds its size is first taken whole as often as it fits. The rest is a weighted
random selection (Efraimidis and Spirakis): each document draws ``u ** (1 / quality)`` from a hash of its
id, and documents are taken from the highest draw down until the words left are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import cut_lineage

SEPARATORS = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    inner = F.btrim(text, F.lit(SEPARATORS))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def text_quality(text: Column) -> Column:
    """From 1 to 4: four for a text of letters and single spaces only, less with digits, symbols and blank runs."""
    length = F.length(text)
    plain = F.length(F.regexp_replace(text, r"[\x00-\x1F!-@\[-`{-\x7F]+|  +", ""))
    return F.when(length > 0, 1 + 3 * plain / length).otherwise(F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to rows of (source, source_size), one per source.

    The sources in code-point order, null last, take ``weights`` in turn. A target stops at ``max_epochs``
    times the source's size, and what is left over is shared among the others by weight, so each target is
    ``least(cap, level * weight)`` with one common level. Sources are filled from the lowest cap per unit of
    weight up: the level only rises while sources are capped and falls after, so it is the largest value.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_per_weight", "turn")
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.row_number().over(order)
    return (
        sizes.withColumn("turn", turn)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("turn") - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(onward)).over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_documents(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weights: tuple[float, ...] = (5, 2, 1),
    max_epochs: int = 3,
    cells: int = 1024,
    seed: str = "mix",
) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies, taken).

    ``docs`` needs doc_id and source; other columns serve ``size`` and ``quality`` only. A null size counts
    as 0, a null or non-positive quality as the least; empty documents are never short of budget and add
    nothing. Repeated rows are documents of their own, and an empty table gives an empty result.

    The running sum within a source is taken in two steps, over ``cells`` ranges of the draw and then inside
    each range, so a source with a third of all documents is spread over many tasks.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    rows = cut_lineage(
        docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.coalesce(quality, F.lit(0.0)).alias("quality"))
        .withColumn("draw", F.pow(draw, 1 / F.greatest("quality", F.lit(1e-3))))
        .withColumn("cell", F.least(F.floor((1 - F.col("draw")) * cells), F.lit(cells - 1)).cast("int"))
        .drop("quality")
    )
    cell_sizes = rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    targets = source_targets(cell_sizes.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        cell_sizes.withColumn("before_cell", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("cell").alias("of_cell"), "before_cell", "source_size", "target")
    )
    in_cell = Window.partitionBy("source", "cell").orderBy(F.desc("draw"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    return (
        rows.withColumn("before", F.coalesce(F.sum("size").over(in_cell), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("of_cell")))
        .withColumn("epochs", epochs)
        # The last document is taken if that brings the sum nearer to the target.
        .withColumn("chosen", (F.col("size") > 0) & (F.col("before_cell") + F.col("before") + F.col("size") / 2 <= rest))
        .withColumn("copies", (F.col("epochs") + F.col("chosen").cast("int")).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from each document, by text quality."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix_documents(docs, word_count(F.col("text")), text_quality(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
