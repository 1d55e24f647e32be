"""From raw documents to the tokens of a training mix.

Toxic documents go, one document of each group of near copies stays, secrets are masked, the sources are mixed
to their target weights, and what is left is encoded. Every stage reads the Parquet files of the one before.

Every stage takes whole texts of any length, and tables with further columns of any name, which it keeps (the last
stage returns tokens instead). An empty table stays empty. A null text counts as an empty one: neither is toxic, a
copy of another or a secret. The mix counts words, so texts without any are repeated as often as their whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, ngram_join, piece_codec, secret_scan, toxicity
from tidemark.llm.storage import anti_join
from tidemark.session import new_run_folder


#: Text that an executor hands to a Python worker at once. Both sides hold a batch whole, for every core.
BATCH_SIZE = "8m"


def _in_small_batches(docs: DataFrame) -> DataFrame:
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_SIZE)
    return docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the models of labelled toxic and ordinary texts take for toxic.

    Each repeated row is judged alike. Without labels of both classes, nothing tells toxic texts apart.
    """
    model = toxicity.fit_toxicity(spark.read.parquet(f"{data_dir}/labels.parquet"), _in_small_batches(docs))
    return toxicity.drop_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word sequences.

    Rows that repeat a doc_id are one document and stay or go together; rows without a doc_id stay.
    """
    groups = ngram_join.similar_documents(_in_small_batches(docs), length=5, percent=80)
    return anti_join(docs, groups.filter("doc_id <> component_id"), "doc_id")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets, also encoded ones, by their kind; no row goes."""
    return secret_scan.mask_documents(_in_small_batches(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the 5 : 2 : 1 mix of the sources asks for: not at all, or one to three times.

    Documents that draw the same number are taken by doc_id. Rows that repeat a doc_id are taken equally often.
    """
    mixed = mixing.mix_documents(docs, mixing.word_count(F.col("text")), mixing.text_quality(F.col("text")))
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    # Columns of the documents are packed away, so that none of them can clash with those of the mix.
    packed = docs.select("doc_id", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")).alias("d")
    taken = packed.join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document of the mix, one row for each; an empty text has none."""
    return piece_codec.encode_documents(_in_small_batches(docs), piece_codec.load_pieces(piece_codec.default_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``, by way of a new folder below the checkpoint folder."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
