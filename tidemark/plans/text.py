"""Text jobs: tokenising, word counts (final, running, top-k), line filters, routing of
numeric text and tab-separated scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strict_long
from tidemark.operators.ranking import rank_within
from tidemark.operators.routing import route_column, split_even_odd, write_routes
from tidemark.operators.scan import Running, keyed_scan
from tidemark.session import new_run_folder
from tidemark.sources.tables import read_table
from tidemark.sources.text import tab_fields, tokens

LINE_BUCKET = 1 << 16


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token of every line, with its 1-based position."""
    return tokens(read_table(spark, data_dir, "word_lines")).select("file_name", "line_no", "pos", "word")


def word_counts(toks: DataFrame) -> DataFrame:
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final count of every token over all lines of all files."""
    return word_counts(tokenize_lines(spark, data_dir))


def word_count_running(spark: SparkSession, data_dir: str, line_bucket: int = LINE_BUCKET) -> DataFrame:
    """The running count of each token after every occurrence, in file, line and position order.

    Frequent tokens are the skewed keys here; the scan is bucketed by file and line
    block so one token's occurrences are counted in many tasks.
    """
    toks = tokenize_lines(spark, data_dir)
    scanned = keyed_scan(
        toks, ["word"], ["file_name", "line_no", "pos"],
        [F.col("file_name"), F.floor(F.col("line_no") / F.lit(line_bucket))],
        [Running("cnt", "count")],
    )
    return scanned.select("file_name", "line_no", "pos", "word", "cnt")


def word_count_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ties broken by the token."""
    counts = word_count_batch(spark, data_dir).where(F.col("word") != "")
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    return rank_within(top, [], [F.col("cnt").desc(), F.col("word").asc()]).select("rank", "word", "cnt")


def line_contains_filter(spark: SparkSession, data_dir: str, s: str = "abc") -> DataFrame:
    """The lines that contain ``s`` (exact, case-sensitive substring)."""
    if not s:
        raise ValueError("the substring must not be empty")
    lines = read_table(spark, data_dir, "word_lines")
    return lines.where(F.col("line").contains(s)).select("file_name", "line_no", "line")


def route_numbers(values: DataFrame, threshold: int = 100) -> DataFrame:
    """Tag text values: ``main`` for strict integers above ``threshold``, else ``side``."""
    n = strict_long(F.col("value"))
    return values.select(
        "seq", "value", n.alias("n"),
        route_column(n > threshold).alias("route"),
    )


def number_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers above 100 to the main output, everything else to the side output."""
    return route_numbers(read_table(spark, data_dir, "number_text"))


def number_tag_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole numbers by tag: even ones are ``first``, odd ones ``second``; other values are left out.

    One pass delivers each tag's rows to a folder of its own, which its readers can follow alone.
    """
    path = new_run_folder(spark, "number-tags")
    numbers = read_table(spark, data_dir, "number_text").select("seq", strict_long(F.col("value")).alias("n"))
    tagged = split_even_odd(numbers.where(F.col("n").isNotNull()), "n")
    write_routes(tagged.select("seq", "n", F.explode("tags").alias("tag")), path, "tag")
    return spark.read.schema("seq BIGINT, n BIGINT, tag STRING").parquet(path)


def score_tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three tab-separated fields of every line of the score files."""
    return tab_fields(read_table(spark, data_dir, "score_tsv")).select("file_name", "line_no", "f1", "f2", "f3")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Java-style split on single spaces: trailing empty tokens dropped, an empty line is one
# empty token, a line of spaces has none.
_TOKENS = """
WITH l AS (SELECT file_name, line_no, line, rtrim(line, ' ') AS r FROM word_lines),
a AS (SELECT file_name, line_no,
             CASE WHEN line = '' THEN [''] WHEN r = '' THEN []::VARCHAR[] ELSE string_split(r, ' ') END AS toks
      FROM l)
SELECT file_name, line_no, CAST(i AS INTEGER) AS pos, toks[i] AS word
FROM a, range(1, len(toks) + 1) t(i)
"""

TOKENIZE_LINES_SQL = _TOKENS

WORD_COUNT_BATCH_SQL = f"SELECT word, count(*) AS cnt FROM ({_TOKENS}) GROUP BY word"

WORD_COUNT_RUNNING_SQL = f"""
SELECT file_name, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY file_name, line_no, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM ({_TOKENS})
"""

WORD_COUNT_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM ({WORD_COUNT_BATCH_SQL}) WHERE word <> '' ORDER BY cnt DESC, word LIMIT 10
"""

LINE_CONTAINS_FILTER_SQL = "SELECT file_name, line_no, line FROM word_lines WHERE contains(line, 'abc')"

NUMBER_SIDE_OUTPUT_SQL = """
WITH p AS (SELECT seq, value,
                  CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS n
           FROM number_text)
SELECT seq, value, n, CASE WHEN n > 100 THEN 'main' ELSE 'side' END AS route FROM p
"""

NUMBER_TAG_SPLIT_SQL = f"""
SELECT seq, n, CASE WHEN n % 2 = 0 THEN 'first' ELSE 'second' END AS tag FROM ({NUMBER_SIDE_OUTPUT_SQL}) WHERE n IS NOT NULL
"""

SCORE_TSV_SCAN_SQL = """
SELECT file_name, line_no, s[1] AS f1, s[2] AS f2, s[3] AS f3
FROM (SELECT file_name, line_no, string_split(line, chr(9)) AS s FROM score_tsv)
"""


def word_counts_of_folder(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Token counts over every file below ``path``; written to ``out``, a new folder, when given."""
    from tidemark.sources.text import read_lines

    counts = word_counts(tokens(read_lines(spark, path)))
    if out:
        counts.write.parquet(out)
    return counts
