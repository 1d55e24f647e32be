"""Writers of the jobs: day-partition replacement, routed outputs, CSV ingestion with a
quarantine, and word counts of a folder of text files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidemark.operators.routing import write_routes
from tidemark.plans import clicks as C
from tidemark.plans import text as X


def test_day_partitions_are_replaced_not_appended(spark, small_dir, scratch):
    out = os.path.join(tempfile.mkdtemp(dir=scratch), "report")
    report = C.hourly_url_report(spark, small_dir)
    C.write_day_partitions(report, out)
    days = sorted(r["day"] for r in report.select("day").distinct().collect())
    first_day = days[0]
    C.write_day_partitions(report.where(F.col("day") == first_day), out)  # a rerun of one day
    back = spark.read.parquet(out)
    assert back.count() == report.count()
    assert sorted(str(r["day"]) for r in back.select("day").distinct().collect()) == days


def test_routes_written_in_one_pass(spark, small_dir, scratch):
    out = os.path.join(tempfile.mkdtemp(dir=scratch), "routes")
    routed = X.number_side_output(spark, small_dir)
    write_routes(routed, out)
    assert {"route=main", "route=side"} <= set(os.listdir(out))
    main = spark.read.parquet(os.path.join(out, "route=main"))
    side = spark.read.parquet(os.path.join(out, "route=side"))
    assert main.count() + side.count() == routed.count()
    assert main.where(F.col("n") <= 100).count() == 0


def test_csv_ingestion_writes_clicks_quarantine_and_counts(spark, small_dir, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    lines = spark.read.parquet(os.path.join(small_dir, "click_lines.parquet"))
    counts = C.ingest_click_lines(lines, os.path.join(base, "clicks"), os.path.join(base, "quarantine"))
    assert counts["accepted"] + counts["rejected"] == lines.count()
    assert spark.read.parquet(os.path.join(base, "clicks")).count() == counts["accepted"]
    assert spark.read.parquet(os.path.join(base, "quarantine")).count() == counts["rejected"]
    assert counts["accepted"] == C.click_csv_ingest(spark, small_dir).count()


def test_word_counts_of_a_folder(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    os.makedirs(os.path.join(folder, "a"))
    with open(os.path.join(folder, "a", "one.txt"), "w") as fh:
        fh.write("hello world\nhello  there\n")
    with open(os.path.join(folder, "two.txt"), "w") as fh:
        fh.write("Hello hello\n\n")
    out = os.path.join(folder + "-out")
    X.word_counts_of_folder(spark, folder, out)
    got = {r["word"]: r["cnt"] for r in spark.read.parquet(out).collect()}
    assert got == {"hello": 3, "world": 1, "there": 1, "": 2, "Hello": 1}
