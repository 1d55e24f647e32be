"""Catalog CSV tables (typed declaration, insert by name) and the retrying batch loader."""

from __future__ import annotations

import json
import os
import tempfile

from tidemark.operators.custom import ChunkSink
from tidemark.plans import clicks as C
from tidemark.plans import levels as V
from tidemark.plans import warehouse as H


def test_insert_by_name_into_csv_table(spark, small_dir, scratch):
    location = tempfile.mkdtemp(dir=scratch)
    parsed = C.click_csv_ingest(spark, small_dir)
    want = sorted(tuple(r) for r in C.click_csv_filter_insert(spark, small_dir, "瑾璟_4").collect())
    C.insert_user_clicks(spark, parsed, "瑾璟_4", "bob_clicks_out", location)
    # The table is declared (url, user_name): reading the raw files positionally shows where values landed.
    raw = spark.read.schema("c0 STRING, c1 STRING").csv(location)
    got = sorted((r["c0"], r["c1"]) for r in raw.collect())
    assert got == want
    assert all(r[1] == "瑾璟_4" for r in got)
    spark.sql("DROP TABLE bob_clicks_out")


def test_empty_insert_is_not_an_error(spark, small_dir, scratch):
    location = tempfile.mkdtemp(dir=scratch)
    C.insert_user_clicks(spark, C.click_csv_ingest(spark, small_dir), "nobody at all", "empty_out", location)
    assert spark.table("empty_out").count() == 0
    spark.sql("DROP TABLE empty_out")


def test_level_csv_table_reads_typed_rows(spark, scratch):
    location = tempfile.mkdtemp(dir=scratch)
    # Made-up level rows in the headerless "time1, uid, level" layout, with a bad number.
    with open(os.path.join(location, "level.csv"), "w") as fh:
        fh.write("1000, 1, 100\n2000, 2, 200\n3000, 1, 300\nx, 3, 100\n")
    table = V.declare_level_csv_table(spark, "levels_csv", location)
    rows = sorted((tuple(r) for r in table.collect()), key=repr)
    assert rows == sorted([(1000, "1", 100), (2000, "2", 200), (3000, "1", 300), (None, "3", 100)], key=repr)
    latest = sorted(tuple(r) for r in V.latest_rows(table).collect())
    assert latest == [("1", 300, 3000), ("2", 200, 2000)]
    spark.sql("DROP TABLE levels_csv")


class FlakyKeyedSink(ChunkSink):
    """Fails the first attempt of every chunk, then stores rows keyed by doc_id."""

    def __init__(self, folder: str):
        self.folder = folder

    def put(self, chunk_id, rows):
        marker = os.path.join(self.folder, f"{chunk_id}.tried")
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise OSError("transient failure (made up for the test)")
        for rec in rows.to_dict(orient="records"):
            with open(os.path.join(self.folder, f"doc-{rec['doc_id']}.json"), "w") as fh:
                json.dump(rec, fh)


def test_city_rows_load_in_batches_with_retries(spark, small_dir, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    accepted = H.city_json_load(spark, small_dir)
    receipts = H.load_city_rows(accepted, FlakyKeyedSink(folder), batch_size=3, retries=3).collect()
    assert all(r["rows"] <= 3 for r in receipts)
    loaded = {}
    for name in os.listdir(folder):
        if name.startswith("doc-"):
            with open(os.path.join(folder, name)) as fh:
                rec = json.load(fh)
            loaded[rec["doc_id"]] = (rec["longitude"], rec["city"], rec["latitude"])
    want = {r["doc_id"]: (r["longitude"], r["city"], r["latitude"]) for r in accepted.collect()}
    assert loaded == want


def test_column_list_insert_fills_nulls(spark, small_dir, scratch):
    location = tempfile.mkdtemp(dir=scratch)
    spark.sql(f"CREATE TABLE visits_t ({H.SITE_VISITS_SCHEMA}) USING parquet LOCATION '{location}'")
    H.site_visits_scan(spark, small_dir).write.insertInto("visits_t")
    before = spark.table("visits_t").count()
    H.insert_columns(spark, "visits_t", ("siteid", "username", "pv"), [(23, "visitor_23", 3), (23, "visitor_23", 3)])
    after = spark.table("visits_t")
    assert after.count() == before + 2
    added = after.where("username = 'visitor_23' AND citycode IS NULL AND pv = 3 AND siteid = 23").count()
    assert added >= 2
    spark.sql("DROP TABLE visits_t")


def test_tsv_folder_reader(spark, scratch):
    from tidemark.sources.text import read_tsv

    folder = tempfile.mkdtemp(dir=scratch)
    os.makedirs(os.path.join(folder, "term=a"))
    # Made-up score lines: full, short, empty-middle and empty lines.
    with open(os.path.join(folder, "term=a", "p0.tsv"), "w") as fh:
        fh.write("s1\tmath\t90\ns2\tart\ns3\t\t70\n\n")
    rows = sorted(((r["f1"], r["f2"], r["f3"]) for r in read_tsv(spark, folder).collect()), key=repr)
    assert rows == sorted([("s1", "math", "90"), ("s2", "art", None), ("s3", "", "70"), ("", None, None)], key=repr)
