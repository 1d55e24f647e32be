"""Warehouse jobs: the site-visits OLAP table (parallel range scans, partial-column
inserts, page views per site and city) and loading JSON city records.

Connection options (URL, user, password, driver) always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

SITE_VISITS_SCHEMA = "siteid INT, citycode SMALLINT, username STRING, pv BIGINT"
CITY_FIELDS = ("longitude", "city", "latitude")


def site_visits_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the site-visits table with its four typed columns."""
    return read_table(spark, data_dir, "site_visits").select("siteid", "citycode", "username", "pv")


def jdbc_range_scan(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                    partitions: int, options: dict[str, str]) -> DataFrame:
    """Read a warehouse table over JDBC in ``partitions`` parallel ranges of ``column``.

    Spark's range predicates cover the whole domain (the first range also takes values
    below ``lower`` and NULLs, the last values above ``upper``), so no row is lost or
    read twice whatever the bounds.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=options)


def with_missing_columns(rows: DataFrame, schema: str = SITE_VISITS_SCHEMA) -> DataFrame:
    """Complete rows naming only some columns: omitted columns become typed NULLs."""
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    return rows.select(*[
        (F.col(name).cast(kind) if name in rows.columns else F.lit(None).cast(kind)).alias(name)
        for name, kind in fields
    ])


def site_visits_insert(spark: SparkSession, data_dir: str,
                       rows: tuple[tuple[int, str, int], ...] = ((23, "visitor_23", 3),)) -> DataFrame:
    """The site-visits table after appending ``(siteid, username, pv)`` rows; citycode is NULL."""
    table = site_visits_scan(spark, data_dir)
    new = spark.createDataFrame(list(rows), "siteid INT, username STRING, pv BIGINT")
    return table.unionByName(with_missing_columns(new))


def jdbc_append(rows: DataFrame, url: str, table: str, options: dict[str, str], batch_size: int = 1000) -> None:
    """Append through the JDBC connector; existing rows are never rewritten."""
    rows.write.jdbc(url, table, mode="append", properties={**options, "batchsize": str(batch_size)})


def site_pv_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, summed page views and distinct users per site and city code.

    Distinct users are counted in two mergeable steps (per site, city and user, then
    per site and city), so the hot site is reduced in every task first.
    """
    visits = site_visits_scan(spark, data_dir)
    per_user = visits.groupBy("siteid", "citycode", "username").agg(
        F.count(F.lit(1)).alias("r"), F.sum("pv").alias("p")
    )
    return per_user.groupBy("siteid", "citycode").agg(
        F.sum("r").alias("rows"), F.sum("p").alias("pv_sum"), F.count("username").alias("users")
    )


# ---------------------------------------------------------------- JSON city records

#: A JSON string (group 1) or number (group 2).
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'


def is_json_object(value: Column) -> Column:
    """Whether the whole text is one JSON object; NULL is not. Repeated member names are invalid."""
    # Text after the object would change the array around it or cut off its last element.
    last = F.xxhash64(value)
    array = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), last.cast("string"), F.lit("]")))
    single = F.size(F.try_variant_get(array, "$", "array<variant>")) == 2
    kept = F.try_variant_get(array, "$[1]", "bigint") == last
    return F.coalesce(single & kept & F.try_variant_get(array, "$[0]", "map<string,variant>").isNotNull(), F.lit(False))


def json_members(value: Column, names: tuple[str, ...]) -> Column:
    """Top-level members of a valid JSON object as a struct of text: strings unescaped, numbers as written."""
    # Numbers are put in quotes, or parsing would render 1.50 as 1.5. \u0001 cannot occur in valid JSON.
    marked = F.regexp_replace(value, _STRING_OR_NUMBER, "$1\u0001$2\u0001")
    quoted = F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))
    return F.from_json(quoted, ", ".join(f"{name} STRING" for name in names))


def parse_city_json(docs: DataFrame) -> DataFrame:
    """Tag JSON city documents as accepted (a single JSON object) and extract members."""
    tagged = docs.select("doc_id", is_json_object(F.col("value")).alias("accepted"),
                         json_members(F.col("value"), CITY_FIELDS).alias("member"))
    return tagged.select("doc_id", "accepted", *[F.col(f"member.{f}").alias(f) for f in CITY_FIELDS])


def city_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per accepted city document, deduplicated by ``doc_id``."""
    parsed = parse_city_json(read_table(spark, data_dir, "city_json"))
    return parsed.where("accepted").select("doc_id", *CITY_FIELDS).dropDuplicates(["doc_id"])


def load_city_rows(accepted: DataFrame, sink, batch_size: int = 3, retries: int = 3) -> DataFrame:
    """Load accepted city rows into a warehouse sink in batches of ``batch_size``.

    Each batch is retried up to ``retries`` times; a batch retried after a partial
    failure may be delivered twice, so the sink keys rows by ``doc_id`` (an upsert),
    which leaves exactly one row per accepted document. Returns one receipt per batch.
    """
    from tidemark.operators.custom import chunk_rows, deliver_chunks

    schema = "doc_id BIGINT, longitude STRING, city STRING, latitude STRING, chunk_id STRING"
    return deliver_chunks(chunk_rows(accepted, batch_size, schema, prefix="city-"), sink, retries)


def rejected_city_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``doc_id`` of every document that is not a single JSON object."""
    parsed = parse_city_json(read_table(spark, data_dir, "city_json"))
    return parsed.where(~F.col("accepted")).select("doc_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

SITE_VISITS_SCAN_SQL = "SELECT siteid, citycode, username, pv FROM site_visits"

SITE_VISITS_INSERT_SQL = """
SELECT siteid, citycode, username, pv FROM site_visits
UNION ALL SELECT 23, CAST(NULL AS SMALLINT), 'visitor_23', CAST(3 AS BIGINT)
"""

SITE_PV_BY_CITY_SQL = """
SELECT siteid, citycode, count(*) AS rows, CAST(sum(pv) AS BIGINT) AS pv_sum, count(DISTINCT username) AS users
FROM site_visits GROUP BY siteid, citycode
"""


def insert_columns(spark: SparkSession, table: str, columns: tuple[str, ...], rows: list[tuple]) -> None:
    """``INSERT INTO table (columns) VALUES ...`` on a catalog table; omitted columns get NULL."""
    placeholders = ", ".join("(" + ", ".join(f":v{i}_{j}" for j in range(len(columns))) + ")" for i in range(len(rows)))
    args = {f"v{i}_{j}": v for i, row in enumerate(rows) for j, v in enumerate(row)}
    spark.sql(f"INSERT INTO {table} ({', '.join(columns)}) VALUES {placeholders}", args=args)
