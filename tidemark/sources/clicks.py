"""Click inputs: the click log (Kafka-style, at-least-once) and raw CSV click files.

The click log is delivered at least once: a redelivered row repeats its ``seq`` and
every other field, so one row per ``seq`` is the click. Raw CSV lines are parsed with
explicit rules; bad lines are kept aside rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import ascii_trim, strict_long
from tidemark.functions.time import ms_to_ts
from tidemark.operators.buckets import TASK_ROWS, deal

CLICK_LOG_SCHEMA = "seq BIGINT, user_name STRING, url STRING, ts_ms BIGINT, arrival_ms BIGINT"
CLICK_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def distinct_clicks(log: DataFrame, *columns: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """One row per ``seq``: drop at-least-once redeliveries.

    Rows sharing a ``seq`` are identical copies, so a plain ``distinct`` over the kept
    columns (``seq`` always among them) removes exactly the redeliveries. It plans as
    a hash aggregate, and its shuffle is keyed by the unique ``seq``, so it stays
    balanced whatever the user or URL skew. Large logs are dealt over tasks of about
    ``task_rows`` rows, which bounds the memory of a task and of what it does next with
    its clicks. ``columns`` prunes before the shuffle.
    """
    cols = ["seq", *[c for c in columns if c != "seq"]] if columns else log.columns
    rows = log.count()
    log = log.select(*cols)
    return (deal(log, rows, "seq", task_rows=task_rows) if rows > task_rows else log).distinct()


def with_event_time(clicks: DataFrame, ts_ms: str = "ts_ms", name: str = "ts") -> DataFrame:
    """Add the event time as a TIMESTAMP (milliseconds kept)."""
    return clicks.withColumn(name, ms_to_ts(F.col(ts_ms)))


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Parse raw ``user_name, url, ts_ms`` lines; adds ``accepted`` and typed fields.

    A line is split on every comma. It is accepted when it has at least three fields
    and the third, trimmed of characters <= U+0020, is an optional sign and ASCII
    digits within BIGINT range; later fields are ignored. ``user_name`` and ``url`` are
    the trimmed first two fields (quotes and BOMs kept). Everything else is rejected.
    """
    fields = F.split(F.col("line"), ",", -1)
    ts_ms = strict_long(ascii_trim(F.get(fields, 2)))
    return lines.select(
        "file_name",
        "line_no",
        "line",
        ascii_trim(F.get(fields, 0)).alias("user_name"),
        ascii_trim(F.get(fields, 1)).alias("url"),
        ts_ms.alias("ts_ms"),
    ).withColumn("accepted", F.col("ts_ms").isNotNull())


def accepted_clicks(parsed: DataFrame) -> DataFrame:
    """The typed click rows of parsed lines."""
    return parsed.where("accepted").select(
        "file_name", "line_no", "user_name", "url", "ts_ms", ms_to_ts(F.col("ts_ms")).alias("ts")
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantined lines of parsed lines, as they were read."""
    return parsed.where(~F.col("accepted")).select("file_name", "line_no", "line")
