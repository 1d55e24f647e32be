"""Epoch-millisecond time helpers.

All arithmetic is done on BIGINT milliseconds and only converted to TIMESTAMP at the
end, so results do not depend on the session time zone and negative (pre-1970) times
floor correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def ms_to_ts(c: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant, keeping milliseconds."""
    return F.timestamp_millis(c)


def floor_ms(c: Column, step_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``step_ms`` (floor, also below 0)."""
    return c - F.pmod(c, F.lit(step_ms))


def utc_day(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_day_string(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant as ``yyyy-MM-dd``."""
    return F.date_format(utc_day(ms), "yyyy-MM-dd")
