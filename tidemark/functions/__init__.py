"""Column expressions shared by the jobs. All of them stay JVM-side (no Python UDFs)."""

from tidemark.functions.text import (
    ascii_trim,
    java_split,
    strict_long,
    strip_single_quotes,
)
from tidemark.functions.time import (
    floor_ms,
    ms_to_ts,
    utc_day,
    utc_day_string,
)

__all__ = [
    "ascii_trim",
    "java_split",
    "strict_long",
    "strip_single_quotes",
    "floor_ms",
    "ms_to_ts",
    "utc_day",
    "utc_day_string",
]
