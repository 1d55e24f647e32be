"""Text expressions with exact, documented semantics.

Raw inputs are dirty (BOMs, tabs, ``\\r``, quotes, full-width digits, overflowing
numbers), so the parsing rules are spelled out here once and reused by every job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_decode(text: Column) -> Column:
    """Undo percent-encoding, as in the paths of a scan's metadata; ``+`` stays."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


# Characters removed by ``ascii_trim``: every code point from U+0000 to U+0020.
_ASCII_CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# An integer literal: optional sign, then ASCII digits only, nothing else.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def ascii_trim(c: Column) -> Column:
    """Trim leading and trailing characters with code point <= U+0020.

    Quotes, a BOM (U+FEFF) and non-breaking spaces are kept, as a Java ``String.trim``
    would keep them.
    """
    return F.btrim(c, F.lit(_ASCII_CONTROL_AND_SPACE))


def strict_long(c: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as BIGINT, else NULL.

    No surrounding spaces, decimals, exponents, hex or other digit scripts are accepted;
    values outside the BIGINT range give NULL.
    """
    return F.when(c.rlike(_INTEGER_PATTERN), c.try_cast("bigint"))


def java_split(c: Column, sep: str = " ") -> Column:
    """Split like Java's ``String.split(sep)`` for a one-character separator.

    Trailing empty tokens are dropped, leading and inner ones kept; an empty string
    gives one empty token and a string made only of separators gives none.
    """
    if len(sep) != 1:
        raise ValueError("java_split takes a one-character separator")
    stripped = F.rtrim(c, F.lit(sep))
    pattern = "\\" + sep if not sep.isalnum() else sep
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def strip_single_quotes(c: Column) -> Column:
    """Remove every single quote character."""
    return F.replace(c, F.lit("'"), F.lit(""))
