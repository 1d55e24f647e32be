"""Text rules on random odd strings, checked against plain-Python statements of the rules."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tidemark.functions.text import ascii_trim, java_split, strict_long

# Characters that make parsing hard: spaces, tabs, CR/LF, a BOM, a no-break space,
# signs, ASCII and full-width digits, a dot, an exponent and letters.
ALPHABET = [" ", " ", "\t", "\r", "\n", "﻿", " ", "+", "-", "0", "1", "7", "9", "１", ".", "e", "a", "Z"]


def _samples(n=600, seed=5):
    rnd = random.Random(seed)
    out = ["", " ", "  ", "a  b", " a", "a ", "9223372036854775807", "9223372036854775808", "-9223372036854775808",
           "+0", "-", "+", "007", "1e3", "0x65", "１２"]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12))))
    return out


def _java_split(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _strict_long(s: str):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _ascii_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def test_text_rules_match_plain_python(spark):
    values = _samples()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, s STRING")
    rows = df.select("i", java_split(F.col("s")).alias("t"), strict_long(F.col("s")).alias("n"),
                     ascii_trim(F.col("s")).alias("a")).collect()
    for r in rows:
        s = values[r["i"]]
        assert list(r["t"]) == _java_split(s), repr(s)
        assert r["n"] == _strict_long(s), repr(s)
        assert r["a"] == _ascii_trim(s), repr(s)
