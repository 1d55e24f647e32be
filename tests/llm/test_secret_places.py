"""Secrets behind separators, in UTF-16 and cut layers, and the openly standing ones against a plain search.

All credentials are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re

from tidemark.llm import secret_scan

from .test_operators import frame

SECRET = "password=hunter2hunter2"


def found(text: str) -> list[str]:
    return [text[a:b] for a, b, _ in secret_scan.find_secrets(text)[1]]


def test_base64_behind_separators():
    for content in (SECRET.encode(), gzip.compress(SECRET.encode()), SECRET.encode("utf-16"), SECRET.encode("utf-16-le"), SECRET.encode("utf-16-be")):
        run = base64.b64encode(content).decode()
        for before in ("https://h.io/cb/", "backup-", "key_file_", "/", ""):
            assert found(f"see {before}{run} there") == [run], (before, content[:4])


def test_binary_base64_holds_nothing():
    data = base64.b64encode(random.Random(1).randbytes(300_000)).decode()
    assert found(f"image {data} end") == []


def test_a_layer_cut_inside_a_character_is_searched():
    run = base64.b64encode(gzip.compress((SECRET + " é" * 50).encode())).decode()
    for most in (40, 41, 42):
        assert [kind for _, _, kind in secret_scan.find_secrets(run, max_unpacked=most)[1]] == ["assign"]


def test_open_secrets_equal_a_plain_search(spark, tmp_path):
    pick = random.Random(2)
    parts = ["password", "SECRET", "api_key", "apikey", "token", '"', "'", " ", ": ", "=", ":=", "abcdefgh", "abc", "AKIA", "ABCD1234EFGH", "0f" * 16, "0123abcd", "é", "ſecret", "\n", ". "]
    texts = {i: "".join(pick.choices(parts, k=40)) for i in range(400)} | {400: None, 401: ""}
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in secret_scan.secret_spans(spark, str(tmp_path)).collect()}
    kinds = {
        "assign": r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"()(AKIA[A-Z0-9]+)", "hex": r"()([0-9a-f]+)",
    }
    least = {"assign": 8, "access": 16, "hex": 32}
    for i, text in texts.items():
        spans = [(m.start(), n, m.end(), k) for n, (k, p) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if len(m[2]) >= least[k]]
        joined = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(s[3] == k for s in spans) for k in kinds]
        assert rows[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) <= set((rows[i].spans or "").split(",")) | {""}
