"""Find secrets in texts, also under layers of URL, Unicode, base64 and compressed encoding.

A text is searched for secrets, and everything in it that decodes is a further layer, until nothing new turns
up. Each decoded content is searched once, so encodings that lead back to themselves end, and what it holds is
reported at every place of the original text where it occurs.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.words import slices

#: Kinds of secrets: the pattern, the group that counts and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Texts without a match hold neither a secret nor an encoded layer.
WORTH_A_LOOK = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}|%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|(?:[A-Za-z0-9+/_-](?:[ \t]*\r?\n[ \t]*)?){19}"""
)
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
#: The shortest secret takes this many characters of base64 before the padding.
_LEAST_BASE64 = 19
#: Base64 on one line or several, and the part on each line.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-](?:[ \t]*+\r?\n[ \t]*+(?=[A-Za-z0-9+/_-]))?+){%d,}+={0,2}" % _LEAST_BASE64)
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]++={0,2}")
#: These belong to base64, but also stand before it in addresses and names.
_SEPARATORS = re.compile(r"[/_-]")
#: Characters of base64 that show whether anything readable begins there.
_PROBE = 32

Span = tuple[int, int, str]


def find_plain(text: str) -> list[Span]:
    """(start, end, kind) of the secrets that stand openly in a text."""
    return [
        (m.start(), m.end(), kind)
        for kind, (pattern, group, least) in KINDS.items()
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]


def _unescape(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text with URL and Unicode escapes replaced, and where each of its characters starts and ends in ``text``."""
    pieces, starts, ends, at = [], [], [], 0
    for m in _ESCAPES.finditer(text):
        run, step = m.group(), 3 if m.group()[0] == "%" else 6
        try:
            if step == 3:
                plain = bytes.fromhex(run.replace("%", "")).decode()
                widths = [3 * len(c.encode()) for c in plain]
            else:
                plain = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be")
                widths = [6 * (1 + (c > "￿")) for c in plain]
        except UnicodeDecodeError:
            continue
        pieces += [text[at : m.start()], plain]
        starts.extend(range(at, m.start()))
        ends.extend(range(at + 1, m.start() + 1))
        place = m.start()
        for width in widths:
            starts.append(place)
            place += width
            ends.append(place)
        at = m.end()
    if not pieces:
        return None
    starts.extend(range(at, len(text)))
    ends.extend(range(at + 1, len(text) + 1))
    return "".join([*pieces, text[at:]]), starts, ends


def _as_text(data: bytes) -> str | None:
    """Bytes as text, in UTF-8 or UTF-16; a character that the end cuts off is left out."""
    code = "utf-16" if data[:2] in (b"\xff\xfe", b"\xfe\xff") else "utf-16-le" if data[1:4:2] == b"\0\0" else "utf-16-be" if data[:3:2] == b"\0\0" else "utf-8"
    try:
        return data.decode(code)
    except UnicodeDecodeError as error:
        return data[: error.start].decode(code) if error.start and error.reason in ("unexpected end of data", "truncated data") else None


def _is_packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"x" and int.from_bytes(data[:2]) % 31 == 0


def _unpack(run: str, most: int) -> str | None:
    """The text that a run of base64 holds, plain or compressed; at most ``most`` bytes of it are unpacked."""
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(run[: len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))
        seen = set()
        while _is_packed(data) and data not in seen:
            seen.add(data)
            data = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(data, most)
        return _as_text(data)
    except (binascii.Error, zlib.error):
        return None


def _after_separator(line: str, max_unpacked: int) -> tuple[int, str] | None:
    """Where in a run that does not decode as a whole a readable one begins, and its content."""
    for m in _SEPARATORS.finditer(line):
        at = m.end()
        if len(line) - at < _LEAST_BASE64:
            return None
        probe = line[at : at + _PROBE].replace("-", "+").replace("_", "/").rstrip("=")
        start = base64.b64decode(probe[: len(probe) // 4 * 4])
        if _is_packed(start) or _as_text(start) is not None:
            inner = _unpack(line[at:], max_unpacked)
            if inner is not None:
                return at, inner
    return None


def _wrapped(lines: list[str], at: int, shared: bool, max_unpacked: int) -> tuple[int, str | None]:
    """Where the wrapped run of base64 that starts with line ``at`` ends, and its content.

    Wrapped lines have one width. The last may be shorter, as may the first if it is ``shared`` with other text.
    Without a content, the lines are to be decoded one by one.
    """
    full = at + (shared and at + 1 < len(lines) and len(lines[at]) < len(lines[at + 1]))
    end = full + 1
    while end < len(lines) and len(lines[end]) == len(lines[full]):
        end += 1
    longest = end + (end < len(lines) and len(lines[end]) < len(lines[full]))
    for to in range(longest, max(end, at + 2) - 1, -1):
        inner = _unpack("".join(lines[at:to]), max_unpacked)
        if inner is not None:
            # In a list of encoded secrets, each line holds its own.
            together = len(find_plain(inner))
            alone = [len(find_plain(_unpack(line, max_unpacked) or "")) for line in lines[at:to]] if together else [0]
            return to, None if all(alone) and sum(alone) >= together else inner
    return full if full > at else end, None


def _encoded(text: str, max_unpacked: int) -> Iterator[tuple[int, int, str]]:
    """(start, end, content) of the runs of a text that decode."""
    for m in _BASE64.finditer(text):
        places = [line.span() for line in _BASE64_LINE.finditer(text, *m.span())]
        lines, at = [text[a:b] for a, b in places], 0
        shared = len(lines) > 1 and bool(text[text.rfind("\n", 0, m.start()) + 1 : m.start()].strip())
        while at < len(lines):
            to, inner = _wrapped(lines, at, shared and at == 0, max_unpacked)
            if inner is not None:
                yield places[at][0], places[to - 1][1], inner
            else:
                for i in range(at, to):
                    inner = _unpack(lines[i], max_unpacked) if len(lines[i]) >= _LEAST_BASE64 else None
                    if inner is not None:
                        yield *places[i], inner
                    elif later := _after_separator(lines[i], max_unpacked):
                        yield places[i][0] + later[0], places[i][1], later[1]
            at = to


def _kinds_within(contents: set[str], max_unpacked: int) -> dict[str, set[str]]:
    """The kinds of secrets in each decoded content and in the layers below it."""
    kinds: dict[str, set[str]] = {content: set() for content in contents}
    holders: dict[str, list[str]] = defaultdict(list)
    work = list(contents)
    while work:
        content = work.pop()
        layer = content
        while layer is not None:
            kinds[content].update(kind for _, _, kind in find_plain(layer))
            for _, _, inner in _encoded(layer, max_unpacked):
                holders[inner].append(content)
                if inner not in kinds:
                    kinds[inner] = set()
                    work.append(inner)
            layer = (_unescape(layer) or [None])[0]
    work = [content for content, own in kinds.items() if own]
    while work:
        content = work.pop()
        for holder in holders[content]:
            if not kinds[content] <= kinds[holder]:
                kinds[holder] |= kinds[content]
                work.append(holder)
    return kinds


def find_secrets(text: str, max_unpacked: int = 1 << 26) -> tuple[list[Span], list[Span]]:
    """The secrets that stand openly in a text, and all with those under layers of encoding, both in order.

    A compressed layer is unpacked up to ``max_unpacked`` bytes, so that a decompression bomb cannot fill memory.
    """
    plain = find_plain(text)
    found, hidden = set(plain), []
    layer, place = text, lambda a, b: (a, b)
    while True:
        hidden += [(*place(a, b), inner) for a, b, inner in _encoded(layer, max_unpacked)]
        less = _unescape(layer)
        if less is None:
            break
        spans = [place(a, b) for a, b in zip(less[1], less[2], strict=True)]
        layer, place = less[0], lambda a, b, spans=spans: (spans[a][0], spans[b - 1][1])
        found.update((*place(a, b), kind) for a, b, kind in find_plain(layer))
    kinds = _kinds_within({inner for _, _, inner in hidden}, max_unpacked)
    found.update((a, b, kind) for a, b, inner in hidden for kind in kinds[inner])
    order = {kind: i for i, kind in enumerate(KINDS)}
    by_place = lambda s: (s[0], order[s[2]], s[1])
    return sorted(plain, key=by_place), sorted(found, key=by_place)


def _suspect(texts: pa.Array) -> list[bool]:
    return pc.fill_null(pc.match_substring_regex(texts, WORTH_A_LOOK), False).to_pylist()


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every row of ``docs`` (doc_id, text).

    The counts and the digest are of secrets that stand openly; ``spans`` lists those under layers as well,
    as kind:start:end in characters. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
        for batch in batches:
            for part in slices(batch):
                texts, rows = part.column("text"), []
                for i, look in enumerate(_suspect(texts)):
                    if not look:
                        rows.append(nothing)
                        continue
                    plain, spans = find_secrets(texts[i].as_py())
                    kinds = [kind for _, _, kind in plain]
                    rows.append((*map(kinds.count, KINDS), hashlib.sha256(_listed(plain).encode()).hexdigest(), _listed(spans)))
                columns = [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.string()] * 2, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(text: str) -> str:
    """The text with every secret, and every encoded run that hides one, replaced by its kind in brackets."""
    pieces, at = [], 0
    for start, end, kind in find_secrets(text)[1]:
        if start >= at:
            pieces += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs``, with all columns, without the secrets in ``text``; null texts stay null."""

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in slices(batch):
                texts = part.column(at).to_pylist()
                clean = [mask_secrets(t) if look else t for t, look in zip(texts, _suspect(part.column(at)), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(clean, part.schema.field(at).type) if i == at else c for i, c in enumerate(part.columns)], schema=part.schema)

    return docs.mapInArrow(masked, docs.schema)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
