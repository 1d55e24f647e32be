"""Words of whole Arrow string columns as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. All separators are single bytes in UTF-8, so words are found and hashed on the raw bytes,
for thousands of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text handled at once; a single longer text is handled whole.
SLICE_BYTES = 1 << 21

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_STEP = _U(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> _U(32))
    x = x * _STEP
    x ^= x >> _U(29)
    x *= _U(0x9FB21C651E98DF25)
    x ^= x >> _U(32)
    return x


_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
#: Without ASCII punctuation, digits and control characters.
_IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=_U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.concatenate([np.ones(1, dtype=_U), np.full(n - 1, b, dtype=_U).cumprod(dtype=_U)])
                for b in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return self.up[:n], self.down[:n]


_powers = _Powers()
byte_powers = _powers.get


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit number for each byte."""
    return _BYTE[data]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row offsets into them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    first, last = offsets[0], offsets[-1]
    data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    return data, offsets - first


@dataclass
class Words:
    """``hashes[i]`` of word i, its bytes ``data[starts[i]:stops[i]]``; row r has words ``bounds[r]`` to ``bounds[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def text(self, i: int) -> str:
        return self.data[self.starts[i] : self.stops[i]].tobytes().decode("utf-8", "replace")


def split_words(column: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """The words of every text; ``lower`` hashes A-Z as a-z, ``letters`` also ends words at ASCII punctuation and digits."""
    data, offsets = text_buffer(column)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, _U), np.zeros(len(column) + 1, np.int64))
    kind = _IS_LETTER if letters else _IS_WORD
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    head, tail = offsets[:-1][filled], offsets[1:][filled] - 1
    first[head] = inside[head]
    last[tail] = inside[tail]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers.get(n)
    values = ((_BYTE[_LOWER] if lower else _BYTE) * kind)[data] * up
    sums = np.add.reduceat(values, starts) if len(starts) else np.zeros(0, _U)
    return Words(data, starts, stops, mix(sums * down[starts]), np.searchsorted(starts, offsets))


def sequence_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` consecutive words within a text, and the index of its first word."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    total = words.hashes[:n].copy()
    for j in range(1, length):
        total *= _STEP
        total += words.hashes[j : j + n]
    whole = np.repeat(words.bounds[1:], words.counts)[:n] >= np.arange(length, n + length)
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``size`` bytes together."""
    _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's BIGINT."""
    return hashes.view(np.int64)
