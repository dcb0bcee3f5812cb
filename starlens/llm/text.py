"""Words and shingles of whole Arrow text columns as numpy arrays of hashes.

A word is a run of ASCII letters, digits and non-ASCII bytes; A-Z count as a-z
and everything else separates words. Working on the UTF-8 bytes of many rows
at once avoids a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_P = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)

_BYTES = np.random.default_rng(2024).integers(1, 2**64, 256, np.uint64)


def byte_table(separators: bytes) -> np.ndarray:
    """A number for each byte value; zero for the bytes that separate words."""
    table = _BYTES.copy()
    table[list(separators)] = 0
    return table


WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
WORDS[65:91] = WORDS[97:123]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Start and end byte, row and hash of every word, in text order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows together and each row's offsets (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        ends = utf8(batch.column(text))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # Spark keeps the worker for later tasks


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def _power_table(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_P, pow(_P, -1, 2**64))):
            table = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORDS) -> Words:
    """Every word of the rows that ``offsets`` cuts from ``data``."""
    values = table[data]
    inside = values != 0
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(first)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    power, inverse = _power_table(len(data))
    hashes = np.add.reduceat(values * power[: len(data)], start) * inverse[start]
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, "right") - 1, mix(hashes))


def shingles(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each ``size`` words from every word on, and whether they are all in one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(_P)
        out += hashes[i : i + n]
    return mix(out), row[:n] == row[size - 1 :]
