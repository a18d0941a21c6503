"""Words and word shingles of whole Arrow text columns, as NumPy arrays.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  All bytes of a non-ASCII character lie above 0x7F, so words can be
cut on UTF-8 bytes.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

# Byte -> lower-cased word byte, or 0 where the byte ends a word.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 0
                       for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20260406).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BYTE_VALUES[0] = 0
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of the rows ``first`` to ``last`` of a column; row i holds ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    last: int
    bounds: np.ndarray
    hashes: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the ``len(column) + 1`` offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows of at most ``limit`` bytes together; a longer row comes alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(SLICE_BYTES + 1, n)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def word_edges(low: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and stop in word bytes of rows that start at ``at``; a word is a run without 0 inside a row."""
    n = len(low)
    inside = low != 0
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | edge[1:n]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def words_of(column: pa.Array, limit: int = SLICE_BYTES, word_bytes: np.ndarray = WORD_BYTES) -> Iterator[Words]:
    """The words of every row as 64-bit hashes, one bounded slice of rows at a time.

    ``word_bytes`` maps each byte to what stands for it in a word, or to 0 where it ends one.
    """
    data, offsets = text_bytes(column)
    for first, last in slices(offsets, limit):
        low = word_bytes[data[offsets[first]:offsets[last]]]
        at = offsets[first:last + 1] - offsets[first]
        n = len(low)
        if n == 0:
            yield Words(first, last, np.zeros(last - first + 1, np.int64), np.zeros(0, np.uint64))
            continue
        begin, stop = word_edges(low, at)
        up, down = _power_tables(n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[low] * up[:n], out=total[1:])
        hashes = mix((total[stop] - total[begin]) * down[begin])
        yield Words(first, last, np.searchsorted(begin, at), hashes)


def shingles_of(column: pa.Array, size: int = SHINGLE_WORDS, limit: int = SLICE_BYTES) -> Iterator[Words]:
    """Hashes of every run of ``size`` words; a shorter text with any word is one shingle."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for words in words_of(column, limit):
        counts = np.diff(words.bounds)
        out = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
        bounds = np.concatenate(([0], np.cumsum(out)))
        row = np.repeat(np.arange(len(counts)), out)
        start = words.bounds[row] + np.arange(bounds[-1]) - bounds[row]
        end = words.bounds[row + 1]
        padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
        total = np.zeros(len(start), np.uint64)
        for k in range(size):
            total += np.where(start + k < end, padded[start + k], np.uint64(0)) * factors[k]
        yield Words(words.first, words.last, bounds, mix(total))
