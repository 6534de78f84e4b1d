"""Words and word n-grams of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than the ASCII blanks (space, tab to carriage
return).  Hashes are polynomial in the word's bytes, so every word of a slice
of texts comes from one running sum, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

# Both odd, so both have an inverse modulo 2**64.
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the MurmurHash3 finalizer)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BYTE_BASE), -1, 1 << 64))
    ones = np.ones(1, dtype=np.uint64)
    up = np.concatenate([ones, np.full(size - 1, _BYTE_BASE)])
    down = np.concatenate([ones, np.full(size - 1, inverse)])
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_slices(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, bounds)`` for runs of rows of about ``max_bytes`` in all.

    Row ``i`` of a slice is ``bytes[bounds[i]:bounds[i + 1]]``; a null text is empty.
    A longer text forms a slice of its own, so memory follows the longest text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), n)
        yield start, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, row)`` of every word; no word crosses from one row to the next."""
    blank = BLANK[data]
    filled = bounds[1:] > bounds[:-1]
    before = np.concatenate([[True], blank[:-1]]) if len(data) else blank
    before[bounds[:-1][filled]] = True
    after = np.concatenate([blank[1:], [True]]) if len(data) else blank.copy()
    after[bounds[1:][filled] - 1] = True
    start = np.flatnonzero(~blank & before)
    end = np.flatnonzero(~blank & after) + 1
    row = np.searchsorted(bounds, start, side="right") - 1
    return start, end, row


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span."""
    size = 1 << max(18, int(len(data)).bit_length())
    up, down = _powers(size)
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.add.accumulate(_BYTE_VALUES[data] * up[:len(data)])])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words, by its first word."""
    count = len(word_hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(count, np.uint64(n))
    for i in range(n):
        out = out * _WORD_BASE + word_hashes[i:i + count]
    return mix(out)
