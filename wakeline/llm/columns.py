"""Byte-level work on Arrow text columns: bounded slices, words, word hashes and shingles, all vectorised.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Functions take the UTF-8 bytes of a whole column
and the row offsets into them, so one numpy pass serves every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Whether a byte belongs to a word.
WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets; a null text is empty."""
    texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def bounded(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding at most ``max_bytes`` of text each, or a single longer row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible multiply-xorshift finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 1) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit constants."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_BYTE_VALUE = seeds(256, 1000)
_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def prefix_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash of the bytes, and the factors that make a span's hash independent of its place."""
    size = 1 << max(16, int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(size, _BASE)[: len(data)], out=total[1:])
    return total, _powers(size, pow(_BASE, -1, 1 << 64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    total, shift = prefix_hash(data)
    return mix((total[ends] - total[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def combine(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of the given hashes, from the entry at its start up to the one before its end."""
    size = 1 << max(16, int(len(hashes)).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(size, _BASE)[: len(hashes)])])
    shift = _powers(size, pow(_BASE, -1, 1 << 64))
    return mix((total[ends] - total[starts]) * shift[starts % size] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more entry than rows)."""
    inside = word_byte[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` lower-cased words and each row's bounds in them.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none. Only A-Z are lower-cased.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, at = word_spans(data, offsets)
    hashed = span_hashes(data, starts, ends)
    factors, n = seeds(words, 5000) | np.uint64(1), np.diff(at)
    runs = np.zeros(len(hashed), np.uint64)
    for k in range(words):
        runs[: len(hashed) - k] += hashed[k:] * factors[k]
    keep = np.ones(len(hashed), bool)
    for k in range(1, words):
        rows = n >= k
        keep[at[1:][rows] - k] = False
    for k in range(1, words):  # whole sequences of k words
        rows = np.flatnonzero(n == k)
        first = at[:-1][rows]
        runs[first] = sum((hashed[first + j] * factors[j] for j in range(k)), np.zeros(len(first), np.uint64)) + np.uint64(k)
        keep[first] = True
    counts = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(counts)])
