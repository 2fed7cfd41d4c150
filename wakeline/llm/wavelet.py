"""A wavelet matrix: how often a small symbol occurs before any position, in constant time per bit of the symbol."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class WaveletMatrix:
    """Bit planes of a symbol sequence, from the highest bit down, each stably sorted by the bits above it.

    A plane keeps its bits in 64-bit words and the number of ones before each
    word, so a sequence takes little more than ``bits`` bits a symbol.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.planes = bits, []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 * 8 + 8, np.uint8)
            packed[: -(-len(symbols) // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.planes.append((words, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` before each position."""
        first, last = np.zeros_like(at), at
        for level, (words, before, zeros) in enumerate(self.planes):
            low, high = (
                before[p >> 6] + np.bitwise_count(words[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1)))
                for p in (first, last)
            )
            if symbol >> (self.bits - 1 - level) & 1:
                first, last = zeros + low, zeros + high
            else:
                first, last = first - low, last - high
        return last - first

    def count(self, symbols: Iterable[int], first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Occurrences of any of ``symbols`` between two positions."""
        return sum(self.rank(s, last) - self.rank(s, first) for s in symbols)

    def locate(self, symbols: Iterable[int], first: np.ndarray, last: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The position just after the ``nth`` of ``symbols`` from ``first`` on, found by bisection on their counts.

        ``first`` itself for 0. There must be that many before ``last``.
        """
        low, high = first.copy(), last.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.count(symbols, first, middle) >= nth
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low
