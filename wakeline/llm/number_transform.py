"""Exact convolution of whole numbers: the number-theoretic transform of many short columns at once.

Arrays have one transform per column, of a length that is a power of two.
Transformed columns keep their values in bit-reversed order, which is all that
products need.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: The modulus, a prime of 31 bits. Transforms may be 2 ** 27 long.
PRIME = 15 * 2**27 + 1
_GENERATOR = 31

_P = np.uint64(PRIME)


def remainder(x: np.ndarray) -> np.ndarray:
    """Values below the modulus, in steps that numpy runs much faster than its ``%``."""
    return x - x // _P * _P


def fold(x: np.ndarray) -> np.ndarray:
    """Values below twice the modulus, brought below it. A difference below zero wraps to a huge number."""
    return np.minimum(x, x - _P)


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of the root of unity of order ``2 * half``, as a column."""
    root = pow(_GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(half, np.uint64)
    done = 1
    while done < half:
        step = np.uint64(pow(root, done, PRIME))
        powers[done : 2 * done] = remainder(powers[:done] * step)
        done *= 2
    return powers[:, None]


def transform(x: np.ndarray) -> np.ndarray:
    """The transform of each column of values below the modulus."""
    size, columns = x.shape
    half = size // 2
    while half:
        pairs = x.reshape(-1, 2, half, columns)
        a, b = pairs[:, 0], pairs[:, 1]
        out = np.empty_like(pairs)
        out[:, 0] = fold(a + b)
        out[:, 1] = remainder((a + (_P - b)) * _roots(half, False))
        x, half = out, half // 2
    return x.reshape(size, columns)


def inverse_first_half(x: np.ndarray) -> np.ndarray:
    """The first half of each column's inverse transform, times the column's length."""
    size, columns = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(-1, 2, half, columns)
        a, b = pairs[:, 0], remainder(pairs[:, 1] * _roots(half, True))
        if 2 * half == size:
            return fold(a + b).reshape(half, columns)
        out = np.empty_like(pairs)
        out[:, 0] = fold(a + b)
        out[:, 1] = fold(a + (_P - b))
        x, half = out, half * 2
    raise ValueError("a transform has at least two values")


@lru_cache(maxsize=32)
def mirrored(size: int) -> np.ndarray:
    """Where a transformed column holds the value of the opposite frequency, for correlation instead of convolution."""
    at = np.arange(size)
    top = 1 << np.maximum(np.frexp(at.astype(float))[1] - 1, 0)
    return np.where(at, 3 * top - 1 - at, 0)
