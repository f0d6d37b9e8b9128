"""Word sequences of texts as arrays of 64-bit hashes, for use inside Spark tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, which is how ``bytes.split`` cuts.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for i < n, kept between calls of a worker."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 4096) * 2, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive entries, by its start; empty if there are fewer."""
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _power_table(_BASE, n), out=sums[1:])
    return (sums[width:] - sums[:-width]) * _power_table(_INVERSE, n - width + 1)


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the runs that begin at ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return np.cumsum(edge[:-1]) > 0
