"""Index keys from the binary Golay code: words one bit apart always share a codeword number.

The perfect [23, 12] Golay code puts every 23-bit word within three bits of exactly one codeword. A
word's *own* index is the 12-bit number of that codeword; its *nearby* indices are those of all words
at most one bit away, itself included (one to seven of them). So if ``x`` and ``y`` differ in at most
one bit, the own index of either is among the nearby indices of the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _syndrome(word: int) -> int:
    """The word modulo the generator polynomial."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each single bit, and the error pattern that belongs to each syndrome."""
    single = np.array([_syndrome(1 << b) for b in range(LENGTH)], np.uint32)
    errors = np.zeros(1 << CHECK_BITS, np.uint32)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            errors[np.bitwise_xor.reduce(single[list(bits)])] = sum(1 << b for b in bits)
    return single, errors


def own_index(words: np.ndarray) -> np.ndarray:
    """Codeword number of each word below ``2 ** 23``."""
    single, errors = _tables()
    words = words.astype(np.uint32)
    syndrome = np.zeros_like(words)
    for bit in range(LENGTH):
        syndrome ^= (words >> np.uint32(bit) & np.uint32(1)) * single[bit]
    return (words ^ errors[syndrome]) >> np.uint32(CHECK_BITS)


def nearby_indices(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(position in words, index)`` of the indices within one flip of the lowest ``width`` bits."""
    around = [own_index(words)] + [own_index(words.astype(np.uint32) ^ np.uint32(1 << b)) for b in range(width)]
    table = np.sort(np.stack(around, axis=1), axis=1)
    new = np.ones(table.shape, bool)
    new[:, 1:] = table[:, 1:] != table[:, :-1]
    return np.nonzero(new)[0], table[new]
