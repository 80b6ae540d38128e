"""Words and word shingles of many texts at once, as 64-bit fingerprints.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Whole Arrow buffers are hashed with
NumPy: a prefix sum of byte values times powers of an odd base gives the
fingerprint of any byte range by one subtraction and one product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

_powers = [np.ones(1, U), np.ones(1, U)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a fingerprint over all 64 bits."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(size, base, U)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte ranges [start, end)."""
    inverse = powers(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U))


@dataclass
class Words:
    """Words of several texts: byte ranges, fingerprints, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """``data`` holds the texts one after another, text i in [offsets[i], offsets[i+1])."""
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    hashes = range_hashes(prefix_sums(data), starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Per text the sorted distinct fingerprints of its shingles of ``length`` words.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words = find_words(data, offsets)
    n = len(words.hashes)
    factors = powers(length + 1)[0][1:] | U(1)
    padded = np.concatenate([words.hashes, np.zeros(length, U)])
    rolled = np.zeros(n, U)
    for k in range(length):
        rolled += padded[k : k + n] * factors[k]
    rolled = mix(rolled)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= length:
            out.append(np.unique(rolled[a : b - length + 1]))
        elif b > a:
            own = (words.hashes[a:b] * factors[: b - a]).sum(dtype=U) + U(b - a)
            out.append(mix(np.array([own], U)))
        else:
            out.append(np.zeros(0, U))
    return out
