"""Words of texts and their 64-bit fingerprints, computed for whole batches at once.

A word is a run of ASCII letters and digits and of any non-ASCII characters;
A to Z count as their small letters.
"""

from __future__ import annotations

import numpy as np

from growthlens.llm.frames import slices

PIECE = 1 << 18
_FOLD = np.zeros(256, np.uint8)
for _first, _last, _shift in ((48, 57, 0), (65, 90, 32), (97, 122, 0), (128, 255, 0)):
    _FOLD[_first : _last + 1] = np.arange(_first, _last + 1) + _shift

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the fingerprint base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`fingerprints` reads the fingerprint of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0], out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def folded_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Small letters with 0 for every byte outside words, and whether a byte continues the word of the byte before."""
    folded = _FOLD[data]
    inside = folded != 0
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[1:-1] = inside[1:] & inside[:-1]
    goes_on[offsets] = False
    return folded, goes_on


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words in order, and for each text the index of its first word (one more entry at the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    folded, goes_on = folded_text(data, offsets)
    inside = folded != 0
    starts = np.flatnonzero(inside & ~goes_on[:-1])
    ends = np.flatnonzero(inside & ~goes_on[1:]) + 1
    hashes = np.zeros(len(starts), np.uint64)
    # A word's fingerprint does not depend on its place, so sums are only held for a piece of the data.
    for a, b in slices(np.append(starts, len(data)), PIECE):
        at = starts[a]
        hashes[a:b] = fingerprints(prefix_sums(folded[at : ends[b - 1]]), starts[a:b] - at, ends[a:b] - at)
    return hashes, np.searchsorted(starts, offsets)


def gram_buckets(folded: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Hash bucket, of 2**bits, of the ``n`` bytes (8 at most) that start at each byte."""
    padded = np.zeros(len(folded) + 8, np.uint8)
    padded[: len(folded)] = folded
    grams = np.ndarray(len(folded), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * n) - 1)
    grams = (grams + np.uint64(n)) * np.uint64(_BASE)
    return ((grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - bits)).astype(np.int64)
