"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finisher of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct shingles of ``words`` words, A-Z in lower case; a shorter text is one shingle, none without words."""
    found = (text or "").encode().lower().split()  # bytes: ASCII letters and ASCII white space only
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    joined = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        joined = mix(joined * _MIX[0] + hashes[i : len(found) - size + 1 + i])
    return np.unique(joined)


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest row number that each row reaches."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(root)).min(1, initial=len(root)))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower
