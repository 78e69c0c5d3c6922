"""Hashes of word runs, computed inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd 64-bit multiplier of the hash that joins word hashes in order.
STEP = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space, as UTF-8, with A-Z lower-cased if asked."""
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def run_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash for each run of `size` words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.int64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total ^ each[i:i + n]) * STEP
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct run hashes; a shorter text is one shingle, one without words has none."""
    if 0 < len(words) < size:
        size = len(words)
    return np.unique(run_hashes(words, size))
