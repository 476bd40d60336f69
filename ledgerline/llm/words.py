"""Hashes of words and of runs of words, computed for whole texts at once."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multiplier that makes a run's hash depend on the order of its words.
ORDER_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes | None) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, with A-Z in lower case."""
    words = (text or b"").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def scrambled(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits of the output, one to one."""
    mixed = hashes ^ (hashes >> np.uint64(33))
    mixed = mixed * np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(33)
    mixed = mixed * np.uint64(0xC4CEB9FE1A85EC53)
    return mixed ^ (mixed >> np.uint64(33))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words in text order; of all words as one run where there are fewer."""
    width = min(width, len(words))
    if width == 0:
        return words
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs * ORDER_FACTOR + words[i : len(words) - width + 1 + i]
    return scrambled(runs)


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """The distinct run hashes of a text in ascending order; empty for a text without words."""
    return np.unique(run_hashes(word_hashes(text), width))
