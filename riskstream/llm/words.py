"""Hashes of a text's words and of its word sequences, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words of one shingle.
SHINGLE_WORDS = 5

_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_FACTORS = np.random.default_rng(5).integers(0, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word: runs of letters and digits, without regard to case."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each five consecutive words; fewer words than that make one shingle together."""
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    sums = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        sums += words[k : k + len(sums)] * _FACTORS[k]
    return mixed(sums)
