"""Words, hashes and shingles of a text, as NumPy arrays, for functions that run on Arrow batches.

A word is a run of characters other than the six ASCII white-space characters. Hashes have 64 bits and do
not depend on the process, so equal words get equal hashes in every task.
"""

from __future__ import annotations

import numpy as np
import xxhash

word_hash = xxhash.xxh3_64_intdigest

# Odd 64-bit multipliers for combining the hashes of neighbouring words.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                        0x85EBCA77C2B2AE63], dtype=np.uint64)


def split_words(text: str | None, lower: bool = True) -> list[bytes]:
    """The words of ``text`` as UTF-8; ``lower`` turns A-Z (and nothing else) into a-z. Null has no words."""
    if not text:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(word_hash, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of all bits over all bits (a bijection on 64-bit integers)."""
    x = x ^ (x >> np.uint64(32))
    x = x * MULTIPLIERS[0]
    return x ^ (x >> np.uint64(29))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` neighbouring words, in text order; none below ``n`` words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count] * MULTIPLIERS[0]
    for i in range(1, n):
        total = total + hashes[i:i + count] * MULTIPLIERS[i]
    return mix(total)


def sorted_distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of the ``n``-word shingles of ``text``.

    A text with fewer than ``n`` words has its whole word sequence as its only shingle; one without words has none.
    """
    words = split_words(text)
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < n:
        return np.array([word_hash(b" ".join(words), seed=len(words))], np.uint64)
    return sorted_distinct(window_hashes(hash_words(words), n))
