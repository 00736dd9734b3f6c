"""Hashes of words and word shingles, computed in bulk."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED = 500_000
FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) | 1 for i in range(16)], np.uint64)


def mix(code: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    code = (code ^ (code >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return code ^ (code >> np.uint64(29))


class WordHashes(dict):
    """64-bit hash of each word seen by a task, forgotten once there are too many."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of a text's words: split at ASCII white space, A-Z in lower case."""
        if len(self) > REMEMBERED:
            self.clear()
        words = (text or "").encode("utf-8", "replace").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def combine(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """One code per position from the words at ``offsets`` after it; empty if the text is too short."""
    count = len(hashes) - offsets[-1]
    if count <= 0:
        return np.empty(0, np.uint64)
    return mix(sum(hashes[o:o + count] * f for o, f in zip(offsets, FACTORS)))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle codes; a shorter text is one shingle, a text without words none."""
    if not len(hashes):
        return hashes
    return np.unique(combine(hashes, tuple(range(min(size, len(hashes))))))
