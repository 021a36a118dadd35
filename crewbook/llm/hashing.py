"""Vectorised hashes of substrings, words and word shingles of one text."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 // 8 * 8 + 5
_CODES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; distinct inputs stay distinct."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    return h * np.uint64(0xD6E8FEB86659FD93)


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 17)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        _powers[:] = tables
    return _powers


class Hashes:
    """Hashes of any substrings of a piece of text, from prefix sums."""

    def __init__(self, piece: bytes):
        data = np.frombuffer(piece, np.uint8)
        up, self.down = _powers_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def word_hashes(text: bytes, between: np.ndarray = SPACE) -> np.ndarray:
    """One hash per word, A-Z lower-cased; ``between`` marks the bytes that separate words."""
    text = text.lower()
    gap = np.ones(len(text) + 2, bool)
    gap[1:-1] = between[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return Hashes(text)(edges[::2], edges[1::2])


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; of a shorter text, its whole word sequence."""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    width = min(size, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        shingles = mix(shingles + words[i:i + len(shingles)])
    return np.unique(shingles)
