"""Vectorised 64-bit hashes of substrings, for work on whole texts inside Spark tasks.

A text's prefix hashes are sums of ``code[byte] * BASE**position`` modulo 2**64; the difference of two
of them, moved back to position 0, is the hash of the bytes between, wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(kind: str, count: int) -> np.ndarray:
    if len(_powers[kind]) < count:
        factor = BASE if kind == "up" else pow(BASE, -1, 1 << 64)
        steps = np.full(max(count, 1 << 16), factor & _MASK, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:count]


class Text:
    """Prefix hashes of one run of bytes; ``between`` hashes any of its substrings at once."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _CODES):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * _power("up", len(data)), out=self.sums[1:])
        self.back = _power("down", len(data) + 1)

    def between(self, starts, ends) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes, by start."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.sums) - size])


_FOLDED = _CODES.copy()
_FOLDED[ord("A"): ord("Z") + 1] = _CODES[ord("a"): ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text, A-Z read as a-z; words are split at ASCII white space."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return Text(data, _FOLDED).between(edges[0::2], edges[1::2])


def shingles(data: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, ascending, of runs of ``size`` words; fewer words count as one run."""
    words = word_hashes(data)
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k: len(words) - size + 1 + k]
    return np.unique(mix(total))


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)
