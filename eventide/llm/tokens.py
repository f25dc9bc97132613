"""What each Python worker remembers about tokens, so that frequent ones are worked out once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np

#: Tokens that a worker remembers; any further ones are worked out whenever they occur.
MOST_TOKENS = 600_000
T = TypeVar("T")
_live: dict[str, object] = {}


class TokenSums:
    """Adds up what ``compute`` returns for each token, asking it once for each distinct one.

    It remembers ``MOST_TOKENS``, which bounds its memory and changes no result.
    """

    def __init__(self, width: int, compute: Callable[[str], Sequence[float]]):
        self.compute, self.rows = compute, np.zeros((1024, width))
        self.row_of: dict[str, int] = {}

    def _learn(self, tokens: set[str]) -> None:
        for token in tokens:
            row = len(self.row_of)
            if row == len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.rows[row] = self.compute(token)
            self.row_of[token] = row

    def total(self, text: str, step: int = 1 << 16) -> np.ndarray:
        """The sum over all white-space-separated tokens of ``text``."""
        tokens, out = text.split(), np.zeros(self.rows.shape[1])
        for k in range(0, len(tokens), step):
            part = tokens[k: k + step]
            new = set(part).difference(self.row_of)
            self._learn(new)
            out += self.rows[[*map(self.row_of.__getitem__, part)]].sum(axis=0)
            if len(self.row_of) > MOST_TOKENS:
                for token in new:
                    del self.row_of[token]
        return out


def kept_in_worker(key: str, make: Callable[[], T]) -> T:
    """The worker's table for the model named ``key``; any other model's table makes room for it."""
    if key not in _live:
        _live.clear()
        _live[key] = make()
    return _live[key]
