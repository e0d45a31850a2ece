"""Per-word results that are computed once and reused over a whole text collection.

Running text repeats its words, and the work of tokenizing or scoring it splits
exactly at the spaces between them. The tables here keep what was computed for a
word in the Python worker, up to a bounded number of words, and start afresh
beyond it. Only the table in use keeps its words: a worker that goes on to another job
gives their memory back. The tables change the cost of a text, never its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


class WordValues:
    """What ``compute`` gives for each word; ``compute`` takes a list of new words.

    Call :meth:`learn` with the words of a batch, then look them up in :attr:`known`.
    """

    in_use: WordValues | None = None

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 150_000):
        self.known: dict = {}
        self.compute, self.limit = compute, limit

    def learn(self, texts: Iterable[list[str]]) -> None:
        if WordValues.in_use is not self:
            if WordValues.in_use is not None:
                WordValues.in_use.known.clear()
            WordValues.in_use = self
        if len(self.known) > self.limit:
            self.known.clear()
        new = list(set().union(*texts).difference(self.known))
        self.known.update(zip(new, self.compute(new)))


class WordNumbers:
    """A fixed number of floats for each word, gathered with numpy."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, limit: int = 150_000):
        self.numbers = np.zeros((0, width))
        self.rows = WordValues(self._append, limit)
        self.compute = compute

    def _append(self, new: list[str]) -> range:
        kept = self.numbers[:len(self.rows.known)]
        self.numbers = np.concatenate([kept, self.compute(new)]) if new else kept
        return range(len(kept), len(self.numbers))

    def learn(self, texts: Iterable[list[str]]) -> None:
        self.rows.learn(texts)

    def of(self, words: list[str]) -> np.ndarray:
        """The numbers of each word, one row per word."""
        return self.numbers[np.fromiter(map(self.rows.known.__getitem__, words), np.int64, len(words))]
