"""Scores of distinct words, computed in bulk once and looked up for every occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordScores(dict):
    """Word to its row in ``scores``; ``rate`` scores a list of new words at once.

    An emptied table only costs time, so the bound on kept words changes no result.
    """

    def __init__(self, rate: Callable[[list[str]], np.ndarray], width: int, kept: int = 600_000):
        super().__init__()
        self._rate, self._width, self._kept = rate, width, kept
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self._new: list[str] = []
        self._scores = np.zeros((1024, self._width), np.float32)
        self._known = 0

    def __missing__(self, word: str) -> int:
        self[word] = row = self._known + len(self._new)
        self._new.append(word)
        return row

    def of(self, texts: list[list[str]]) -> list[np.ndarray]:
        """One array per text, with a row of scores for each of its words."""
        if self._known > self._kept:
            self._forget()
        rows = [np.array(list(map(self.__getitem__, words)), np.int64) for words in texts]
        if self._new:
            need = self._known + len(self._new)
            if need > len(self._scores):
                grown = np.zeros((max(need, 2 * len(self._scores)), self._width), np.float32)
                grown[:self._known] = self._scores[:self._known]
                self._scores = grown
            for at in range(0, len(self._new), 20_000):
                part = self._new[at:at + 20_000]
                self._scores[self._known:self._known + len(part)] = self._rate(part)
                self._known += len(part)
            self._new = []
        return [self._scores[r] for r in rows]
