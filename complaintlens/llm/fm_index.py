"""A full-text index of a run of word ids: count and locate phrases by backward search."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit of the symbol per level, highest first."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            rank = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(ones, out=rank[1:])
            self.levels.append((bit, rank, len(symbols) - int(rank[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``at``."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            high = (symbol >> bit & 1).astype(bool)
            at = np.where(high, zeros + ones[at], at - ones[at])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return at - start


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order. Zeros separate: each is a symbol of its own, by position."""
    n = len(text)
    zeros = text == 0
    rank = np.where(zeros, np.cumsum(zeros), text.astype(np.int64) + n)
    _, rank = np.unique(rank, return_inverse=True)
    step = 1
    while True:
        behind = np.full(n, -1, dtype=np.int64)
        behind[:-step] = rank[step:]
        key = rank * (n + 1) + behind + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.zeros(n, dtype=np.int64)
        new[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        rank = new
        if rank[order[-1]] == n - 1 or step >= n:
            return order
        step *= 2


class PhraseIndex:
    """An FM-index over ``text``, word ids from 1 with a zero after each separate run.

    Suffix positions are kept for every eighth place and for the first word of each run, so a
    walk towards a kept one never crosses a separator.
    """

    EVERY = 8

    def __init__(self, text: np.ndarray, largest: int):
        self.order = suffix_array(text)
        before = np.concatenate([[0], text[:-1]])
        self.last = before[self.order]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        self.ranks = WaveletMatrix(self.last, max(1, int(largest).bit_length()))
        self.kept = (self.order % self.EVERY == 0) | (self.last == 0)
        self.positions = self.order[self.kept]
        self.kept_before = np.concatenate([[0], np.cumsum(self.kept)])
        del self.order

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.below[symbol] + self.ranks.rank(symbol, row)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of each phrase. ``phrases`` has a row each, filled up with zeros in front."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        open_ = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            open_ = open_[(phrases[open_, column] > 0) & (low[open_] < high[open_])]
            if not len(open_):
                break
            word = phrases[open_, column]
            low[open_], high[open_] = self._back(word, low[open_]), self._back(word, high[open_])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row."""
        rows = rows.copy()
        steps = np.zeros(len(rows), dtype=np.int64)
        walking = np.flatnonzero(~self.kept[rows])
        while len(walking):
            rows[walking] = self._back(self.last[rows[walking]], rows[walking])
            steps[walking] += 1
            walking = walking[~self.kept[rows[walking]]]
        return self.positions[self.kept_before[rows]] + steps
