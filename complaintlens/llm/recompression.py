"""Locally consistent names for stretches of words.

Level by level, runs of one symbol and pairs of neighbouring symbols become new symbols. A
symbol is named by a hash of what it stands for, and whether two neighbours pair up depends on a
hashed coin of each, so equal stretches of words get equal symbols in every document, except
near their ends. For each symbol the words its forming depended on are kept beside it.
"""

from __future__ import annotations

import numpy as np

from complaintlens.llm.arrow_text import mix

LEVELS = 3


def _named_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(3) + mix(right))


class Symbols:
    """Symbols of some texts in order, with the words they span and those they depend on."""

    def __init__(self, words: np.ndarray, owner: np.ndarray):
        at = np.arange(len(words))
        self.name, self.owner = words, owner
        self.first, self.last = at, at + 1
        self.least, self.most = at, at + 1

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """From which word to which the symbols beside each one depend; beyond a text, one word more."""
        same = self.owner[1:] == self.owner[:-1]
        least, most = self.first - 1, self.last + 1
        least[1:][same] = self.least[:-1][same]
        most[:-1][same] = self.most[1:][same]
        return np.minimum(least, self.least), np.maximum(most, self.most)

    def _take(self, heads: np.ndarray, name: np.ndarray, least: np.ndarray, most: np.ndarray) -> None:
        """Keep the symbols at ``heads``, each stretched to where the next one begins."""
        tails = np.append(heads[1:], len(self.name)) - 1
        self.name, self.owner = name, self.owner[heads]
        self.first, self.last = self.first[heads], self.last[tails]
        self.least, self.most = least, most

    def join_runs(self) -> None:
        """Name each run of one symbol by the symbol and its count."""
        heads = np.flatnonzero(np.concatenate([[True], (self.name[1:] != self.name[:-1]) | (self.owner[1:] != self.owner[:-1])]))
        counts = np.diff(np.append(heads, len(self.name)))
        least, most = self._neighbours()
        tails = heads + counts - 1
        name = np.where(counts > 1, mix(self.name[heads] + counts.astype(np.uint64)), self.name[heads])
        self._take(heads, name, least[heads], most[tails])

    def join_pairs(self, level: int) -> None:
        """Join a symbol whose coin says left with a next one whose coin says right."""
        right = (mix(self.name ^ np.uint64(level * 0x5851F42D4C957F2D % (1 << 64))) >> np.uint64(63)).astype(bool)
        joins = ~right[:-1] & right[1:] & (self.owner[1:] == self.owner[:-1])
        least, most = self._neighbours()
        # A symbol alone depends on the neighbour that did not join it; a pair on itself only.
        alone_least, alone_most = np.where(right, least, self.least), np.where(right, self.most, most)
        heads = np.flatnonzero(np.concatenate([[True], ~joins]))
        pair = np.append(joins, False)[heads]
        other = np.minimum(heads + 1, len(self.name) - 1)
        name = np.where(pair, _named_pair(self.name[heads], self.name[other]), self.name[heads])
        self._take(heads, name, np.where(pair, self.least[heads], alone_least[heads]), np.where(pair, self.most[other], alone_most[heads]))


def anchors(words: np.ndarray, owner: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` words, the symbol that stands for it wherever it occurs.

    That is the longest symbol (then the one with the largest name) whose forming depended on no
    word outside the window, so equal windows have equal anchors. A window without any has 0.
    """
    best = np.zeros(len(words) + 1, dtype=np.uint64)
    if not len(first):
        return best[first]
    symbols = Symbols(words, owner)
    symbols.join_runs()
    for level in range(1, LEVELS + 1):
        symbols.join_pairs(level)
        room = width - (symbols.most - symbols.least)
        fits = np.flatnonzero(room >= 0)
        value = ((symbols.last - symbols.first)[fits].astype(np.uint64) << np.uint64(58)) | (symbols.name[fits] >> np.uint64(6))
        start, room = symbols.most[fits] - width, room[fits]
        for step in range(width):
            ok = (room >= step) & (start + step >= 0)
            np.maximum.at(best, start[ok] + step, value[ok])
    return best[first]
