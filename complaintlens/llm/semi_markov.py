"""A semi-Markov conditional random field: whole segments are scored, not single tokens.

A text is cut into segments that each have a type. Plain tokens are segments of their own of type 0;
every candidate segment may have any other type. A cut's score is the sum over its segments of their
features' weights for the type, plus a weight for each pair of neighbouring types.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np


@dataclass
class Tokens:
    """A text of ``n`` tokens; ``candidates`` are ``first token, end token, features``."""

    n: int
    candidates: list[tuple[int, int, list[str]]]


@dataclass
class SegmentModel:
    types: int
    features: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray | None = None
    pairs: np.ndarray | None = None

    def _scores(self, text: Tokens) -> list[tuple[int, int, list[int], np.ndarray]]:
        found = []
        for first, end, names in text.candidates:
            known = [self.features[x] for x in names if x in self.features]
            found.append((first, end, known, self.weights[known].sum(axis=0)))
        return found

    def segments(self, text: Tokens) -> list[tuple[int, int, int]]:
        """``first, end, type`` of the segments other than plain tokens in the best cut."""
        by_end = defaultdict(list)
        for first, end, _, score in self._scores(text):
            by_end[end].append((first, score))
        best = np.full((text.n + 1, self.types), -np.inf)
        best[0, 0] = 0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        entered: list[tuple[np.ndarray, np.ndarray]] = []
        for at in range(text.n + 1):
            if at:
                best[at, 0], back[at, 0] = entered[at - 1][0][0], (at - 1, int(entered[at - 1][1][0]))
            for first, score in by_end[at]:
                value, before = entered[first]
                for kind in range(1, self.types):
                    if value[kind] + score[kind] > best[at, kind]:
                        best[at, kind], back[at, kind] = value[kind] + score[kind], (first, int(before[kind]))
            steps = best[at][:, None] + self.pairs
            entered.append((steps.max(axis=0), steps.argmax(axis=0)))
        found, at, kind = [], text.n, int(best[text.n].argmax())
        while at:
            first, before = back[at, kind]
            if kind:
                found.append((first, at, kind))
            at, kind = first, before
        return found[::-1]

    def _gradient(self, text: Tokens, truth: dict[tuple[int, int], int]) -> tuple[list[tuple[list[int], np.ndarray]], np.ndarray]:
        """How far the expected segments and neighbours are from the true ones."""
        scored = self._scores(text)
        by_end, by_first = defaultdict(list), defaultdict(list)
        for i, (first, end, _, score) in enumerate(scored):
            by_end[end].append((first, score))
            by_first[first].append((end, score))
        ahead = np.full((text.n + 1, self.types), -np.inf)
        ahead[0, 0] = 0
        into = np.zeros((text.n + 1, self.types))
        for at in range(text.n + 1):
            if at:
                ahead[at, 0] = into[at - 1, 0]
            for first, score in by_end[at]:
                ahead[at, 1:] = np.logaddexp(ahead[at, 1:], into[first, 1:] + score[1:])
            into[at] = np.logaddexp.reduce(ahead[at][:, None] + self.pairs, axis=0)
        # What follows from a place, by the type of the next segment and by that of the last one.
        after = np.full((text.n + 1, self.types), -np.inf)
        rest = np.zeros((text.n + 1, self.types))
        for at in reversed(range(text.n)):
            after[at, 0] = rest[at + 1, 0]
            for end, score in by_first[at]:
                after[at, 1:] = np.logaddexp(after[at, 1:], score[1:] + rest[end, 1:])
            rest[at] = np.logaddexp.reduce(self.pairs + after[at], axis=1)
        total = np.logaddexp.reduce(ahead[text.n])
        pairs = np.exp(ahead[:-1, :, None] + self.pairs + after[:-1, None, :] - total).sum(axis=0)
        segments = []
        for first, end, known, score in scored:
            chance = np.exp(into[first] + score + rest[end] - total)
            chance[0] = 0
            if kind := truth.get((first, end)):
                chance[kind] -= 1
            segments.append((known, chance))
        at, last = 0, 0
        ends = {first: (end, kind) for (first, end), kind in truth.items()}
        while at < text.n:
            at, kind = ends.get(at, (at + 1, 0))
            pairs[last, kind] -= 1
            last = kind
        return segments, pairs

    def fit(self, examples: list[tuple[Tokens, dict[tuple[int, int], int]]], epochs: int = 6, rate: float = 0.3, penalty: float = 1e-4, seed: int = 1) -> SegmentModel:
        """Raise the likelihood of the true segments, ``(first, end): type``, step by step (AdaGrad)."""
        for text, _ in examples:
            for _, _, names in text.candidates:
                for name in names:
                    self.features.setdefault(name, len(self.features))
        self.weights, self.pairs = np.zeros((len(self.features), self.types)), np.zeros((self.types, self.types))
        squares, pair_squares = np.full_like(self.weights, 1e-2), np.full_like(self.pairs, 1e-2)
        order = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in order.permutation(len(examples)):
                segments, pairs = self._gradient(*examples[i])
                pair_squares += pairs**2
                self.pairs -= rate * pairs / np.sqrt(pair_squares)
                if segments:
                    rows = np.concatenate([np.array(known, dtype=np.int64) for known, _ in segments])
                    steps = np.repeat([chance for _, chance in segments], [len(known) for known, _ in segments], axis=0)
                    touched, where = np.unique(rows, return_inverse=True)
                    slope = np.zeros((len(touched), self.types))
                    np.add.at(slope, where, steps)
                    slope += penalty * self.weights[touched]
                    squares[touched] += slope**2
                    self.weights[touched] -= rate * slope / np.sqrt(squares[touched])
        return self
