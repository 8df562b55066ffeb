"""Linear classifiers over hashed n-grams of whole texts.

A feature is a hash bucket. A text's value for it is the bucket's share of the text's n-grams
times an optional bucket weight, so a score is the mean weight over all n-grams of the text and
needs no counting: one table lookup for each n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.arrow_text import SPACED, Slice, running_sum, slices, span_hashes, windows

#: Splits a slice of texts into hashed n-grams: a bucket per n-gram and each text's edges.
Grams = Callable[[Slice], list[tuple[np.ndarray, np.ndarray]]]


def character_grams(lengths: tuple[int, ...], bits: int) -> Grams:
    """Buckets of all runs of so many characters, lower case for A-Z."""

    def grams(part: Slice) -> list[tuple[np.ndarray, np.ndarray]]:
        part = part.lower()
        leads = np.flatnonzero((part.data & 0xC0) != 0x80)
        edges = np.searchsorted(leads, part.bounds)
        leads = np.append(leads, len(part.data))
        total = running_sum(part.data.astype(np.uint64) + np.uint64(0x100000001B3))
        found = []
        for n in lengths:
            first, last = windows(edges, n, short=n == lengths[0])
            found.append(((span_hashes(total, leads[first], leads[last]) >> np.uint64(64 - bits)).astype(np.int32), np.searchsorted(first, edges)))
        return found

    return grams


def word_grams(lengths: tuple[int, ...], bits: int) -> Grams:
    """Buckets of all runs of so many words, lower case for A-Z."""

    def grams(part: Slice) -> list[tuple[np.ndarray, np.ndarray]]:
        part = part.lower()
        starts, ends, edges = part.words(SPACED)
        total = running_sum(part.hashes(starts, ends))
        found = []
        for n in lengths:
            first, last = windows(edges, n, short=n == lengths[0])
            found.append(((span_hashes(total, first, last) >> np.uint64(64 - bits)).astype(np.int32), np.searchsorted(first, edges)))
        return found

    return grams


def mean_weights(weights: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Per text, the sum over ``blocks`` of the mean weight of its n-grams; no n-gram gives 0.

    ``weights`` has a row for each class and a column for each bucket.
    """
    scores = np.zeros((len(blocks[0][1]) - 1, len(weights)))
    for buckets, edges in blocks:
        counts = np.diff(edges)
        some = counts > 0
        for c, row in enumerate(weights):
            if len(buckets):
                scores[some, c] += np.add.reduceat(row[buckets], edges[:-1][some], dtype=np.float64) / counts[some]
    return scores


def sampled_rows(docs: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, picked by a hash of ``doc_id``; all where fewer."""
    sizes = docs.groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, n in sizes:
        share = F.when(F.col(label) == value, min(1.0, per_class / n)).otherwise(share)
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)


@dataclass
class Examples:
    """Labelled texts as sparse rows: row i has entries edges[i]:edges[i + 1]."""

    labels: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    edges: np.ndarray

    def rows(self, which: np.ndarray) -> "Examples":
        counts = np.diff(self.edges)[which]
        edges = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(self.edges[:-1][which] - edges[:-1], counts) + np.arange(edges[-1])
        return Examples(self.labels[which], self.buckets[at], self.values[at], edges)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        total = np.zeros((len(weights), len(self.values) + 1))
        np.cumsum(weights[:, self.buckets] * self.values, axis=1, out=total[:, 1:])
        return (total[:, self.edges[1:]] - total[:, self.edges[:-1]]).T


def gather_examples(docs: DataFrame, label: Column, grams: list[Grams], classes: list) -> Examples:
    """Features of whole labelled texts, made where the texts lie; sparse rows come to the driver.

    Meant for a bounded sample: a row has at most one entry for each bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                rows: list[list[np.ndarray]] = [[] for _ in range(len(part))]
                for buckets, edges in (block for g in grams for block in g(part)):
                    for i, row in enumerate(rows):
                        found, counts = np.unique(buckets[edges[i] : edges[i + 1]], return_counts=True)
                        row += [found.astype(np.int32), (counts / max(1, edges[i + 1] - edges[i])).astype(np.float32)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("label").slice(part.first, len(part)),
                        pa.array([np.concatenate(r[0::2]).tobytes() for r in rows], pa.binary()),
                        pa.array([np.concatenate(r[1::2]).tobytes() for r in rows], pa.binary()),
                    ],
                    names=["label", "buckets", "shares"],
                )

    found = docs.select(label.cast("string").alias("label"), "text")
    rows = found.mapInArrow(run, "label string, buckets binary, shares binary").toArrow()
    number = {str(c): i for i, c in enumerate(classes)}
    labels = np.array([number[x] for x in rows["label"].to_pylist()], dtype=np.int64)
    buckets = [np.frombuffer(x, dtype=np.int32) for x in rows["buckets"].to_pylist()]
    values = [np.frombuffer(x, dtype=np.float32) for x in rows["shares"].to_pylist()]
    edges = np.concatenate([[0], np.cumsum([len(b) for b in buckets])]).astype(np.int64)
    return Examples(labels, np.concatenate([np.zeros(0, np.int32), *buckets]), np.concatenate([np.zeros(0, np.float32), *values]), edges)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def follow_regularised_leader(
    examples: Examples, held: Examples, classes: int, buckets: int, l1: float, l2: float, rate: float, most_epochs: int = 60, batch: int = 32, seed: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression by follow-the-regularised-leader with an elastic-net penalty.

    Every step's weights minimise all past gradients' linear losses plus ``l1`` and ``l2``, so
    weights that earn too little are exactly zero. Passes over ``examples`` go on until two in a row
    lower the loss on ``held`` rows (without any: on ``examples``) by less than a fiftieth, so few
    rows get many passes. Returns weights (class by bucket) and biases.
    """
    watched = held if len(held.labels) else examples
    best, idle = np.inf, 0
    linear = np.zeros((classes, buckets + 1))
    squares = np.zeros((classes, buckets + 1))
    weights = np.zeros((classes, buckets + 1))
    penalty = np.full(buckets + 1, l1)
    penalty[-1] = 0  # the bias
    order = np.random.default_rng(seed)
    for _ in range(most_epochs):
        shuffled = order.permutation(len(examples.labels))
        for at in range(0, len(shuffled), batch):
            rows = examples.rows(shuffled[at : at + batch])
            error = softmax(rows.scores(weights[:, :-1]) + weights[:, -1])
            error[np.arange(len(rows.labels)), rows.labels] -= 1
            touched, where = np.unique(np.append(rows.buckets, buckets), return_inverse=True)
            owner = np.repeat(np.arange(len(rows.labels)), np.diff(rows.edges))
            for c in range(classes):
                g = np.bincount(where[:-1], rows.values * error[owner, c], minlength=len(touched)) / len(rows.labels)
                g[-1] += error[:, c].mean()
                old = squares[c, touched]
                new = old + g * g
                linear[c, touched] += g - (np.sqrt(new) - np.sqrt(old)) / rate * weights[c, touched]
                squares[c, touched] = new
                z = linear[c, touched]
                weights[c, touched] = np.where(
                    np.abs(z) <= penalty[touched], 0.0, -(z - np.sign(z) * penalty[touched]) / ((1.0 + np.sqrt(new)) / rate + l2)
                )
        chances = softmax(watched.scores(weights[:, :-1]) + weights[:, -1])
        loss = -np.log(chances[np.arange(len(watched.labels)), watched.labels] + 1e-12).mean() if len(watched.labels) else 0.0
        idle = idle + 1 if loss > 0.98 * best else 0
        best = min(best, loss)
        if idle == 2 or not len(watched.labels):
            break
    return weights[:, :-1], weights[:, -1]
