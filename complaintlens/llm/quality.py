"""Quality rules for documents: fixed counts, then a calibrated logistic regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from complaintlens.llm.arrow_text import LINES, SPACED, Slice, mix, running_sum, segment_ids, slices, span_hashes, windows
from complaintlens.llm.hashed_model import character_grams, follow_regularised_leader, gather_examples, mean_weights, sampled_rows, word_grams

BITS = 16
GRAMS = [word_grams((1, 2), BITS), character_grams((3,), BITS)]
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
REPEAT_WINDOW = 5


class QualityModel:
    """Weight of each bucket towards good quality, and the calibrated bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias


def _calibrated(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, by Newton steps (Platt's targets).

    Scores are centred and scaled first, and a step that raises the loss is halved, so the steps end at
    the minimum however close together the scores lie.
    """
    good = labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    centre, spread = scores.mean(), scores.std() or 1.0
    x = np.stack([(scores - centre) / spread, np.ones(len(scores))])
    loss = lambda theta: (np.logaddexp(0, theta @ x) - target * (theta @ x)).sum()
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x @ (p - target))
        while loss(theta - step) > loss(theta) and np.abs(step).max() >= 1e-6:
            step /= 2
        theta = theta - step
        if np.abs(step).max() < 1e-6:
            break
    slope = theta[0] / spread
    return float(slope), float(theta[1] - slope * centre)


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel | None:
    """Fit on documents with a ``quality`` of 0 or 1 in ``labels(doc_id, quality)``.

    About ``per_class`` rows of each class are used; every fifth calibrates the probabilities.
    Without rows of both classes there is no model, and None says so.
    """
    labels = sampled_rows(labels.where("quality IN (0, 1)").dropDuplicates(["doc_id"]).select("doc_id", "quality"), "quality", per_class)
    rows = gather_examples(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), F.col("quality"), GRAMS, [0, 1])
    if len(np.unique(rows.labels)) < 2:
        return None
    check = np.arange(len(rows.labels)) % 5 == 4
    held = rows.rows(np.flatnonzero(check))
    weights, biases = follow_regularised_leader(rows.rows(np.flatnonzero(~check)), held, 2, 1 << BITS, l1=0.0, l2=0.0005, rate=2.0)
    weight, bias = weights[1] - weights[0], biases[1] - biases[0]
    slope, offset = _calibrated(held.scores(weight[None])[:, 0] + bias, held.labels) if len(np.unique(held.labels)) == 2 else (1.0, 0.0)
    return QualityModel(weight * slope, bias * slope + offset)


def text_counts(part: Slice) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines and words in repeated windows."""
    starts, ends, edges = part.words(SPACED)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[part.bounds])
    inside = SPACED[part.data] & ((part.data & 0xC0) != 0x80)

    def seen(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each item: the first equal item of its text, and how many there are."""
        _, first, inverse, counts = np.unique(mix(hashes ^ mix(owner.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
        return first[inverse], counts[inverse]

    first, last, line_edges = part.words(LINES)
    first_of, _ = seen(part.hashes(first, last), segment_ids(line_edges))
    worded = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    copies = np.concatenate([[0], np.cumsum((first_of != np.arange(len(first))) & worded)])

    left, right = windows(edges, REPEAT_WINDOW)
    _, counts = seen(span_hashes(running_sum(part.hashes(starts, ends)), left, right), np.searchsorted(edges, left, side="right"))
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, left[counts > 1], 1)
    np.add.at(cover, right[counts > 1], -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return {
        "n_words": np.diff(edges),
        "word_chars": per_text(inside),
        "n_symbols": per_text(SYMBOLS[part.data]),
        "n_dup_lines": np.diff(copies[line_edges]),
        "n_repeat_words": np.diff(covered[edges]),
    }


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def apply_quality_rules(docs: DataFrame, model: QualityModel | None, least_words: int = 10, most_repeated_percent: int = 20, threshold: float = 0.5) -> DataFrame:
    """``docs`` with the counts of ``text_counts``, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated_percent`` of
    them in windows of five words that the text holds twice. ``quality`` is the model's
    probability; ``kept`` needs ``threshold`` of it and no failed base rule. Without a model
    quality is 1. A null text counts as empty. Input columns with these names are replaced.
    """
    added = [*COUNTS, "base_failed", "quality", "kept"]
    rest = docs.select(*[f"`{c}`" for c in docs.columns if c not in added])
    known = docs.sparkSession.sparkContext.broadcast(model and (model.weights, model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[np.ndarray]] = {c: [] for c in COUNTS}
            quality = []
            for part in slices(batch.column("text")):
                for name, values in text_counts(part).items():
                    counts[name].append(values)
                if known.value:
                    weights, bias = known.value
                    scores = mean_weights(weights[None], [block for g in GRAMS for block in g(part)])[:, 0] + bias
                    quality.append(1 / (1 + np.exp(-np.clip(scores, -30, 30))))
                else:
                    quality.append(np.ones(len(part)))
            c = {name: np.concatenate(values) if values else np.zeros(0, np.int64) for name, values in counts.items()}
            q = np.concatenate(quality) if quality else np.zeros(0)
            failed = (c["n_words"] < least_words) | (100 * c["n_repeat_words"] > most_repeated_percent * c["n_words"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c[name].astype(np.int64)) for name in COUNTS), pa.array(failed), pa.array(q), pa.array(~failed & (q >= threshold))],
                names=[*batch.schema.names, *added],
            )

    kinds = [LongType()] * len(COUNTS) + [BooleanType(), DoubleType(), BooleanType()]
    return rest.mapInArrow(run, StructType([*rest.schema.fields, *map(StructField, added, kinds)]))
