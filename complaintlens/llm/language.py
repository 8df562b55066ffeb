"""Language of whole texts by sparse logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from complaintlens.llm.arrow_text import slices
from complaintlens.llm.hashed_model import character_grams, follow_regularised_leader, gather_examples, mean_weights, sampled_rows, softmax

BITS = 16
GRAMS = character_grams((1, 2, 3), BITS)
UNDETERMINED = "und"
#: N-grams that one in so many documents holds are usual.
USUAL = 200


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For one task's texts: in how many of them each bucket occurs."""
    counts = np.zeros(1 << BITS, dtype=np.int64)
    seen = np.zeros(1 << BITS, dtype=bool)
    texts = 0
    for batch in batches:
        for part in slices(batch.column("text")):
            blocks = GRAMS(part)
            texts += len(part)
            for i in range(len(part)):
                seen[:] = False
                for buckets, edges in blocks:
                    seen[buckets[edges[i] : edges[i + 1]]] = True
                counts += seen
    yield pa.RecordBatch.from_arrays([pa.array(np.append(np.flatnonzero(counts), 1 << BITS)), pa.array(np.append(counts[counts > 0], texts))], names=["bucket", "texts"])


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Smoothed idf of each bucket over all of ``docs``; the result has a fixed length."""
    rows = docs.select("text").mapInArrow(_document_counts, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts")).toPandas().to_numpy()
    counts = np.zeros((1 << BITS) + 1)
    if len(rows):
        counts[rows[:, 0]] = rows[:, 1]
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The factor on scores that makes the true labels likeliest, from a fine grid."""
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores * t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


class LanguageModel:
    """Weights with the idf and the temperature multiplied in.

    ``usual`` marks n-grams that are common in the languages learnt. Of a text in one of them, at
    least the share ``least_usual`` of all n-grams is.
    """

    def __init__(self, languages: list[str], weights: np.ndarray, biases: np.ndarray, usual: np.ndarray | None = None, least_usual: float = 0.0):
        self.languages, self.weights, self.biases = languages, weights.astype(np.float32), biases
        self.usual, self.least_usual = np.zeros(1 << BITS, np.float32) if usual is None else usual.astype(np.float32), least_usual


def train_language_model(docs: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Fit on ``docs(doc_id, text, lang)``; rows without text or ``lang`` teach nothing.

    Document frequencies cover all rows; the weights come from about ``per_language`` rows of
    each language, of which every fifth sets the temperature instead.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    idf = inverse_document_frequencies(docs)
    sample = sampled_rows(docs, "lang", per_language)
    languages = [r[0] for r in docs.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS)), np.zeros(0))
    rows = gather_examples(sample, F.col("lang"), [GRAMS], languages)
    usual = (idf <= np.log(USUAL) + 1) / 3  # the three lengths of n-grams count alike
    shares = rows.scores(usual[None])[:, 0]
    rows.values = rows.values * idf[rows.buckets]
    check = np.arange(len(rows.labels)) % 5 == 4
    held = rows.rows(np.flatnonzero(check))
    weights, biases = follow_regularised_leader(rows.rows(np.flatnonzero(~check)), held, len(languages), 1 << BITS, l1=0.002, l2=0.001, rate=2.0)
    factor = _temperature(held.scores(weights) + biases, held.labels) if len(held.labels) else 1.0
    return LanguageModel(languages, weights * idf * factor, biases * factor, usual, 0.7 * float(np.quantile(shares, 0.01)) if len(shares) else 0.0)


def has_letter(data: bytes) -> bool:
    return any(c.isalpha() for c in data.decode("utf-8", "replace"))


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the calibrated probability of that language, and ``familiar``.

    Only ``text`` is looked at, and all of it. A null text, a text without letters, and any text
    where the model knows no language get ``und`` with score 0. ``familiar`` says whether the text's
    n-grams are those of the languages learnt at all. Input columns with these names are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "familiar")]
    known = spark.sparkContext.broadcast((model.languages, np.vstack([model.weights, model.usual]), model.biases, model.least_usual))
    letters = np.zeros(256, dtype=bool)
    letters[0x41:0x5B] = letters[0x61:0x7B] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, biases, least_usual = known.value
        for batch in batches:
            found, scores, familiar = [], [], []
            for part in slices(batch.column("text")):
                means = mean_weights(weights, GRAMS(part))
                familiar += (means[:, -1] >= least_usual).tolist()
                chance = softmax(means[:, :-1] + biases) if languages else np.zeros((len(part), 1))
                best = chance.argmax(axis=1)
                ascii_letters = np.concatenate([[0], np.cumsum(letters[part.data])])
                sure = ascii_letters[part.bounds[1:]] > ascii_letters[part.bounds[:-1]]
                for i in range(len(part)):
                    if languages and (sure[i] or has_letter(part.data[part.bounds[i] : part.bounds[i + 1]].tobytes())):
                        found.append(languages[best[i]])
                        scores.append(float(chance[i, best[i]]))
                    else:
                        found.append(UNDETERMINED)
                        scores.append(0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(familiar, pa.bool_())], names=[*kept, "lang_pred", "score", "familiar"])

    rest = docs.select(*[f"`{c}`" for c in kept])
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("familiar", BooleanType())]
    return rest.mapInArrow(run, StructType([*rest.schema.fields, *added]))
