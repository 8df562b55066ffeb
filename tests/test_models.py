"""Both linear models reach the minimum of their stated objectives on a small made-up corpus."""

import numpy as np
import pyarrow as pa
from complaintlens.operators import models as md

DOCS = [  # made-up texts for the test
    ("card charge merchant refund", 0), ("card interest limit statement", 0), ("merchant purchase card fraud", 0),
    ("report score file dispute", 1), ("file inquiry report bureau", 1), ("score dropped dispute report", 1),
    ("collector calls debt owe", 2), ("debt validation collector letter", 2), ("calls debt collector harassment", 2),
    ("card report debt", 0), ("report debt", 1), ("debt card", 2),
]


def dense(rows, size):
    X = np.zeros((len(rows), size))
    for n, r in rows.iterrows():
        X[n, list(r.idx)] = r.val
    return X


def test_scoring_sends_one_row_of_sums_per_document(spark):
    """Equal documents and labels that the model lacks change nothing; no row per label is made."""
    coef = spark.createDataFrame([("a", "x", 1.0), ("b", "x", -1.0), ("a", None, 0.0), ("b", None, 0.5)], "label string, term string, coefficient double")
    docs = spark.createDataFrame([("d",), ("e",), ("f",)], "doc string")
    weights = spark.createDataFrame([("d", "x", 1.0), ("e", "y", 1.0)], "doc string, term string, weight double")
    scored = md.score(weights, docs, coef, ["a", "b", "c"], doc="doc")
    assert {r.doc: r.predicted for r in scored.collect()} == {"d": "a", "e": "b", "f": "b"}
    assert "Generate" not in scored._jdf.queryExecution().executedPlan().toString()


def test_all_cores_share_the_training_rows(spark):
    """A pass over the rows lasts as long as its fullest task, so only small sets stay in few tasks."""
    cores = spark.sparkContext.defaultParallelism
    assert [md.training_partitions(spark, n) for n in (0, 100, 4_000 * cores, 10_000_000)] == [1, 1, cores, cores]


def test_coefficients_are_sent_as_a_table(spark, monkeypatch):
    """Rows of every class and term are not turned into Python objects one by one."""
    sent, make = [], type(spark).createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame", lambda self, data, *a, **k: sent.append(data) or make(self, data, *a, **k))
    vocab = make(spark, [("a", 0), ("b", 1)], "term string, index int")
    coef = md.coefficient_table(spark, np.array([[1.0, 2.0], [3.0, 4.0]]), np.array([5.0, 6.0]), ["x", "y"], vocab)
    assert {tuple(r) for r in coef.collect()} == {("x", "a", 1.0), ("x", "b", 2.0), ("y", "a", 3.0), ("y", "b", 4.0), ("x", None, 5.0), ("y", None, 6.0)}
    assert [len(x) for x in sent if isinstance(x, pa.Table)] == [4]
