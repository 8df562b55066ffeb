"""Linear text classifiers on TF-IDF vectors, their coefficient tables and scoring.

* Logistic regression: Spark MLlib's multinomial ``LogisticRegression``. Minimising
  ``C * sum(log-loss) + 0.5 * ||W||^2`` is the same as MLlib's mean loss with
  ``regParam = 1 / (C * N)`` and no standardization; intercepts are not penalised.
* Linear SVM: one-vs-rest with squared hinge loss, ``C * sum(max(0, 1 - y s)^2) + 0.5 ||w||^2``
  per class (intercepts not penalised). MLlib's ``LinearSVC`` minimises the plain hinge loss,
  so this objective is fitted here: Spark computes loss and gradient partial sums in each
  partition (NumPy over Arrow batches) and the driver takes L-BFGS steps on the summed
  gradient, as MLlib's own solvers do.

Scoring is relational: per (document, term) weights are joined to the (class, term)
coefficient table, which is bounded by classes times vocabulary size and is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.sources.tables import materialize


#: So many rows keep a task at work for longer than it takes to start it and to send its gradient.
ROWS_PER_PARTITION = 4_000


def training_partitions(spark: SparkSession, n: int) -> int:
    """Partitions for a bounded training set: one for each core, fewer for a small set.

    Every solver iteration is one Spark job over these partitions. It lasts as long as its slowest
    task, so all cores share the rows unless that leaves a task fewer than ``ROWS_PER_PARTITION``.
    """
    return max(1, min(spark.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_PARTITION)))


def train_logistic(features: DataFrame, C: float = 1.0, max_iter: int = 1000, tol: float = 1e-6) -> LogisticRegressionModel:
    """Multinomial L2 logistic regression on ``features`` / ``label`` (class index)."""
    n = features.count()
    features = features.repartition(training_partitions(features.sparkSession, n)).cache()
    lr = LogisticRegression(
        family="multinomial",
        regParam=1.0 / (C * max(n, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        featuresCol="features",
        labelCol="label",
    )
    model = lr.fit(features)
    features.unpersist()
    return model


def coefficient_table(
    spark: SparkSession, weights: np.ndarray, intercepts: np.ndarray, labels: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """(label, term, coefficient) rows plus one intercept row per label with term null."""
    k, d = weights.shape
    columns = {
        "label_index": np.repeat(np.arange(k), d).astype("int32"),
        "index": np.tile(np.arange(d), k).astype("int32"),
        "coefficient": weights.ravel().astype(float),
    }
    coef = spark.createDataFrame(pa.table(columns))
    lab = spark.createDataFrame(pd.DataFrame({"label_index": np.arange(k, dtype="int32"), "label": list(labels)}))
    terms = coef.join(F.broadcast(vocabulary.select("index", "term")), "index").join(F.broadcast(lab), "label_index")
    icp = spark.createDataFrame(
        pd.DataFrame({"label": list(labels), "coefficient": np.asarray(intercepts, dtype=float)})
    ).select("label", F.lit(None).cast("string").alias("term"), "coefficient")
    return terms.select("label", "term", "coefficient").unionByName(icp)


def logistic_coefficients(spark: SparkSession, model: LogisticRegressionModel, labels: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """Coefficients per label; the model ends with the last label that had a training text."""
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    return coefficient_table(spark, w, b, labels[: len(w)], vocabulary)


def _partial_hinge(label: np.ndarray, offsets: np.ndarray, idx: np.ndarray, val: np.ndarray, W: np.ndarray) -> tuple[float, np.ndarray]:
    """Squared-hinge loss and gradient of one batch of sparse rows (CSR arrays), all classes at once."""
    k, d1 = W.shape
    d = d1 - 1
    m = len(label)
    rid = np.repeat(np.arange(m), np.diff(offsets))
    scores = np.empty((m, k))
    for c in range(k):
        scores[:, c] = np.bincount(rid, weights=val * W[c, idx], minlength=m) + W[c, d]
    sign = -np.ones((m, k))
    sign[np.arange(m), label] = 1.0
    h = np.maximum(0.0, 1.0 - sign * scores)
    coef = -2.0 * sign * h
    g = np.zeros_like(W)
    for c in range(k):
        g[c, :d] = np.bincount(idx, weights=val * coef[rid, c], minlength=d)
        g[c, d] = coef[:, c].sum()
    return float((h * h).sum()), g


def _lbfgs(fg, x0: np.ndarray, max_iter: int, tol: float, memory: int = 10) -> tuple[np.ndarray, int]:
    """Minimise a smooth function given ``fg(x) -> (f, grad)``; backtracking Armijo line search."""
    x = x0.copy()
    f, g = fg(x)
    s_hist: list[np.ndarray] = []
    y_hist: list[np.ndarray] = []
    it = 0
    for it in range(1, max_iter + 1):
        q = g.copy()
        alphas = []
        for s, yv in zip(reversed(s_hist), reversed(y_hist)):
            a = s.dot(q) / yv.dot(s)
            alphas.append(a)
            q -= a * yv
        if s_hist:
            q *= s_hist[-1].dot(y_hist[-1]) / y_hist[-1].dot(y_hist[-1])
        for (s, yv), a in zip(zip(s_hist, y_hist), reversed(alphas)):
            b = yv.dot(q) / yv.dot(s)
            q += s * (a - b)
        direction = -q
        slope = g.dot(direction)
        if slope >= 0:
            direction, slope = -g, -g.dot(g)
            s_hist.clear()
            y_hist.clear()
        step = 1.0 if s_hist else 1.0 / max(1.0, math.sqrt(g.dot(g)))
        while True:
            xn = x + step * direction
            fn, gn = fg(xn)
            if fn <= f + 1e-4 * step * slope or step < 1e-12:
                break
            step *= 0.5
        s, yv = xn - x, gn - g
        if s.dot(yv) > 1e-12:
            s_hist.append(s)
            y_hist.append(yv)
            if len(s_hist) > memory:
                s_hist.pop(0)
                y_hist.pop(0)
        done = abs(f - fn) <= tol * max(1.0, abs(fn))
        x, f, g = xn, fn, gn
        if done or np.max(np.abs(g)) <= 1e-8:
            break
    return x, it


def train_svm(
    spark: SparkSession,
    packed: DataFrame,
    n_classes: int,
    size: int,
    C: float = 1.0,
    max_iter: int = 5000,
    tol: float = 1e-6,
) -> tuple[np.ndarray, np.ndarray, int]:
    """One-vs-rest squared-hinge linear SVM; returns (weights[k, size], intercepts[k], iterations).

    ``tol`` is the relative objective change that ends the L-BFGS run; 1e-6 leaves each class
    objective within a few 1e-5 (relative) of its minimum.

    ``packed`` holds ``label`` (class index) and each document's term ``idx`` / ``val`` arrays.
    The training rows are bounded by the balanced sample size; they are checkpointed once so
    each gradient pass reads a short lineage. The partitions' sums are added up in a task, so a
    pass sends one gradient to the driver however many partitions there are.
    """
    rows = packed.select(F.col("label").cast("int").alias("label"), "idx", "val")
    rows = materialize(rows.repartition(training_partitions(spark, rows.count())), "svm_rows")
    several = rows.rdd.getNumPartitions() > 1
    schema = "loss double, grad array<double>"
    sc = spark.sparkContext

    def fg(flat: np.ndarray) -> tuple[float, np.ndarray]:
        W = flat.reshape(n_classes, size + 1)
        bw = sc.broadcast(W)

        def partial(batches):
            Wl = bw.value
            loss, grad = 0.0, np.zeros_like(Wl)
            for batch in batches:
                if batch.num_rows:
                    idx_col, val_col = batch.column("idx"), batch.column("val")
                    lo, g = _partial_hinge(
                        batch.column("label").to_numpy(zero_copy_only=False),
                        idx_col.offsets.to_numpy() - idx_col.offsets[0].as_py(),
                        idx_col.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                        val_col.flatten().to_numpy(zero_copy_only=False),
                        Wl,
                    )
                    loss += lo
                    grad += g
            flat_grad = grad.ravel()
            lists = pa.ListArray.from_arrays(pa.array([0, len(flat_grad)], pa.int32()), pa.array(flat_grad))
            yield pa.RecordBatch.from_arrays([pa.array([loss]), lists], names=["loss", "grad"])

        def add_up(batches):
            loss, grad = 0.0, np.zeros(n_classes * (size + 1))
            for batch in batches:
                loss += float(np.sum(batch.column("loss").to_numpy()))
                grad += batch.column("grad").flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
            lists = pa.ListArray.from_arrays(pa.array([0, len(grad)], pa.int32()), pa.array(grad))
            yield pa.RecordBatch.from_arrays([pa.array([loss]), lists], names=["loss", "grad"])

        sums = rows.mapInArrow(partial, schema)
        if several:
            sums = sums.repartition(1).mapInArrow(add_up, schema)
        out = sums.toArrow()
        bw.unpersist()
        loss = float(np.sum(out.column("loss").to_numpy()))
        parts = out.column("grad").combine_chunks()
        grad = parts.flatten().to_numpy().reshape(len(out), -1).sum(axis=0).reshape(n_classes, size + 1)
        reg = W.copy()
        reg[:, size] = 0.0
        f = C * loss + 0.5 * float((reg[:, :size] ** 2).sum())
        return f, (C * grad + reg).ravel()

    # A longer curvature memory saves passes (~25% here); it costs 2 x 25 vectors on the driver.
    x, iters = _lbfgs(fg, np.zeros(n_classes * (size + 1)), max_iter, tol, memory=25)
    W = x.reshape(n_classes, size + 1)
    return W[:, :size], W[:, size], iters


def hinge_objective(W: np.ndarray, b: np.ndarray, rows: pd.DataFrame, C: float = 1.0) -> np.ndarray:
    """Per-class squared-hinge objective on local rows (for checks on small data)."""
    full = np.hstack([W, b[:, None]])
    k = W.shape[0]
    d = W.shape[1]
    lens = rows["idx"].map(len).to_numpy()
    rid = np.repeat(np.arange(len(rows)), lens)
    idx = np.concatenate([np.asarray(a, dtype=np.int64) for a in rows["idx"]])
    val = np.concatenate([np.asarray(a, dtype=float) for a in rows["val"]])
    y = rows["label"].to_numpy()
    out = np.zeros(k)
    for c in range(k):
        s = np.bincount(rid, weights=val * full[c, idx], minlength=len(rows)) + full[c, d]
        t = np.where(y == c, 1.0, -1.0)
        out[c] = C * float((np.maximum(0.0, 1.0 - t * s) ** 2).sum()) + 0.5 * float((W[c] ** 2).sum())
    return out


def score(weights: DataFrame, docs: DataFrame, coefficients: DataFrame, labels: Sequence[str], doc: str = "narrative_clean") -> DataFrame:
    """Predicted label per document: the class with the largest coefficients-times-weights plus intercept.

    A document without known terms gets the class with the largest intercept.
    """
    of = {f"_c{i}": F.max(F.when(F.col("label") == x, F.col("coefficient"))) for i, x in enumerate(labels)}
    per_term = coefficients.where(F.col("term").isNotNull()).groupBy("term").agg(*[c.alias(n) for n, c in of.items()])
    icp = coefficients.where(F.col("term").isNull()).agg(*[c.alias(f"{n}_b") for n, c in of.items()])
    # The terms of a document lie together, so each task sends one row of sums per document.
    dots = weights.join(F.broadcast(per_term), "term").groupBy(doc).agg(*[F.sum(F.col("weight") * F.col(n)).alias(n) for n in of])
    scored = docs.select(doc).distinct().join(dots, doc, "left").crossJoin(F.broadcast(icp))
    # A label without an intercept is not in the model: its score is null, which is never the greatest.
    scores = [F.coalesce(F.col(n), F.lit(0.0)) + F.col(f"{n}_b") for n in of]
    best = scored.withColumn("_best", F.greatest(*scores) if len(scores) > 1 else scores[0])
    return best.select(doc, F.coalesce(*[F.when(s == F.col("_best"), F.lit(x)) for s, x in zip(scores, labels)]).alias("predicted"))
