"""Classifier evaluation over weighted test views.

Predictions arrive as rows of ``(model, view, actual, predicted, weight)``. Everything is
derived from the confusion counts, which have one row per (model, view, actual, predicted)
over the full label grid, so per-class and averaged metrics are small aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("model", "view")


def test_views(test: DataFrame, balanced: DataFrame, actual: str = "category", weight: str = "mult") -> DataFrame:
    """The three views: ``balanced`` (weight 1), ``unique`` (all test rows, weight 1), ``weighted`` (copies)."""

    def cols(df: DataFrame, name: str, w) -> DataFrame:
        return df.select(
            F.lit(name).alias("view"), "narrative_clean", F.col(actual).alias("actual"), w.cast("double").alias("weight")
        )

    return (
        cols(balanced, "balanced", F.lit(1.0))
        .unionByName(cols(test, "unique", F.lit(1.0)))
        .unionByName(cols(test, "weighted", F.col(weight)))
    )


def confusion(pred: DataFrame, labels: Sequence[str], group: Sequence[str] = GROUP) -> DataFrame:
    """Weighted actual x predicted counts on the full label grid, with row shares."""
    g = list(group)
    counts = pred.groupBy(*g, "actual", "predicted").agg(F.sum("weight").alias("_n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in labels for p in labels])
    grid = pred.select(*g).distinct().select(*g, F.explode(pairs).alias("_c")).select(*g, "_c.actual", "_c.predicted")
    j = grid.join(counts, [*g, "actual", "predicted"], "left").withColumn("n", F.coalesce("_n", F.lit(0.0)).cast("double"))
    row_total = F.sum("n").over(Window.partitionBy(*g, "actual"))
    return j.select(
        *g, "actual", "predicted", "n", F.when(row_total > 0, F.col("n") / row_total).otherwise(F.lit(0.0)).alias("row_share")
    )


def per_class(conf: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Precision, recall, F1 and support per label; 0 where a ratio is undefined."""
    g = list(group)
    act = conf.groupBy(*g, F.col("actual").alias("label")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0.0)).alias("tp")
    )
    prd = conf.groupBy(*g, F.col("predicted").alias("label")).agg(F.sum("n").alias("_pw"))
    j = act.join(prd, [*g, "label"])
    p = F.when(F.col("_pw") > 0, F.col("tp") / F.col("_pw")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    j = j.withColumns({"precision": p, "recall": r})
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return j.withColumn("f1", f1).select(*g, "label", "precision", "recall", "f1", F.col("support").cast("double"), "tp")


def class_report(conf: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Per label rows plus ``macro avg`` (plain mean) and ``weighted avg`` (by support)."""
    g = list(group)
    pc = per_class(conf, g)

    def wavg(c: str):
        return F.sum(F.col(c) * F.col("support")) / F.sum("support")

    macro = pc.groupBy(*g).agg(
        F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.sum("support").alias("support"),
    )
    weighted = pc.groupBy(*g).agg(
        F.lit("weighted avg").alias("label"),
        F.coalesce(wavg("precision"), F.lit(0.0)).alias("precision"),
        F.coalesce(wavg("recall"), F.lit(0.0)).alias("recall"),
        F.coalesce(wavg("f1"), F.lit(0.0)).alias("f1"),
        F.sum("support").alias("support"),
    )
    return pc.drop("tp").unionByName(macro).unionByName(weighted)


def evaluate(conf: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Accuracy, macro-F1 and support-weighted F1 per model and view."""
    g = list(group)
    pc = per_class(conf, g)
    return pc.groupBy(*g).agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )


def compare_models(evaluation: DataFrame, models: Sequence[str], metric: str = "accuracy") -> DataFrame:
    """One row per view with each model's metric side by side."""
    p = evaluation.groupBy("view").pivot("model", list(models)).agg(F.first(metric))
    return p.select("view", *[F.col(f"`{m}`").alias(f"{metric}_{m}") for m in models])


def majority_baseline(views: DataFrame, majority: str, names: Sequence[str] = ("balanced", "unique", "weighted")) -> DataFrame:
    """Accuracy of always predicting ``majority`` per view; null for an empty view."""
    g = views.groupBy("view").agg(
        (F.sum(F.when(F.col("actual") == majority, F.col("weight")).otherwise(0.0)) / F.sum("weight")).alias("accuracy")
    )
    spark = views.sparkSession
    all_views = spark.createDataFrame([(v,) for v in names], "view string")
    return all_views.join(g, "view", "left")
