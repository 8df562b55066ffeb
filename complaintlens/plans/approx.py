"""Approximate gauges of volume and mass filing that stay cheap on very large exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.operators import approx as ap
from complaintlens.plans.common import scoped_of


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct companies per year and category (within a few percent)."""
    rows, _ = scoped_of(spark, data_dir)
    r = rows.where(F.col("year").isNotNull() & F.col("company").isNotNull())
    return ap.distinct_estimate(r, ["year", "category"], "company").select(
        "year", "category", F.col("distinct").alias("companies"), "rows"
    )


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-empty clean narratives per year and category."""
    rows, _ = scoped_of(spark, data_dir)
    r = rows.where(F.col("has_narrative") & (F.col("narrative_clean") != "") & F.col("year").isNotNull())
    return ap.distinct_estimate(r, ["year", "category"], "narrative_clean").select(
        "year", "category", F.col("rows").alias("narratives"), F.col("distinct").alias("distinct_texts")
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of narrative length per category."""
    rows, _ = scoped_of(spark, data_dir)
    q = ap.quantile_estimate(rows.where("has_narrative"), ["category"], "narrative_length")
    return q.select(
        "category", "n", F.col("q")[0].cast("int").alias("q25"), F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q75"),
    )


def approx_top_templates(spark: SparkSession, data_dir: str, phi: float = 0.0075) -> DataFrame:
    """Heavy hitters: clean narratives repeated on more than ``phi`` of all non-empty narratives."""
    rows, _ = scoped_of(spark, data_dir)
    narr = rows.where(F.col("has_narrative") & (F.col("narrative_clean") != ""))
    return ap.heavy_hitters(narr, "narrative_clean", phi)
