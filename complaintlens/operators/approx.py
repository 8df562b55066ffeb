"""Cheap sketches: distinct counts, quantiles and heavy hitters.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1% relative standard
  error: a few kilobytes of state per group instead of a shuffle of every distinct value.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``).
* Heavy hitters (values above a share ``phi`` of all rows) are proposed by a frequent-items summary
  with a fixed number of counters. Tasks fill one each, groups of tasks merge theirs, and the last
  merge names a few hundred candidates at most, however many rows and tasks there are. The
  candidates are then counted exactly, so the summary's error decides nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.functions import text_key


def distinct_estimate(df: DataFrame, by: list[str], col: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct ``col`` per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(col, rsd).cast("bigint").alias("distinct"),
    )


def quantile_estimate(df: DataFrame, by: list[str], col: str, probs=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (rank error about 1/accuracy) per group."""
    q = F.percentile_approx(col, list(probs), accuracy)
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))


def heavy_hitters(df: DataFrame, text: str, phi: float = 0.0075, tasks_per_merge: int = 100) -> DataFrame:
    """Values of ``text`` held by more than ``phi`` of the rows, with their exact counts as ``est_count``.

    Null values count as rows but are never returned. The summary's counts are off by less than a
    sixth of ``phi`` of the rows, so the ``2 / phi`` most frequent values in it include every value sought.
    """
    counters = math.ceil(16 / phi)
    keyed = df.select(F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    summaries = (
        keyed.withColumn("_merge", F.floor(F.spark_partition_id() / tasks_per_merge))
        .groupBy("_merge")
        .agg(F.expr(f"approx_top_k_accumulate(_hash, {counters})").alias("summary"), F.count("*").alias("rows"))
    )
    merged = summaries.agg(F.expr(f"approx_top_k_combine(summary, {counters})").alias("summary"), F.sum("rows").alias("rows"))
    candidates = merged.where("rows > 0").select("rows", F.explode(F.expr(f"approx_top_k_estimate(summary, {math.ceil(2 / phi)})")).alias("top"))
    counted = (
        keyed.where("_text IS NOT NULL")
        .join(F.broadcast(candidates.select(F.col("top.item").alias("_hash"), "rows")), "_hash")
        .groupBy(text_key("_text").alias("_k"))
        .agg(F.count("*").alias("est_count"), F.max("rows").alias("rows"), F.collect_set("_text").alias("texts"))
    )
    return counted.where(F.col("est_count") > phi * F.col("rows")).select(F.col("texts")[0].alias(text), "est_count")
