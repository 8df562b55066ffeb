"""Outcome recodes, outcome mixes and response timeliness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def outcome_mix(df: DataFrame, by: Sequence[str], outcome: str) -> DataFrame:
    """Share of each non-null outcome within each group of ``by`` (groups with a null key drop)."""
    keys = [*by, outcome]
    cond = None
    for c in keys:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    g = df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return g.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(*by)))


def timeliness(df: DataFrame, by: str = "category", total_label: str = "All") -> DataFrame:
    """Timely and late rates over answered rows (``Yes`` / ``No``), per group and overall."""
    answered = df.where(F.col("timely_response").isin("Yes", "No"))
    g = answered.rollup(by).agg(
        F.count(F.lit(1)).alias("answered"),
        F.count_if(F.col("timely_response") == "Yes").alias("timely"),
        F.count_if(F.col("timely_response") == "No").alias("late"),
        F.grouping(by).alias("_g"),
    )
    return g.select(
        F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(F.col(by)).alias(by),
        F.col("answered").cast("bigint"),
        F.col("timely").cast("bigint"),
        F.col("late").cast("bigint"),
        (F.lit(100.0) * F.col("timely") / F.col("answered")).alias("timely_pct"),
        (F.lit(100.0) * F.col("late") / F.col("answered")).alias("late_pct"),
    )


def timely_share(df: DataFrame, by: str = "category", total_label: str = "All") -> DataFrame:
    """Share answered on time per group and overall; a missing answer counts as not timely."""
    g = df.rollup(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("timely_response") == "Yes", F.lit(False))).alias("timely"),
        F.grouping(by).alias("_g"),
    )
    return g.select(
        F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(F.col(by)).alias(by),
        F.col("rows").cast("bigint"),
        F.col("timely").cast("bigint"),
        (F.col("timely") / F.col("rows")).alias("timely_rate"),
    )
