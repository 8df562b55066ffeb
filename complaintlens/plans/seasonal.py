"""Seasonality of complaint volume: monthly series, STL components, factors and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlens.operators import seasonal as ss
from complaintlens.plans.common import SCOPED_SQL, scoped_of

SERIES_START = "2013-01-01"
SERIES_END = "2026-06-01"


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly complaint counts per category from January 2013, with their natural logarithm."""
    rows, _ = scoped_of(spark, data_dir)
    return ss.monthly_series(rows, ["category"], SERIES_START, SERIES_END).select("category", "month", "n", "log_n")


MONTHLY_SERIES_SQL = SCOPED_SQL + """
SELECT category, CAST(date_trunc('month', received) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n, ln(count(*)) AS log_n
FROM rows WHERE received IS NOT NULL AND date_trunc('month', received) BETWEEN DATE '2013-01-01' AND DATE '2026-06-01'
GROUP BY 1, 2
"""


def _components(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = scoped_of(spark, data_dir)
    series = ss.monthly_series(rows, ["category"], SERIES_START, SERIES_END)
    return ss.decompose(series, ["category"])


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's monthly log counts split into trend, season and remainder (robust STL)."""
    return _components(spark, data_dir).select(
        "category", "month", "x", "trend", "seasonal", "resid", "trend_count", "seasonal_pct", "resid_pct"
    )


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average seasonal factor per category and calendar month, with its percentage effect."""
    return ss.seasonal_factors(_components(spark, data_dir), ["category"]).select(
        "category", "month", "factor", "effect_pct"
    )


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: total trend growth over the series and the seasonal peak-to-trough swing."""
    comp = _components(spark, data_dir)
    return ss.trend_summary(comp, ss.seasonal_factors(comp, ["category"]), ["category"]).select(
        "category", "growth", "swing_pct"
    )
