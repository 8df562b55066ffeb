"""Volume, share and ranking operators for the trend reports and dashboard.

All of them aggregate first (partial aggregation on the map side) and only then apply window
functions, so windows run over small aggregated tables, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F




def category_share(df: DataFrame, by: str = "category") -> DataFrame:
    """Count and share of all rows per value of ``by``."""
    g = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    return g.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def volume_over_time(df: DataFrame, period: Sequence[str], by: Sequence[str] = ("category",)) -> DataFrame:
    """Rows per period and group; rows with a null period are left out; observed groups only."""
    p = list(period)
    cond = None
    for c in p:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond).groupBy(*p, *by).agg(F.count(F.lit(1)).alias("n"))


def volume_matrix(
    df: DataFrame, row: str, col: str, labels: Mapping[str, str], fill: int | None = 0
) -> DataFrame:
    """One row per ``row`` value, one count column per label of ``col``.

    ``labels`` maps each value of ``col`` to its output column name, and also fixes the pivot
    values, so Spark needs no extra job to find them. Empty cells are ``fill`` (or null).
    """
    values = list(labels)
    p = df.groupBy(row).pivot(col, values).agg(F.count(F.lit(1)))
    out = p.select(row, *[F.col(f"`{v}`").alias(labels[v]) for v in values])
    if fill is not None:
        out = out.fillna(fill, subset=[labels[v] for v in values])
    return out


def month_share_of_year(df: DataFrame, by: str = "category") -> DataFrame:
    """Each month's rows as a fraction of its year's rows, per group (dated rows only)."""
    g = volume_over_time(df, ["year", "month"], [by])
    g = g.withColumn("year_total", F.sum("n").over(Window.partitionBy("year", by)))
    return g.withColumn("frac", F.col("n") / F.col("year_total"))


def month_profile(df: DataFrame, years: tuple[int, int], by: str = "category") -> DataFrame:
    """Per group and calendar month: 100 x mean month share over the years where it has rows."""
    s = month_share_of_year(df.where(F.col("year").between(*years)), by)
    return s.groupBy(by, "month").agg(
        (F.lit(100.0) * F.avg("frac")).alias("pct"), F.count(F.lit(1)).cast("bigint").alias("years_used")
    )


def year_month_matrix(spark: SparkSession, df: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Year x month counts; every year of the range present; empty months null."""
    counts = df.where(F.col("year").between(*years)).groupBy("year").pivot("month", list(range(1, 13))).agg(
        F.count(F.lit(1))
    )
    counts = counts.select("year", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])
    grid = spark.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("year"))
    return grid.join(counts, "year", "left").select("year", *[f"m{m:02d}" for m in range(1, 13)])


def rank_by_count(counts: DataFrame, key: str, n: int | None, within: Sequence[str] = ()) -> DataFrame:
    """Adds ``rank`` by count descending, ties by ``key`` ascending; keeps ranks up to ``n``."""
    w = Window.partitionBy(*within).orderBy(F.desc("n"), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def top_companies(df: DataFrame, bureaus: Sequence[str], n: int | None = 15) -> DataFrame:
    """Non-null companies by rows (ties by name) with ``is_bureau``; ``n=None`` ranks all."""
    counts = df.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    if n is not None:
        counts = counts.orderBy(F.desc("n"), F.asc("company")).limit(n)
    ranked = rank_by_count(counts, "company", n)
    return ranked.withColumn("is_bureau", F.col("company").isin(list(bureaus)))


def top_per_group(df: DataFrame, group: str, key: str = "company", n: int = 5) -> DataFrame:
    """Top ``n`` non-null ``key`` values by rows within each ``group``."""
    counts = df.where(F.col(key).isNotNull()).groupBy(group, key).agg(F.count(F.lit(1)).alias("n"))
    return rank_by_count(counts, key, n, within=[group])


def overview(df: DataFrame, keep) -> DataFrame:
    """Headline figures for the rows matching ``keep`` against all rows, in one pass."""
    k = F.coalesce(keep, F.lit(False))
    total = F.count_if(k)
    return df.agg(
        total.cast("bigint").alias("total"),
        (F.count_if(k & F.col("has_narrative")) / F.nullif(total, F.lit(0))).alias("narrative_share"),
        F.count_distinct(F.when(k, F.col("company"))).cast("bigint").alias("companies"),
        F.min(F.when(k, F.col("year"))).cast("int").alias("first_year"),
        F.max(F.when(k, F.col("year"))).cast("int").alias("last_year"),
        F.count(F.lit(1)).cast("bigint").alias("all_rows"),
    )
