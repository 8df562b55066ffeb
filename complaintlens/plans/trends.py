"""Volume, seasonality and ranking reports over in-scope complaints (duplicates included)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.functions import map_code
from complaintlens.operators import duplicates as dup
from complaintlens.operators import trends as tr
from complaintlens.operators.prepare import apply_filters
from complaintlens.plans.common import SCOPED_SQL, rules_of, scoped_of, subset_of

CATEGORY_COLUMNS = {
    "Credit reporting": "credit_reporting",
    "Debt collection": "debt_collection",
    "Mortgage": "mortgage",
    "Credit card": "credit_card",
}


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint count and share of all in-scope complaints per category."""
    rows, _ = scoped_of(spark, data_dir)
    return tr.category_share(rows).select("category", F.col("n").cast("bigint"), "share")


CATEGORY_SHARE_SQL = SCOPED_SQL + """
SELECT category, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share
FROM rows GROUP BY category
"""


def category_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope rows per year text (first four characters of the date as written) and category."""
    sub = subset_of(spark, data_dir).withColumn("year_text", F.substring("date_received", 1, 4))
    m = tr.volume_matrix(sub, "year_text", "category", CATEGORY_COLUMNS, fill=0)
    return m.select("year_text", *[F.col(c).cast("bigint") for c in CATEGORY_COLUMNS.values()])


CATEGORY_YEAR_MATRIX_SQL = SCOPED_SQL + """
SELECT substr(date_received, 1, 4) AS year_text,
  CAST(count(*) FILTER (WHERE category = 'Credit reporting') AS BIGINT) AS credit_reporting,
  CAST(count(*) FILTER (WHERE category = 'Debt collection') AS BIGINT) AS debt_collection,
  CAST(count(*) FILTER (WHERE category = 'Mortgage') AS BIGINT) AS mortgage,
  CAST(count(*) FILTER (WHERE category = 'Credit card') AS BIGINT) AS credit_card
FROM subset GROUP BY 1
"""


def volume_by_year(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = (),
    years: tuple[int, int] | None = None,
    companies: Sequence[str] = (),
) -> DataFrame:
    """Complaint volume per year and category (dated rows, observed groups only)."""
    rows, _ = scoped_of(spark, data_dir)
    return tr.volume_over_time(apply_filters(rows, categories, years, companies), ["year"]).select("year", "category", F.col("n").cast("bigint"))


VOLUME_BY_YEAR_SQL = SCOPED_SQL + """
SELECT year, category, CAST(count(*) AS BIGINT) AS n FROM rows WHERE year IS NOT NULL GROUP BY 1, 2
"""


def volume_by_month(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = (),
    years: tuple[int, int] | None = None,
    companies: Sequence[str] = (),
) -> DataFrame:
    """Complaint volume per calendar month and category (dated rows, observed groups only)."""
    rows, _ = scoped_of(spark, data_dir)
    return tr.volume_over_time(apply_filters(rows, categories, years, companies), ["year_month"]).select("year_month", "category", F.col("n").cast("bigint"))


VOLUME_BY_MONTH_SQL = SCOPED_SQL + """
SELECT year_month, category, CAST(count(*) AS BIGINT) AS n FROM rows WHERE year_month IS NOT NULL GROUP BY 1, 2
"""


def month_share_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's complaints as a fraction of its year's total, per category."""
    rows, _ = scoped_of(spark, data_dir)
    return tr.month_share_of_year(rows).select(
        "year", "month", "category", F.col("n").cast("bigint"), F.col("year_total").cast("bigint"), "frac"
    )


MONTH_SHARE_OF_YEAR_SQL = SCOPED_SQL + """,
g AS (SELECT year, month, category, count(*) AS n FROM rows WHERE year IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month, category, CAST(n AS BIGINT) AS n,
  CAST(sum(n) OVER (PARTITION BY year, category) AS BIGINT) AS year_total,
  n / sum(n) OVER (PARTITION BY year, category) AS frac
FROM g
"""


def month_profile(spark: SparkSession, data_dir: str, years: tuple[int, int] = (2012, 2025)) -> DataFrame:
    """Seasonal profile: per category and month, mean share of the year over complete years."""
    rows, _ = scoped_of(spark, data_dir)
    return tr.month_profile(rows, years).select("category", "month", "pct", "years_used")


MONTH_PROFILE_SQL = SCOPED_SQL + """,
g AS (SELECT year, month, category, count(*) AS n FROM rows WHERE year BETWEEN 2012 AND 2025 GROUP BY 1, 2, 3),
f AS (SELECT *, n / sum(n) OVER (PARTITION BY year, category) AS frac FROM g)
SELECT category, month, 100.0 * avg(frac) AS pct, CAST(count(*) AS BIGINT) AS years_used FROM f GROUP BY 1, 2
"""


def year_month_matrix(
    spark: SparkSession, data_dir: str, category: str = "Credit reporting", years: tuple[int, int] = (2012, 2026)
) -> DataFrame:
    """One category's complaints as a year x month grid; every year shown, empty months null."""
    rows, _ = scoped_of(spark, data_dir, categories=[category])
    cols = ["year", "m01", "m02", "m03", "m04", "m05", "m06", "m07", "m08", "m09", "m10", "m11", "m12"]
    m = tr.year_month_matrix(spark, rows, years)
    return m.select("year", *[F.col(c).cast("bigint") for c in cols[1:]])


YEAR_MONTH_MATRIX_SQL = SCOPED_SQL + """,
g AS (SELECT year, month, count(*) AS n FROM rows WHERE category = 'Credit reporting' AND year BETWEEN 2012 AND 2026 GROUP BY 1, 2),
y AS (SELECT CAST(range AS INT) AS year FROM range(2012, 2027))
SELECT y.year,
""" + ",\n".join(
    f"  CAST(max(CASE WHEN month = {m} THEN n END) AS BIGINT) AS m{m:02d}" for m in range(1, 13)
) + """
FROM y LEFT JOIN g ON y.year = g.year GROUP BY y.year
"""


def top_companies(
    spark: SparkSession,
    data_dir: str,
    n: int = 15,
    categories: Sequence[str] = (),
    years: tuple[int, int] | None = None,
    companies: Sequence[str] = (),
) -> DataFrame:
    """The companies with the most in-scope complaints, flagged when they are a credit bureau."""
    rows, rules = scoped_of(spark, data_dir)
    return tr.top_companies(apply_filters(rows, categories, years, companies), list(rules.bureaus), n).select(
        "rank", "company", F.col("n").cast("bigint"), "is_bureau"
    )


TOP_COMPANIES_SQL = SCOPED_SQL + """,
c AS (SELECT company, count(*) AS n FROM rows WHERE company IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, company) AS INT) AS rank, company, CAST(n AS BIGINT) AS n FROM c)
SELECT rank, company, n, company IN (SELECT code FROM bureau) AS is_bureau FROM r WHERE rank <= 15
"""


def top_companies_per_category(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The companies with the most complaints within each category."""
    rows, _ = scoped_of(spark, data_dir)
    return tr.top_per_group(rows, "category", "company", n).select(
        "category", "rank", "company", F.col("n").cast("bigint")
    )


TOP_COMPANIES_PER_CATEGORY_SQL = SCOPED_SQL + """,
c AS (SELECT category, company, count(*) AS n FROM rows WHERE company IS NOT NULL GROUP BY 1, 2),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY n DESC, company) AS INT) AS rank, company, CAST(n AS BIGINT) AS n FROM c)
SELECT * FROM r WHERE rank <= 5
"""


def bureau_volume_trend(
    spark: SparkSession, data_dir: str, category: str = "Credit reporting", years: tuple[int, int] = (2018, 2025)
) -> DataFrame:
    """Yearly complaints of each credit bureau within one category, with share of the year."""
    rules = rules_of(spark, data_dir)
    rows, _ = scoped_of(spark, data_dir, categories=[category], companies=list(rules.bureaus))
    f = apply_filters(rows, [category], years, list(rules.bureaus)).withColumn(
        "bureau", map_code("company", rules.bureaus)
    )
    g = tr.volume_over_time(f, ["year"], ["bureau"])
    return g.select(
        "year",
        "bureau",
        F.col("n").cast("bigint"),
        (F.col("n") / F.sum("n").over(Window.partitionBy("year"))).alias("share"),
    )


BUREAU_VOLUME_TREND_SQL = SCOPED_SQL + """,
g AS (SELECT year, bureau.value AS bureau, count(*) AS n FROM rows JOIN bureau ON rows.company = bureau.code
      WHERE category = 'Credit reporting' AND year BETWEEN 2018 AND 2025 GROUP BY 1, 2)
SELECT year, bureau, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY year) AS share FROM g
"""


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    categories: tuple[str, ...] = ("Credit reporting", "Debt collection", "Mortgage", "Credit card"),
    years: tuple[int, int] = (2012, 2025),
    companies: tuple[str, ...] | None = None,
) -> DataFrame:
    """Headline figures for a dashboard filter (default: the three bureaus, 2012-2025)."""
    rows, rules = scoped_of(spark, data_dir)
    comp = list(rules.bureaus) if companies is None else list(companies)
    keep = F.col("year").between(*years)
    if categories:
        keep = keep & F.col("category").isin(list(categories))
    if comp:
        keep = keep & F.col("company").isin(comp)
    return tr.overview(rows, keep)


DASHBOARD_OVERVIEW_SQL = SCOPED_SQL + """,
f AS (SELECT *, coalesce(year BETWEEN 2012 AND 2025 AND company IN (SELECT code FROM bureau), false) AS k FROM rows)
SELECT CAST(count(*) FILTER (WHERE k) AS BIGINT) AS total,
  count(*) FILTER (WHERE k AND has_narrative) / nullif(count(*) FILTER (WHERE k), 0) AS narrative_share,
  CAST(count(DISTINCT company) FILTER (WHERE k) AS BIGINT) AS companies,
  CAST(min(year) FILTER (WHERE k) AS INT) AS first_year,
  CAST(max(year) FILTER (WHERE k) AS INT) AS last_year,
  CAST(count(*) AS BIGINT) AS all_rows
FROM f
"""


def response_distribution(spark: SparkSession, data_dir: str, missing_label: str = "(missing)") -> DataFrame:
    """Count of in-scope complaints per company response; a missing response is its own label."""
    rows, _ = scoped_of(spark, data_dir)
    return (
        rows.groupBy(F.coalesce(F.col("company_response"), F.lit(missing_label)).alias("company_response"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


RESPONSE_DISTRIBUTION_SQL = SCOPED_SQL + """
SELECT coalesce(company_response, '(missing)') AS company_response, CAST(count(*) AS BIGINT) AS n FROM rows GROUP BY 1
"""


def bureau_templated_share(spark: SparkSession, data_dir: str, before_year: int = 2026) -> DataFrame:
    """Share of templated narratives per credit bureau and year, before the partial year."""
    rows, rules = scoped_of(spark, data_dir)
    cube = dup.templated_cube(rows.where("has_narrative"), dims=("year", "company"))
    cube = cube.where(F.col("company").isin(list(rules.bureaus))).withColumn(
        "bureau", map_code("company", rules.bureaus)
    )
    return dup.templated_share(cube, by=("bureau", "year"), before_year=before_year).select(
        "bureau", "year", "narr", "templated", "share"
    )


BUREAU_TEMPLATED_SHARE_SQL = SCOPED_SQL + """,
ne AS (SELECT * FROM narr WHERE narrative_clean <> ''),
m AS (SELECT narrative_clean, count(*) AS mult FROM ne GROUP BY 1)
SELECT bureau.value AS bureau, year, CAST(count(*) AS BIGINT) AS narr,
  CAST(count(*) FILTER (WHERE mult >= 2) AS BIGINT) AS templated,
  count(*) FILTER (WHERE mult >= 2) / count(*) AS share
FROM ne JOIN m USING (narrative_clean) JOIN bureau ON ne.company = bureau.code
WHERE year < 2026
GROUP BY 1, 2
"""


def narrative_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of complaints carrying a narrative per year and category (dated rows).

    This is the denominator behind every templated share: narratives only appear from 2015 on.
    """
    rows, _ = scoped_of(spark, data_dir)
    g = rows.where(F.col("year").isNotNull()).groupBy("year", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if("has_narrative").cast("bigint").alias("with_narrative"),
    )
    return g.withColumn("share", F.col("with_narrative") / F.col("rows"))


NARRATIVE_SHARE_BY_YEAR_SQL = SCOPED_SQL + """
SELECT year, category, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE has_narrative) AS BIGINT) AS with_narrative,
  count(*) FILTER (WHERE has_narrative) / count(*) AS share
FROM rows WHERE year IS NOT NULL GROUP BY 1, 2
"""


def response_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from receipt to sending to the company, per category and year.

    Over rows where both dates parse: count, mean and exact median of the lag in days, the
    share sent the same day, and rows sent before they were received (a data-quality flag).
    """
    rows, _ = scoped_of(spark, data_dir)
    lag = F.datediff(F.to_date("sent"), F.to_date("received"))
    r = rows.where(F.col("received").isNotNull() & F.col("sent").isNotNull()).withColumn("lag", lag)
    return r.groupBy("category", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("lag").alias("mean_days"),
        F.percentile(F.col("lag"), F.lit(0.5)).alias("median_days"),
        (F.count_if(F.col("lag") == 0) / F.count(F.lit(1))).alias("same_day_share"),
        F.count_if(F.col("lag") < 0).cast("bigint").alias("sent_before_received"),
    )


RESPONSE_LAG_SQL = SCOPED_SQL + """,
l AS (SELECT category, year, datediff('day', CAST(received AS DATE), CAST(sent AS DATE)) AS lag FROM rows
      WHERE received IS NOT NULL AND sent IS NOT NULL)
SELECT category, year, CAST(count(*) AS BIGINT) AS n, avg(lag) AS mean_days, quantile_cont(lag, 0.5) AS median_days,
  count(*) FILTER (WHERE lag = 0) / count(*) AS same_day_share, CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS sent_before_received
FROM l GROUP BY 1, 2
"""


def state_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per state, year and category; a missing state or year is a group of its own."""
    rows, _ = scoped_of(spark, data_dir)
    return rows.groupBy("state", "year", "category").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


STATE_VOLUME_SQL = SCOPED_SQL + """
SELECT state, year, category, CAST(count(*) AS BIGINT) AS n FROM rows GROUP BY 1, 2, 3
"""
