"""How complaints end: response mixes, relief, timeliness and per-company scorecards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.functions import map_code, relief_code, text_key
from complaintlens.operators import duplicates as dup
from complaintlens.operators import outcomes as oc
from complaintlens.operators.prepare import apply_filters
from complaintlens.plans.common import SCOPED_SQL, scoped_of
from complaintlens.sources.code_lists import Rules


def with_outcomes(df: DataFrame, rules: Rules) -> DataFrame:
    """Adds the ``outcome3``, ``outcome4`` and ``relief3`` recodes and the bureau short name."""
    return df.withColumns(
        {
            "outcome3": map_code("company_response", rules.outcome3),
            "outcome4": map_code("company_response", rules.outcome4),
            "relief3": relief_code("company_response", rules.relief3),
            "bureau": map_code("company", rules.bureaus),
        }
    )


def _rows(spark: SparkSession, data_dir: str, categories: list[str] | None = None) -> DataFrame:
    rows, rules = scoped_of(spark, data_dir, categories=categories)
    return with_outcomes(rows, rules)


def outcome_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each company response within each category."""
    m = oc.outcome_mix(_rows(spark, data_dir), ["category"], "company_response")
    return m.select("category", "company_response", F.col("n").cast("bigint"), "share")


def _mix_sql(by: str, outcome: str, source: str = "rows", where: str = "TRUE") -> str:
    return f""",
g AS (SELECT {by} AS k, {outcome} AS o, count(*) AS n FROM {source}
      WHERE {by} IS NOT NULL AND {outcome} IS NOT NULL AND {where} GROUP BY 1, 2)
SELECT k AS {by.split('.')[-1]}, o AS {outcome.split('.')[-1]}, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY k) AS share FROM g
"""


OUTCOME_MIX_BY_CATEGORY_SQL = SCOPED_SQL + _mix_sql("category", "company_response")


def outcome_mix_by_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each company response for complaints with and without a narrative."""
    m = oc.outcome_mix(_rows(spark, data_dir), ["has_narrative"], "company_response")
    return m.select("has_narrative", "company_response", F.col("n").cast("bigint"), "share")


OUTCOME_MIX_BY_NARRATIVE_SQL = SCOPED_SQL + _mix_sql("has_narrative", "company_response")


def relief_mix_by_category(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = (),
    years: tuple[int, int] | None = None,
    companies: Sequence[str] = (),
) -> DataFrame:
    """Dashboard view: monetary, non-monetary, no relief and other outcomes within each category."""
    m = oc.outcome_mix(apply_filters(_rows(spark, data_dir), categories, years, companies), ["category"], "relief3")
    return m.select("category", "relief3", F.col("n").cast("bigint"), "share")


RELIEF_MIX_BY_CATEGORY_SQL = SCOPED_SQL + """,
rr AS (SELECT category, CASE WHEN company_response IS NULL THEN NULL
         ELSE coalesce((SELECT value FROM r3 WHERE r3.code = rows.company_response), 'Other / in progress') END AS relief3
       FROM rows)""" + _mix_sql("category", "relief3", "rr")


def outcome_mix_by_bureau(spark: SparkSession, data_dir: str, category: str = "Credit reporting") -> DataFrame:
    """Within one category, the three-way outcome mix of each credit bureau."""
    m = oc.outcome_mix(_rows(spark, data_dir, [category]), ["bureau"], "outcome3")
    return m.select("bureau", "outcome3", F.col("n").cast("bigint"), "share")


OUTCOME_MIX_BY_BUREAU_SQL = SCOPED_SQL + """,
bo AS (SELECT bureau.value AS bureau, o3.value AS outcome3 FROM rows
       LEFT JOIN bureau ON rows.company = bureau.code LEFT JOIN o3 ON rows.company_response = o3.code
       WHERE category = 'Credit reporting')""" + _mix_sql("bureau", "outcome3", "bo")


def timeliness_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timely and late response rates per category and overall, over answered complaints."""
    return oc.timeliness(_rows(spark, data_dir))


TIMELINESS_BY_CATEGORY_SQL = SCOPED_SQL + """,
a AS (SELECT category, timely_response AS t FROM rows WHERE timely_response IN ('Yes', 'No')),
g AS (SELECT coalesce(category, 'All') AS category, count(*) AS answered,
        count(*) FILTER (WHERE t = 'Yes') AS timely, count(*) FILTER (WHERE t = 'No') AS late
      FROM a GROUP BY ROLLUP (category))
SELECT category, CAST(answered AS BIGINT) AS answered, CAST(timely AS BIGINT) AS timely, CAST(late AS BIGINT) AS late,
  100.0 * timely / answered AS timely_pct, 100.0 * late / answered AS late_pct FROM g
"""


def dashboard_timeliness(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = (),
    years: tuple[int, int] | None = None,
    companies: Sequence[str] = (),
) -> DataFrame:
    """Share answered on time per category and overall, a missing answer counting as not timely."""
    return oc.timely_share(apply_filters(_rows(spark, data_dir), categories, years, companies))


DASHBOARD_TIMELINESS_SQL = SCOPED_SQL + """,
g AS (SELECT coalesce(category, 'All') AS category, count(*) AS n,
        count(*) FILTER (WHERE timely_response = 'Yes') AS timely
      FROM rows GROUP BY ROLLUP (category))
SELECT category, CAST(n AS BIGINT) AS rows, CAST(timely AS BIGINT) AS timely, timely / n AS timely_rate FROM g
"""


def templated_outcome_rows(rows: DataFrame, category: str = "Credit reporting", keep: tuple[str, ...] = ()) -> DataFrame:
    """Narratives of one category flagged Templated or Unique by copies within the category.

    The category filter comes before copies are counted; rows with a null id are dropped
    after counting; empty clean texts count as a text. Columns to ``keep`` stay beside the outcomes.
    """
    narr = rows.where((F.col("category") == category) & F.col("has_narrative"))
    flagged = dup.flag_templated(narr)
    return flagged.where(F.col("id").isNotNull()).select(
        F.col("id").alias("complaint_id"),
        F.when(F.col("mult") >= 2, "Templated").otherwise("Unique").alias("group_label"),
        "outcome3",
        "outcome4",
        *keep,
    )


def templated_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit reporting narratives flagged templated or unique, with three- and four-way outcomes."""
    return templated_outcome_rows(_rows(spark, data_dir, ["Credit reporting"]))


TEMPLATED_ROWS_CTE = """,
cr AS (SELECT id, company_response, count(*) OVER (PARTITION BY narrative_clean) AS mult
       FROM narr WHERE category = 'Credit reporting'),
t AS (SELECT id AS complaint_id, CASE WHEN mult >= 2 THEN 'Templated' ELSE 'Unique' END AS group_label,
        (SELECT value FROM o3 WHERE o3.code = cr.company_response) AS outcome3,
        (SELECT value FROM o4 WHERE o4.code = cr.company_response) AS outcome4
      FROM cr WHERE id IS NOT NULL)
"""

TEMPLATED_OUTCOMES_SQL = SCOPED_SQL + TEMPLATED_ROWS_CTE + "SELECT * FROM t\n"


def outcome_mix_by_templated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way outcome mix of templated against unique credit reporting narratives."""
    m = oc.outcome_mix(templated_outcome_rows(_rows(spark, data_dir, ["Credit reporting"])), ["group_label"], "outcome3")
    return m.select("group_label", "outcome3", F.col("n").cast("bigint"), "share")


OUTCOME_MIX_BY_TEMPLATED_SQL = SCOPED_SQL + TEMPLATED_ROWS_CTE + _mix_sql("group_label", "outcome3", "t")


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: volume, narrative share, templated share of narratives, timely and relief rates."""
    rows = _rows(spark, data_dir).where(F.col("company").isNotNull())
    base = rows.groupBy("company").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("has_narrative").alias("_narr"),
        F.count_if(F.col("timely_response") == "Yes").alias("_yes"),
        F.count_if(F.col("timely_response").isin("Yes", "No")).alias("_answered"),
        F.count_if(F.col("outcome3").isin("Monetary relief", "Non-monetary relief")).alias("_relief"),
        F.count(F.col("outcome3")).alias("_outcomes"),
    )
    # Templated copies are counted over every company: per (text, company) counts, summed per text.
    narr = rows.where(F.col("has_narrative") & (F.col("narrative_clean") != "")).withColumn(
        "_k", text_key("narrative_clean")
    )
    per = narr.groupBy("_k", "company").agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("_total", F.sum("n").over(Window.partitionBy("_k")))
    templ = per.groupBy("company").agg(
        F.sum("n").alias("_nonempty"), F.sum(F.when(F.col("_total") >= 2, F.col("n")).otherwise(0)).alias("_templ")
    )
    j = base.join(templ, "company", "left")

    def ratio(a: str, b: str):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    return j.select(
        "company",
        F.col("rows").cast("bigint"),
        ratio("_narr", "rows").alias("narrative_share"),
        ratio("_templ", "_nonempty").alias("templated_share"),
        ratio("_yes", "_answered").alias("timely_rate"),
        ratio("_relief", "_outcomes").alias("relief_rate"),
    )


COMPANY_SCORECARD_SQL = SCOPED_SQL + """,
ne AS (SELECT company, narrative_clean FROM narr WHERE narrative_clean <> '' AND company IS NOT NULL),
m AS (SELECT narrative_clean, count(*) AS mult FROM ne GROUP BY 1),
t AS (SELECT company, count(*) AS nonempty, count(*) FILTER (WHERE mult >= 2) AS templ FROM ne JOIN m USING (narrative_clean) GROUP BY 1),
b AS (SELECT company, count(*) AS n, count(*) FILTER (WHERE has_narrative) AS narr_n,
        count(*) FILTER (WHERE timely_response = 'Yes') AS yes,
        count(*) FILTER (WHERE timely_response IN ('Yes', 'No')) AS answered,
        count(*) FILTER (WHERE o3.value IN ('Monetary relief', 'Non-monetary relief')) AS relief,
        count(o3.value) AS outcomes
      FROM rows LEFT JOIN o3 ON rows.company_response = o3.code WHERE company IS NOT NULL GROUP BY 1)
SELECT b.company, CAST(n AS BIGINT) AS rows,
  CASE WHEN n > 0 THEN narr_n / n END AS narrative_share,
  CASE WHEN nonempty > 0 THEN templ / nonempty END AS templated_share,
  CASE WHEN answered > 0 THEN yes / answered END AS timely_rate,
  CASE WHEN outcomes > 0 THEN relief / outcomes END AS relief_rate
FROM b LEFT JOIN t ON b.company = t.company
"""


def bureau_response_mix_trend(spark: SparkSession, data_dir: str, category: str = "Credit reporting") -> DataFrame:
    """Yearly three-way outcome mix of each credit bureau within one category (dated rows)."""
    rows = _rows(spark, data_dir, [category]).where(F.col("year").isNotNull())
    m = oc.outcome_mix(rows, ["bureau", "year"], "outcome3")
    return m.select("bureau", "year", "outcome3", F.col("n").cast("bigint"), "share")


BUREAU_RESPONSE_MIX_TREND_SQL = SCOPED_SQL + """,
g AS (SELECT bureau.value AS bureau, year, o3.value AS outcome3, count(*) AS n FROM rows
      JOIN bureau ON rows.company = bureau.code JOIN o3 ON rows.company_response = o3.code
      WHERE category = 'Credit reporting' AND year IS NOT NULL GROUP BY 1, 2, 3)
SELECT bureau, year, outcome3, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY bureau, year) AS share FROM g
"""
