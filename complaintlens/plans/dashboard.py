"""Dashboard answers: all charts of a filter in one pass, and headline figures from stored summaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.functions import text_key
from complaintlens.plans.common import SCOPED_SQL, output_dir, scoped_of
from complaintlens.plans.outcomes import with_outcomes
from complaintlens.sources.code_lists import Rules
from complaintlens.sources.tables import write_table


@dataclass(frozen=True)
class Filter:
    """A named choice of categories, years (inclusive) and companies; an empty list means all."""

    name: str
    categories: Sequence[str]
    first_year: int
    last_year: int
    companies: Sequence[str] = ()

    def passes(self) -> Column:
        test = F.col("year").between(self.first_year, self.last_year)
        for column, values in (("category", self.categories), ("company", self.companies)):
            if values:
                test &= F.col(column).isin(list(values))
        return F.coalesce(test, F.lit(False))


def usual_filters(rules: Rules) -> list[Filter]:
    return [Filter("bureaus", (), 2012, 2025, tuple(rules.bureaus)), Filter("lending", ("Credit card", "Mortgage"), 2018, 2025)]


def chart_figures(rows: DataFrame, filters: Sequence[Filter], top: int = 15) -> DataFrame:
    """Every chart's figures for each filter, from one pass over in-scope rows with outcomes.

    Rows are first counted by all that any chart or filter asks for, and by their text; copies of a
    text are added up before rows are filtered. Grouping sets then give all charts together.
    """
    said = F.col("has_narrative") & (F.col("narrative_clean") != "")
    # Rows without a text are spread over tasks by their month and company.
    key = F.when(said, text_key("narrative_clean")).otherwise(F.encode(F.concat_ws("|", F.lit("none"), "year_month", "company"), "UTF-8"))
    fine = rows.groupBy(key.alias("key"), said.alias("said"), "year", "year_month", "category", "company", "relief3").agg(
        F.count("*").alias("n"), F.count_if(F.col("timely_response") == "Yes").alias("timely")
    )
    fine = fine.withColumn("copies", F.sum("n").over(Window.partitionBy("key")))
    chosen = F.array_compact(F.array(*[F.when(f.passes(), F.lit(f.name)) for f in filters]))
    cells = fine.withColumn("filter_name", F.explode(chosen)).withColumn("texts", F.when(F.col("said"), F.col("n")).otherwise(0))
    cells = cells.withColumn("templated", F.when(F.col("copies") >= 2, F.col("texts")).otherwise(0))

    name, category = F.col("filter_name"), F.col("category")
    sets = [[name, category, F.col("year")], [name, category, F.col("year_month")], [name, F.col("company")], [name, category, F.col("relief3")], [name, category]]
    columns = ["category", "year", "year_month", "company", "relief3"]
    grouped = cells.groupingSets(sets, "filter_name", *columns).agg(
        *[F.grouping(c).alias(f"all_{c}") for c in columns], *[F.sum(c).alias(c) for c in ("n", "timely", "texts", "templated")]
    )
    none = F.lit(None)
    row = lambda view, period=none, label=none, n="n", share=none: F.struct(
        F.lit(view).alias("view"), period.cast("string").alias("period"), label.cast("string").alias("label"), F.col(n).cast("bigint").alias("n"), share.cast("double").alias("share")
    )
    year = F.col("year")
    charts = (
        F.when(F.col("all_year") == 0, F.array(row("yearly", year), row("templated", year, n="texts", share=F.try_divide("templated", "texts"))))
        .when(F.col("all_year_month") == 0, F.array(row("monthly", F.col("year_month"))))
        .when(F.col("all_company") == 0, F.array(row("companies", label=F.col("company"))))
        .when(F.col("all_relief3") == 0, F.array(row("relief", label=F.col("relief3"))))
        .otherwise(F.array(row("timely", share=F.col("timely") / F.col("n"))))
    )
    figures = grouped.select("filter_name", "category", F.explode(charts).alias("c")).select("filter_name", "category", "c.*")
    figures = figures.where("n > 0 AND NOT (view IN ('companies', 'relief') AND label IS NULL)")
    rank = F.row_number().over(Window.partitionBy("filter_name", "view").orderBy(F.desc("n"), "label", "category", "period"))
    of_category = F.col("n") / F.sum("n").over(Window.partitionBy("filter_name", "view", "category"))
    ranked = figures.withColumn("rank", rank).withColumn("share", F.when(F.col("view") == "relief", of_category).otherwise(F.col("share")))
    return ranked.where((F.col("view") != "companies") | (F.col("rank") <= top)).select("filter_name", "view", "category", "period", "label", "n", "share")


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All charts of the dashboard for its usual filters, as one table."""
    rows, rules = scoped_of(spark, data_dir)
    return chart_figures(with_outcomes(rows, rules), usual_filters(rules))


DASHBOARD_REPORT_SQL = SCOPED_SQL + """,
m AS (SELECT narrative_clean AS c, count(*) AS mult FROM narr WHERE narrative_clean <> '' GROUP BY 1),
k AS (SELECT rows.*, m.mult, CASE WHEN company_response IS NULL THEN NULL ELSE coalesce(r3.value, 'Other / in progress') END AS relief
      FROM rows LEFT JOIN r3 ON r3.code = company_response LEFT JOIN m ON has_narrative AND m.c = narrative_clean),
f AS (SELECT 'bureaus' AS filter_name, * FROM k WHERE year BETWEEN 2012 AND 2025 AND company IN (SELECT code FROM bureau)
      UNION ALL SELECT 'lending', * FROM k WHERE year BETWEEN 2018 AND 2025 AND category IN ('Credit card', 'Mortgage')),
top AS (SELECT filter_name, company, count(*) AS n, row_number() OVER (PARTITION BY filter_name ORDER BY count(*) DESC, company) AS r
        FROM f WHERE company IS NOT NULL GROUP BY 1, 2)
SELECT filter_name, 'yearly' AS view, category, CAST(year AS VARCHAR) AS period, NULL AS label, count(*) AS n, CAST(NULL AS DOUBLE) AS share FROM f GROUP BY ALL
UNION ALL SELECT filter_name, 'monthly', category, year_month, NULL, count(*), NULL FROM f GROUP BY ALL
UNION ALL SELECT filter_name, 'companies', NULL, NULL, company, n, NULL FROM top WHERE r <= 15
UNION ALL SELECT filter_name, 'relief', category, NULL, relief, count(*), count(*) / sum(count(*)) OVER (PARTITION BY filter_name, category) FROM f WHERE relief IS NOT NULL GROUP BY filter_name, category, relief
UNION ALL SELECT filter_name, 'timely', category, NULL, NULL, count(*), avg(CASE WHEN timely_response = 'Yes' THEN 1.0 ELSE 0.0 END) FROM f GROUP BY filter_name, category
UNION ALL SELECT filter_name, 'templated', category, CAST(year AS VARCHAR), NULL, count(*), avg(CASE WHEN mult >= 2 THEN 1.0 ELSE 0.0 END) FROM f WHERE mult IS NOT NULL GROUP BY filter_name, category, year
"""


def write_period_summaries(rows: DataFrame, path: str) -> str:
    """Store counts and sketches of in-scope rows per year and category, some kilobytes for each.

    The sketches tell distinct companies to within about 1 % and ranks of lengths to within 0.5 %.
    """
    summaries = rows.where(F.col("year").isNotNull()).groupBy("year", "category").agg(
        F.count("*").alias("total"),
        F.count_if("has_narrative").alias("narratives"),
        F.hll_sketch_agg("company", 14).alias("companies"),
        F.kll_sketch_agg_bigint(F.when(F.col("has_narrative"), F.col("narrative_length").cast("bigint")), 800).alias("lengths"),
    )
    return write_table(summaries, path)


def period_figures(summaries: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Headline figures of every span of years, per category and for all together (null), from stored summaries."""
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    spans = summaries.where(F.col("year").between(first_year, last_year)).withColumn("first_year", years).where("first_year <= year")
    spans = spans.withColumn("last_year", F.explode(F.sequence(F.col("year"), F.lit(last_year))))
    each = spans.withColumn("category", F.explode(F.array("category", F.lit(None).cast("string"))))
    found = each.groupBy("category", "first_year", "last_year").agg(
        F.sum("total").alias("total"),
        F.sum("narratives").alias("narratives"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("companies"),
        F.kll_merge_agg_bigint("lengths").alias("lengths"),
    )
    at = lambda q: F.when(F.col("narratives") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(q))).cast("int")
    return found.select("category", "first_year", "last_year", "total", "narratives", "companies", at(0.25).alias("q25"), at(0.5).alias("median"), at(0.75).alias("q75"))


def period_overview(spark: SparkSession, data_dir: str, first_year: int = 2012, last_year: int = 2025) -> DataFrame:
    """Write summaries per year and category, and answer every span of years from them alone."""
    rows, _ = scoped_of(spark, data_dir)
    path = write_period_summaries(rows, output_dir(spark, "period_summaries", data_dir))
    return period_figures(spark.read.parquet(path), first_year, last_year)
