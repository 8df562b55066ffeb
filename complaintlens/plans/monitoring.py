"""Watching for change: new issues, company surges, closed cases, doubtful labels and sums claimed.

Every report counts first and compares afterwards, so windows run over counts, never over
complaints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.functions import map_code, text_key
from complaintlens.plans.common import SCOPED_SQL, scoped_of

#: A masked sum such as {$1,234.50}; the group is the number as written.
AMOUNT_PATTERN = r"\{\$([0-9][0-9,]*(?:\.[0-9]+)?)\}"


def issue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issue's share of its category's complaints per year, and the change from the year before.

    An issue without complaints in the year before had a share of 0 then; where the whole category
    had none, the earlier share and the change are null.
    """
    rows, _ = scoped_of(spark, data_dir)
    counts = rows.where("year IS NOT NULL").groupBy("category", "issue", "year").agg(F.count("*").alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("category", "year")))
    year_before = lambda *by: Window.partitionBy(*by).orderBy("year").rangeBetween(-1, -1)
    previous = F.coalesce(F.max("share").over(year_before("category", "issue")), F.when(F.count("*").over(year_before("category")) > 0, 0.0))
    return shares.withColumn("previous_share", previous).withColumn("change", F.col("share") - F.col("previous_share")).select(
        "category", "issue", "year", "n", "share", "previous_share", "change"
    )


ISSUE_TREND_SQL = SCOPED_SQL + """,
c AS (SELECT category, issue, year, count(*) AS n FROM rows WHERE year IS NOT NULL GROUP BY ALL),
t AS (SELECT category, year, sum(n) AS total FROM c GROUP BY ALL),
s AS (SELECT c.*, n / total AS share FROM c JOIN t USING (category, year)),
p AS (SELECT s.*, CASE WHEN t.total IS NOT NULL THEN coalesce(b.share, 0) END AS previous_share
      FROM s LEFT JOIN t ON t.category = s.category AND t.year = s.year - 1
      LEFT JOIN s b ON b.category = s.category AND b.issue IS NOT DISTINCT FROM s.issue AND b.year = s.year - 1)
SELECT category, issue, year, CAST(n AS BIGINT) AS n, share, previous_share, share - previous_share AS change FROM p
"""


def company_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's monthly complaints against its own average over the twelve months before.

    Months without complaints count as 0 in the average, also before a company's first one; the
    ratio is null where the average is 0.
    """
    rows, _ = scoped_of(spark, data_dir)
    month = F.trunc(F.to_date("received"), "month").alias("month")
    counts = rows.where("company IS NOT NULL AND received IS NOT NULL").groupBy("company", month).agg(F.count("*").alias("n"))
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("company").orderBy(number).rangeBetween(-12, -1)
    mean = F.coalesce(F.sum("n").over(before), F.lit(0)) / F.lit(12.0)
    return counts.withColumn("previous_mean", mean).withColumn("ratio", F.when(F.col("previous_mean") > 0, F.col("n") / F.col("previous_mean")))


COMPANY_SURGES_SQL = SCOPED_SQL + """,
c AS (SELECT company, CAST(date_trunc('month', received) AS DATE) AS month, count(*) AS n
      FROM rows WHERE company IS NOT NULL AND received IS NOT NULL GROUP BY ALL),
p AS (SELECT a.company, a.month, a.n, coalesce(sum(b.n), 0) / 12.0 AS previous_mean
      FROM c a LEFT JOIN c b ON a.company = b.company AND b.month < a.month AND b.month >= a.month - INTERVAL 12 MONTH GROUP BY ALL)
SELECT company, month, CAST(n AS BIGINT) AS n, CAST(previous_mean AS DOUBLE) AS previous_mean,
  CASE WHEN previous_mean > 0 THEN CAST(n / previous_mean AS DOUBLE) END AS ratio FROM p
"""


def response_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company response in the earlier export against the later one, per category.

    Counts complaint ids that both exports hold, each once; where an id's rows disagree, the
    greatest response and category stand for it.
    """
    earlier, _ = scoped_of(spark, data_dir)
    later, _ = scoped_of(spark, data_dir, "complaint_refresh")
    before = earlier.where("id IS NOT NULL").groupBy("id").agg(F.max("company_response").alias("earlier_response"))
    after = later.where("id IS NOT NULL").groupBy("id").agg(F.max("company_response").alias("later_response"), F.max("category").alias("category"))
    counts = before.join(after, "id").groupBy("category", "earlier_response", "later_response").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("category", "earlier_response")))


RESPONSE_TRANSITIONS_SQL = f"""WITH
earlier AS ({SCOPED_SQL} SELECT id, max(company_response) AS earlier_response FROM rows WHERE id IS NOT NULL GROUP BY id),
later AS ({SCOPED_SQL.replace("FROM complaints", "FROM complaint_refresh")}
  SELECT id, max(company_response) AS later_response, max(category) AS category FROM rows WHERE id IS NOT NULL GROUP BY id)
SELECT category, earlier_response, later_response, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY category, earlier_response) AS share
FROM (SELECT category, earlier_response, later_response, count(*) AS n FROM earlier JOIN later USING (id) GROUP BY ALL)
"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal clean narratives filed under more than one category, with each category's copies.

    ``is_kept`` marks the category that the text has in the training corpus: that of the copy with
    the smallest complaint id.
    """
    rows, _ = scoped_of(spark, data_dir)
    counts = rows.where("has_narrative AND narrative_clean <> ''").groupBy("narrative_clean", "category").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    text = Window.partitionBy("key")
    first = F.row_number().over(text.orderBy(F.col("id").asc_nulls_last(), "category"))
    compared = counts.withColumn("key", text_key("narrative_clean")).withColumns({"is_kept": first == 1, "categories": F.count("*").over(text), "total": F.sum("n").over(text)})
    return compared.where("categories > 1").select("narrative_clean", "category", "n", (F.col("n") / F.col("total")).alias("share"), "is_kept")


LABEL_CONFLICTS_SQL = SCOPED_SQL + """,
c AS (SELECT narrative_clean, category, count(*) AS n FROM narr WHERE narrative_clean <> '' GROUP BY ALL),
k AS (SELECT narrative_clean, category AS kept FROM narr
      QUALIFY row_number() OVER (PARTITION BY narrative_clean ORDER BY id NULLS LAST, category) = 1)
SELECT narrative_clean, category, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY narrative_clean) AS share, category = kept AS is_kept
FROM c JOIN k USING (narrative_clean)
QUALIFY count(*) OVER (PARTITION BY narrative_clean) > 1
"""


def claimed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest dollar amount named in each narrative, with counts, mean and median per category and outcome.

    Equal amounts are counted before the exact median is taken, so its memory grows with the
    number of different amounts, not with complaints.
    """
    rows, rules = scoped_of(spark, data_dir)
    amounts = F.transform(F.regexp_extract_all("narrative", F.lit(AMOUNT_PATTERN), F.lit(1)), lambda x: F.replace(x, F.lit(","), F.lit("")).cast("double"))
    found = rows.select("category", map_code("company_response", rules.outcome3).alias("outcome3"), "has_narrative", F.array_max(amounts).alias("claim"))
    counts = found.where("outcome3 IS NOT NULL").groupBy("category", "outcome3", "claim").agg(F.count("*").alias("n"), F.count_if("has_narrative").alias("narratives"))
    claims = F.sum(F.when(F.col("claim").isNotNull(), F.col("n")).otherwise(0))
    return counts.groupBy("category", "outcome3").agg(
        F.sum("narratives").alias("narratives"),
        claims.alias("claims"),
        F.when(claims > 0, F.sum(F.col("claim") * F.col("n")) / claims).alias("mean_claim"),
        F.percentile("claim", 0.5, F.col("n")).alias("median_claim"),
    )


CLAIMED_AMOUNTS_SQL = SCOPED_SQL + f""",
a AS (SELECT category, o3.value AS outcome3, has_narrative,
        list_max(list_transform(regexp_extract_all(narrative, '{AMOUNT_PATTERN}', 1), lambda x: CAST(replace(x, ',', '') AS DOUBLE))) AS claim
      FROM rows JOIN o3 ON rows.company_response = o3.code WHERE o3.value IS NOT NULL)
SELECT category, outcome3, CAST(count(*) FILTER (WHERE has_narrative) AS BIGINT) AS narratives, CAST(count(claim) AS BIGINT) AS claims,
  avg(claim) AS mean_claim, median(claim) AS median_claim
FROM a GROUP BY ALL
"""
