"""The stage jobs that write tables: subset, clean, narratives and the serving tables.

Every job writes with ``write_table`` (Spark's commit protocol: a stopped run leaves no
partial table, a rerun replaces it) under a folder named for its input, so rerunning a job
on the same export replaces its earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.functions import has_text
from complaintlens.operators import duplicates as dup
from complaintlens.operators import quality as q
from complaintlens.operators import trends as tr
from complaintlens.operators.prepare import (
    build_clean as clean_of,
    build_narratives as narratives_of,
    build_structured,
    enrich,
    select_in_scope,
)
from complaintlens.plans.common import SCOPED_SQL, export_of, output_dir, table_path, write_report
from complaintlens.plans.quality import MISSING_COLUMNS
from complaintlens.sources.code_lists import Rules, load_rules
from complaintlens.sources.csv_files import EXPORT_COLUMNS, line_audit, read_raw_csv, write_export_parts
from complaintlens.sources.tables import write_table

CATEGORY_COLUMNS = {
    "Credit reporting": "credit_reporting",
    "Debt collection": "debt_collection",
    "Mortgage": "mortgage",
    "Credit card": "credit_card",
}


def run_build_subset(
    spark: SparkSession, export: DataFrame, rules_path: str, out: str, report: bool = True
) -> DataFrame:
    """Stage two: in-scope rows with all 16 text fields and ``category``, written as Parquet."""
    rules = rules_of_path(spark, rules_path)
    subset = select_in_scope(export, rules)
    write_table(subset, out)
    written = spark.read.parquet(out)
    if report:
        with_text = enrich(written)
        write_report(q.narrative_coverage(spark, with_text, rules.category_labels), out, "rows per category")
        ym = written.withColumn("year_text", F.substring("date_received", 1, 4))
        write_report(tr.volume_matrix(ym, "year_text", "category", CATEGORY_COLUMNS), out, "category by year")
    return written


def rules_of_path(spark: SparkSession, rules_path: str) -> Rules:
    return load_rules(spark, rules_path)


def build_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two over an export folder: read every field as text, scope, write the subset."""
    out = output_dir(spark, "subset", data_dir)
    return run_build_subset(spark, export_of(spark, data_dir), table_path(data_dir, "code_lists"), out)


def build_subset_from_csv(spark: SparkSession, csv_path: str, rules_path: str, out: str) -> DataFrame:
    """Stage two over a raw CSV export (quoted multi-line fields, doubled quotes)."""
    rules = rules_of_path(spark, rules_path)
    export = read_raw_csv(spark, csv_path, na_values=rules.na_tokens)
    return run_build_subset(spark, export, rules_path, out)


BUILD_SUBSET_SQL = SCOPED_SQL + "SELECT " + ", ".join(EXPORT_COLUMNS) + ", category FROM subset\n"

WITH_NARRATIVE = "With narrative"
#: Rows of the full public export, per category and with a narrative.
EXPECTED_COUNTS = {
    "Credit reporting": 13_151_288,
    "Debt collection": 1_144_634,
    "Mortgage": 453_550,
    "Credit card": 511_321,
    WITH_NARRATIVE: 3_307_528,
}


def subset_count_check(spark: SparkSession, data_dir: str, expected: Mapping[str, int] = EXPECTED_COUNTS) -> DataFrame:
    """Expected against actual in-scope rows: per category, with a narrative and in total.

    Whether every item matches is written as a report beside the result. A mismatch removes no row.
    """
    subset = select_in_scope(export_of(spark, data_dir), rules_of_path(spark, table_path(data_dir, "code_lists")))
    counts = subset.groupBy("category").agg(F.count("*").alias("n"), F.count_if(has_text("narrative")).alias("with_text"))
    items = F.array(
        F.struct(F.col("category").alias("item"), "n"),
        F.struct(F.lit(WITH_NARRATIVE).alias("item"), F.col("with_text").alias("n")),
        F.struct(F.lit("Total").alias("item"), "n"),
    )
    actual = counts.select(F.inline(items)).groupBy("item").agg(F.sum("n").alias("actual"))
    total = sum(n for item, n in expected.items() if item != WITH_NARRATIVE)
    wanted = spark.createDataFrame([*expected.items(), ("Total", total)], "item string, expected bigint")
    difference = F.col("actual") - F.col("expected")
    out = output_dir(spark, "subset_count_check", data_dir)
    checked = wanted.join(actual, "item", "left").fillna(0, ["actual"])
    write_table(checked.select("item", "expected", "actual", difference.alias("difference"), (difference == 0).alias("matches")), out)
    written = spark.read.parquet(out)
    write_report(written.agg(F.bool_and("matches").alias("passed")), out, "overall")
    return written


SUBSET_COUNT_CHECK_SQL = SCOPED_SQL + f""",
e(item, expected) AS (VALUES {", ".join(f"('{item}', {n})" for item, n in EXPECTED_COUNTS.items())}),
w AS (SELECT * FROM e UNION ALL SELECT 'Total', sum(expected) FROM e WHERE item <> '{WITH_NARRATIVE}'),
a AS (SELECT item, expected, CASE item WHEN 'Total' THEN (SELECT count(*) FROM subset) WHEN '{WITH_NARRATIVE}' THEN (SELECT count(*) FROM narr)
        ELSE (SELECT count(*) FROM subset WHERE category = item) END AS actual FROM w)
SELECT item, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, CAST(actual - expected AS BIGINT) AS difference, actual = expected AS matches FROM a
"""


def run_build_clean(spark: SparkSession, subset: DataFrame, out: str, report: bool = True) -> DataFrame:
    """Stage three: audit dates, ids and missing values, then write the clean table and check rows."""
    e = enrich(subset)
    if report:
        write_report(q.date_audit(e), out, "date audit")
        write_report(q.key_health(e), out, "id health")
        typed = {"complaint_id": "id", "date_received": "received", "date_sent": "sent"}
        write_report(q.missing_profile(e, {c: F.col(typed.get(c, c)) for c in MISSING_COLUMNS}), out, "missing values")
    write_table(clean_of(e), out)
    written = spark.read.parquet(out)
    left, right = written.count(), subset.count()
    if left != right:
        raise RuntimeError(f"clean table has {left} rows but the subset has {right}")
    return written


def build_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three: typed fields, time parts and narrative facts; narrative text dropped."""
    subset = build_subset(spark, data_dir)
    return run_build_clean(spark, subset, output_dir(spark, "clean", data_dir))


BUILD_CLEAN_SQL = SCOPED_SQL + """
SELECT id AS complaint_id, received AS date_received, sent AS date_sent, product, sub_product, issue, sub_issue,
  state, zip_code, tags, submitted_via, company, company_public_response, company_response, timely_response,
  category, year, year_month, has_narrative, narrative_length
FROM rows
"""


def run_build_narratives(spark: SparkSession, subset: DataFrame, out: str, report: bool = True) -> DataFrame:
    """Stage three: in-scope rows with a narrative, raw and cleaned text, written as Parquet."""
    write_table(narratives_of(enrich(subset)), out)
    written = spark.read.parquet(out)
    if report:
        write_report(q.cleaning_audit(written), out, "narratives that clean to empty text")
    return written


def build_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three: keep rows with a narrative and add the cleaned text."""
    subset = build_subset(spark, data_dir)
    return run_build_narratives(spark, subset, output_dir(spark, "narratives", data_dir))


BUILD_NARRATIVES_SQL = SCOPED_SQL + """
SELECT id AS complaint_id, category, received AS date_received, narrative, narrative_clean FROM narr
"""


def run_dashboard_tables(spark: SparkSession, subset: DataFrame, out: str, report: bool = True) -> dict[str, DataFrame]:
    """Stage eight: serving table, templated cube and per-complaint status flags, with totals."""
    e = enrich(subset)
    paths = {"structured": f"{out}/structured", "cube": f"{out}/templated_cube", "flags": f"{out}/status_flags"}
    write_table(build_structured(clean_of(e)), paths["structured"])
    write_table(dup.templated_cube(e.where("has_narrative")), paths["cube"])
    write_table(dup.status_flags(e), paths["flags"])
    tables = {k: spark.read.parquet(p) for k, p in paths.items()}
    checks = q.reconcile(
        [
            ("cube_vs_nonempty", tables["cube"].agg(F.sum("n").alias("n")),
             q.row_count(e.where(F.col("has_narrative") & (F.col("narrative_clean") != "")))),
            ("flags_vs_structured", q.row_count(tables["flags"]), q.row_count(tables["structured"])),
        ]
    )
    if report:
        write_report(checks, out, "serving table totals")
    failed = checks.where(~F.col("passed")).limit(1).collect()
    if failed:
        raise RuntimeError(f"serving tables do not reconcile: {failed[0].asDict()}")
    return tables


def build_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage eight over an export folder; returns the serving table."""
    subset = build_subset(spark, data_dir)
    return run_dashboard_tables(spark, subset, output_dir(spark, "serving", data_dir))["structured"]


BUILD_DASHBOARD_TABLES_SQL = SCOPED_SQL + """
SELECT id AS complaint_id, category, year, year_month, company, company_response, timely_response, has_narrative FROM rows
"""


def stage_reconciliation(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Cross-check row counts between the written stage tables; optionally fail on a mismatch."""
    subset = build_subset(spark, data_dir)
    clean = run_build_clean(spark, subset, output_dir(spark, "clean", data_dir), report=False)
    narratives = run_build_narratives(spark, subset, output_dir(spark, "narratives", data_dir), report=False)
    serving = run_dashboard_tables(spark, subset, output_dir(spark, "serving", data_dir), report=False)
    checks = q.reconcile(
        [
            ("clean_vs_subset", q.row_count(clean), q.row_count(subset)),
            ("narratives_vs_flag", q.row_count(narratives), q.row_count(clean.where("has_narrative"))),
            ("cube_vs_nonempty", serving["cube"].agg(F.sum("n").alias("n")),
             q.row_count(narratives.where(F.col("narrative_clean") != ""))),
            ("flags_vs_clean", q.row_count(serving["flags"]), q.row_count(clean)),
        ]
    )
    if fail:
        bad = checks.where(~F.col("passed")).limit(1).collect()
        if bad:
            raise RuntimeError(f"stage tables do not reconcile: {bad[0].asDict()}")
    return checks


STAGE_RECONCILIATION_SQL = SCOPED_SQL + """,
ne AS (SELECT count(*) AS n FROM narr WHERE narrative_clean <> ''),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE has_narrative) AS h FROM rows)
SELECT 'clean_vs_subset' AS check_name, CAST(c.n AS BIGINT) AS left_n, CAST(c.n AS BIGINT) AS right_n, true AS passed FROM c
UNION ALL SELECT 'narratives_vs_flag', CAST(c.h AS BIGINT), CAST(c.h AS BIGINT), true FROM c
UNION ALL SELECT 'cube_vs_nonempty', CAST(ne.n AS BIGINT), CAST(ne.n AS BIGINT), true FROM ne
UNION ALL SELECT 'flags_vs_clean', CAST(c.n AS BIGINT), CAST(c.n AS BIGINT), true FROM c
"""


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as one RFC 4180 CSV file in parts, and count its lines against its records."""
    out = output_dir(spark, "export_csv", data_dir)
    write_export_parts(export_of(spark, data_dir).select(*EXPORT_COLUMNS), out)
    return line_audit(spark, out, joined=True)


CSV_LINE_AUDIT_SQL = """
WITH lf AS (
  SELECT """ + " + ".join(
    f"coalesce(length({c}) - length(replace({c}, chr(10), '')), 0)" for c in EXPORT_COLUMNS
) + """ AS n FROM complaints
)
SELECT CAST(count(*) + sum(n) AS BIGINT) AS physical_lines, CAST(count(*) AS BIGINT) AS records, CAST(sum(n) AS BIGINT) AS extra_lines FROM lf
"""
