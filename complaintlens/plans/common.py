"""Inputs shared by the jobs, and the in-scope rows stated in plain SQL.

``SCOPED_SQL`` is a ``WITH`` prefix for DuckDB over tables named ``complaints`` and
``code_lists``. It restates, in plain SQL, the scoping and derived columns of
``operators.prepare``; each job's SQL statement appends its own ``SELECT``. The tests run
both and compare.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from complaintlens.operators.prepare import scoped, select_in_scope
from complaintlens.sources.code_lists import Rules, load_rules
from complaintlens.sources.csv_files import EXPORT_COLUMNS
from complaintlens.session import work_path
from complaintlens.sources.tables import read_export, write_table

log = logging.getLogger("complaintlens")


def output_dir(spark: SparkSession, job: str, data_dir: str, lasting: bool = False) -> str:
    """Output folder for a job and input, under the shared checkpoint folder.

    Every run gets a folder of its own, so results of earlier runs stay readable. With
    ``lasting`` the folder is the same each time, for tables that runs add to.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, job, tag, unique=not lasting)


def write_report(df: DataFrame, out: str, title: str) -> str:
    """Write a job's report, whole, as a table of its own beside the job's output at ``out``."""
    return write_table(df, f"{out}-reports/{title.replace(' ', '-')}")


def log_table(df: DataFrame, title: str, max_rows: int = 100) -> None:
    """Log a small report table (at most ``max_rows`` rows reach the driver) when INFO is on."""
    if log.isEnabledFor(logging.INFO):
        rows = df.limit(max_rows).collect()
        log.info("%s\n%s", title, "\n".join(str(r.asDict()) for r in rows))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def rules_of(spark: SparkSession, data_dir: str) -> Rules:
    """The rule lists of an export folder as they are now."""
    return load_rules(spark, table_path(data_dir, "code_lists"))


def export_of(spark: SparkSession, data_dir: str, table: str = "complaints") -> DataFrame:
    return read_export(spark, table_path(data_dir, table))


def subset_of(spark: SparkSession, data_dir: str, table: str = "complaints") -> DataFrame:
    """In-scope rows with the 16 text fields and ``category``."""
    return select_in_scope(export_of(spark, data_dir, table), rules_of(spark, data_dir))


def scoped_of(
    spark: SparkSession,
    data_dir: str,
    table: str = "complaints",
    categories: list[str] | None = None,
    companies: list[str] | None = None,
) -> tuple[DataFrame, Rules]:
    """In-scope rows with every derived column, and the rules used.

    ``categories`` / ``companies`` narrow the rows at the scan (as pushed-down filters).
    """
    rules = rules_of(spark, data_dir)
    return scoped(export_of(spark, data_dir, table), rules, categories, companies), rules


def _duck_na(c: str) -> str:
    return f"CASE WHEN {c} IN (SELECT code FROM na) THEN NULL ELSE {c} END AS {c}"


def duck_parse_ts(c: str) -> str:
    """DuckDB expression for the strict date rule."""
    d4 = "[0-9]{4}"
    d2 = "[0-9]{2}"
    iso = f"{d4}-{d2}-{d2}"
    hms = f"{d2}:{d2}:{d2}"
    return f"""(CASE
      WHEN regexp_full_match({c}, '{iso}') THEN CAST(TRY_CAST({c} AS DATE) AS TIMESTAMP)
      WHEN regexp_full_match({c}, '[0-9]{{8}}')
        THEN CAST(TRY_CAST(substr({c},1,4) || '-' || substr({c},5,2) || '-' || substr({c},7,2) AS DATE) AS TIMESTAMP)
      WHEN regexp_full_match({c}, '{iso}T{hms}') THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP)
      WHEN regexp_full_match({c}, '{iso}T{hms}[+-]{d2}:{d2}')
           AND CAST(substr({c},21,2) AS INT) <= 23 AND CAST(substr({c},24,2) AS INT) <= 59
        THEN TRY_CAST(replace(substr({c},1,19), 'T', ' ') AS TIMESTAMP)
             - to_minutes((CASE WHEN substr({c},20,1) = '-' THEN -1 ELSE 1 END)
                          * (CAST(substr({c},21,2) AS INT) * 60 + CAST(substr({c},24,2) AS INT)))
    END)"""


WHITE_SPACE_RE = r"[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CLEAN_SQL = (
    "trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(narrative, '')), "
    r"'\{\$[^}]*\}', ' moneyamt ', 'g'), 'x{2,}', ' ', 'g'), '[^a-z]+', ' ', 'g'))"
)


def _rows_sql(source: str) -> str:
    cols = ",\n    ".join(_duck_na(c) for c in EXPORT_COLUMNS)
    return f"SELECT\n    {cols}\n  FROM {source}"


def _typed_sql(source: str) -> str:
    return f"""SELECT s.*,
    CASE WHEN regexp_full_match(complaint_id, '[0-9]{{1,18}}') THEN CAST(complaint_id AS BIGINT) END AS id,
    {duck_parse_ts('date_received')} AS received,
    {duck_parse_ts('date_sent')} AS sent,
    coalesce(regexp_matches(narrative, '{WHITE_SPACE_RE}'), false) AS has_narrative,
    CAST(coalesce(length(narrative), 0) AS INT) AS narrative_length,
    {CLEAN_SQL} AS narrative_clean
  FROM {source} s"""


SCOPED_SQL = f"""WITH
na AS (SELECT DISTINCT code FROM code_lists WHERE list_name = 'na_token'),
catmap AS (SELECT DISTINCT code, value FROM code_lists WHERE list_name = 'category'),
prepaid AS (SELECT DISTINCT code FROM code_lists WHERE list_name = 'prepaid'),
bureau AS (SELECT DISTINCT code, value FROM code_lists WHERE list_name = 'bureau'),
o3 AS (SELECT DISTINCT code, value FROM code_lists WHERE list_name = 'outcome3'),
o4 AS (SELECT DISTINCT code, value FROM code_lists WHERE list_name = 'outcome4'),
r3 AS (SELECT DISTINCT code, value FROM code_lists WHERE list_name = 'relief3'),
raw AS (
  {_rows_sql('complaints')}
),
cat AS (
  SELECT raw.*,
    CASE WHEN catmap.value = 'Credit card' AND raw.sub_product IN (SELECT code FROM prepaid) THEN NULL
         ELSE catmap.value END AS category
  FROM raw LEFT JOIN catmap ON raw.product = catmap.code
),
subset AS (SELECT * FROM cat WHERE category IS NOT NULL),
typed AS (
  {_typed_sql('subset')}
),
rows AS (
  SELECT *,
    CAST(year(received) AS INT) AS year,
    CAST(month(received) AS INT) AS month,
    strftime(received, '%Y-%m') AS year_month
  FROM typed
),
narr AS (SELECT * FROM rows WHERE has_narrative)
"""
