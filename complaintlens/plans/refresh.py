"""Later exports: merge a refresh into the clean table and report what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from complaintlens.operators import refresh as rf
from complaintlens.plans.common import SCOPED_SQL, export_of, output_dir, rules_of, write_report
from complaintlens.sources.csv_files import EXPORT_COLUMNS
from complaintlens.sources.keyed_table import read_keyed, replace_rows
from complaintlens.sources.tables import materialize


#: A re-published complaint beats every version from exports of the whole register.
REPUBLISHED = 1 << 20


def export_number(export: DataFrame, store: str) -> tuple[int, DataFrame]:
    """A number for ``export``, higher than that of any other export before it, and its entry to keep.

    An export with the same rows as an earlier one has the number of that one.
    """
    spark = export.sparkSession
    digest = F.sum(F.xxhash64(*EXPORT_COLUMNS).cast("decimal(20,0)")).cast("string")
    content = export.agg(F.concat_ws("/", F.count("*").cast("string"), digest)).first()[0]
    known = read_keyed(spark, f"{store}/exports", StructType.fromDDL("content string, number int"))
    numbers = {} if known is None else dict(known.collect())
    number = numbers.get(content, 1 + max(numbers.values(), default=0))
    return number, spark.createDataFrame([(content, number)], "content string, number int")


def merge_into_store(export: DataFrame, store: str, rules, republished: bool) -> DataFrame:
    """Merge an export into the stored table of versions at ``store``, one for each id.

    Among re-published complaints, and among others, those of a newer export win. Merging an export
    again changes nothing, also after newer ones. Only buckets with changes are written.
    """
    number, entry = export_number(export, store)
    merged = rf.keep_latest(rf.latest(rf.versions(export, rules, number + REPUBLISHED * republished)), f"{store}/versions")
    replace_rows(entry, f"{store}/exports", "content", buckets=1)
    return merged


def refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table after the later export: re-published complaints replace earlier versions.

    Both exports are merged into one stored version table, which later runs go on with, also with a
    newer export at the same place. How many ids were added and updated is written as a report.
    """
    rules = rules_of(spark, data_dir)
    store = output_dir(spark, "clean_versions", data_dir, lasting=True)
    base = merge_into_store(export_of(spark, data_dir), store, rules, republished=False)
    merged = merge_into_store(export_of(spark, data_dir, "complaint_refresh"), store, rules, republished=True)
    before = base.select("id", F.xxhash64(rf.VERSION).alias("before"))
    added = F.col("before").isNull()
    compared = merged.join(before, "id", "left").agg(
        F.count_if(added).alias("ids_added"), F.count_if(~added & (F.col("before") != F.xxhash64(rf.VERSION))).alias("ids_updated")
    )
    write_report(compared, output_dir(spark, "refresh_upsert", data_dir), "ids")
    return rf.to_clean(merged, rules)


_RAW = ", ".join(EXPORT_COLUMNS)
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in EXPORT_COLUMNS)

VERSIONS_SQL = SCOPED_SQL.replace("raw AS (\n", "raw0 AS (\n", 1).replace(
    "FROM complaints\n),", "FROM complaints\n),\nraw AS (SELECT *, 0 AS _rank FROM raw0 UNION ALL SELECT *, 1 FROM rawr),", 1
).replace(
    "na AS (SELECT DISTINCT code FROM code_lists WHERE list_name = 'na_token'),",
    "na AS (SELECT DISTINCT code FROM code_lists WHERE list_name = 'na_token'),\nrawr AS (SELECT "
    + ", ".join(f"CASE WHEN {c} IN (SELECT code FROM na) THEN NULL ELSE {c} END AS {c}" for c in EXPORT_COLUMNS)
    + " FROM complaint_refresh),",
    1,
)

REFRESH_UPSERT_SQL = VERSIONS_SQL + f""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _rank DESC, {_ORDER}) AS _rn FROM rows WHERE id IS NOT NULL)
SELECT id AS complaint_id, received AS date_received, sent AS date_sent, product, sub_product, issue, sub_issue,
  state, zip_code, tags, submitted_via, company, company_public_response, company_response, timely_response,
  category, year, year_month, has_narrative, narrative_length
FROM ranked WHERE _rn = 1
"""


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: complaints of the later export that are new, changed or unchanged."""
    rules = rules_of(spark, data_dir)
    return rf.change_report(export_of(spark, data_dir), export_of(spark, data_dir, "complaint_refresh"), rules)


REFRESH_CHANGE_REPORT_SQL = """
WITH na AS (SELECT DISTINCT code FROM code_lists WHERE list_name = 'na_token'),
catmap AS (SELECT DISTINCT code, value FROM code_lists WHERE list_name = 'category'),
prepaid AS (SELECT DISTINCT code FROM code_lists WHERE list_name = 'prepaid'),
e AS (SELECT """ + ", ".join(f"CASE WHEN {c} IN (SELECT code FROM na) THEN NULL ELSE {c} END AS {c}" for c in EXPORT_COLUMNS) + """ FROM complaints),
l AS (SELECT """ + ", ".join(f"CASE WHEN {c} IN (SELECT code FROM na) THEN NULL ELSE {c} END AS {c}" for c in EXPORT_COLUMNS) + """ FROM complaint_refresh),
ei AS (SELECT *, CASE WHEN regexp_full_match(complaint_id, '[0-9]{1,18}') THEN CAST(complaint_id AS BIGINT) END AS id FROM e),
li AS (SELECT l.*, CASE WHEN regexp_full_match(complaint_id, '[0-9]{1,18}') THEN CAST(complaint_id AS BIGINT) END AS id,
         CASE WHEN catmap.value = 'Credit card' AND l.sub_product IN (SELECT code FROM prepaid) THEN NULL ELSE catmap.value END AS category
       FROM l LEFT JOIN catmap ON l.product = catmap.code),
lr AS (SELECT li.id, li.category,
         EXISTS (SELECT 1 FROM ei WHERE ei.id = li.id AND """ + " AND ".join(f"ei.{c} IS NOT DISTINCT FROM li.{c}" for c in EXPORT_COLUMNS) + """) AS m
       FROM li WHERE li.id IS NOT NULL),
pid AS (SELECT id, max(category) AS category, bool_and(m) AS all_m, EXISTS (SELECT 1 FROM ei WHERE ei.id = lr.id) AS known FROM lr GROUP BY id)
SELECT category, CASE WHEN NOT known THEN 'new' WHEN all_m THEN 'unchanged' ELSE 'changed' END AS status, CAST(count(*) AS BIGINT) AS n
FROM pid GROUP BY ALL
"""


def create_status_store(spark: SparkSession, store: str, export: DataFrame, rules) -> DataFrame:
    """Store which text each complaint of an export has, and how many complaints have each text."""
    texts = materialize(rf.complaint_texts(rf.to_rows(rf.latest(rf.versions(export, rules, 0)), rules)), "complaint-texts")
    return replace_rows(rf.status_entries(texts), store, "entry")


def apply_to_statuses(spark: SparkSession, store: str, export: DataFrame, rules) -> DataFrame:
    """Apply a later export to the stored texts; returns every status that it changes.

    Returns ``complaint_id, old_status, new_status``; the old one is null for new complaints.
    Applying the same export again changes nothing further and returns no rows.
    """
    later = materialize(rf.complaint_texts(rf.to_rows(rf.latest(rf.versions(export, rules, 1)), rules)), "complaint-texts")
    stored = read_keyed(spark, store, StructType.fromDDL(rf.STATUS_ENTRIES))
    changed, entries = rf.changed_statuses(stored, later)
    changed = materialize(changed.withColumnRenamed("id", "complaint_id"), "changed-statuses")
    replace_rows(entries, store, "entry")
    return changed


def refresh_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints whose templated status the later export changes, among them some that it doesn't hold."""
    rules = rules_of(spark, data_dir)
    store = output_dir(spark, "statuses", data_dir)
    create_status_store(spark, store, export_of(spark, data_dir), rules)
    return apply_to_statuses(spark, store, export_of(spark, data_dir, "complaint_refresh"), rules)


REGISTERS_SQL = VERSIONS_SQL + f""",
before0 AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS _rn FROM rows WHERE id IS NOT NULL AND _rank = 0),
after0 AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _rank DESC, {_ORDER}) AS _rn FROM rows WHERE id IS NOT NULL),
before1 AS (SELECT *, count(*) OVER (PARTITION BY has_narrative, narrative_clean) AS copies FROM before0 WHERE _rn = 1),
after1 AS (SELECT *, count(*) OVER (PARTITION BY has_narrative, narrative_clean) AS copies FROM after0 WHERE _rn = 1)
"""

_STATUS = "CASE WHEN NOT has_narrative THEN 'no_narrative' WHEN narrative_clean = '' THEN 'empty_after_cleaning' WHEN copies >= 2 THEN 'templated' ELSE 'unique' END"

REFRESH_STATUS_UPDATES_SQL = REGISTERS_SQL + f""",
b AS (SELECT id, {_STATUS} AS old_status FROM before1),
a AS (SELECT id, {_STATUS} AS new_status FROM after1)
SELECT id AS complaint_id, old_status, new_status FROM a LEFT JOIN b USING (id) WHERE old_status IS DISTINCT FROM new_status
"""


def _registers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """One row per id of the earlier export, and of the register after the later one."""
    rules = rules_of(spark, data_dir)
    first = materialize(rf.latest(rf.versions(export_of(spark, data_dir), rules, 0)), "register")
    later = rf.latest(rf.versions(export_of(spark, data_dir, "complaint_refresh"), rules, 1))
    return rf.to_rows(first, rules), rf.to_rows(rf.latest(first.unionByName(later)), rules)


def month_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints, narratives and pending answers per category and month, before and after the later export."""
    counts = {"complaints": F.lit(True), "narratives": F.col("has_narrative"), "pending": F.col("company_response") == "In progress"}
    sides = []
    for side, rows in zip(("before", "after"), _registers(spark, data_dir)):
        flags = [(F.coalesce(flag, F.lit(False)) if x == side else F.lit(False)).alias(f"{name}_{x}") for name, flag in counts.items() for x in ("before", "after")]
        sides.append(rows.select("category", F.trunc("received", "month").alias("month"), *flags))
    names = [c for c in sides[0].columns if c not in ("category", "month")]
    return sides[0].unionByName(sides[1]).groupBy("category", "month").agg(*[F.count_if(c).alias(c) for c in names])


MONTH_REVISIONS_SQL = REGISTERS_SQL + """,
sides AS (SELECT *, 'b' AS side FROM before1 UNION ALL SELECT *, 'a' FROM after1)
SELECT category, CAST(date_trunc('month', received) AS DATE) AS month,
  count(*) FILTER (WHERE side = 'b') AS complaints_before, count(*) FILTER (WHERE side = 'a') AS complaints_after,
  count(*) FILTER (WHERE side = 'b' AND has_narrative) AS narratives_before, count(*) FILTER (WHERE side = 'a' AND has_narrative) AS narratives_after,
  count(*) FILTER (WHERE side = 'b' AND company_response = 'In progress') AS pending_before,
  count(*) FILTER (WHERE side = 'a' AND company_response = 'In progress') AS pending_after
FROM sides GROUP BY 1, 2
"""
