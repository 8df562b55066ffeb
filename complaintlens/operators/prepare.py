"""Scoping, typing and the derived tables of the ingest stages.

``select_in_scope`` gives the subset table (the 16 export fields as text plus ``category``);
``enrich`` adds every typed and derived column the reports use. All of it is a single
projection and filter, so Spark fuses it into the scan stage with no shuffle, and column
pruning drops whatever a report does not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.functions import (
    assign_category,
    clean_text,
    code_point_length,
    has_text,
    parse_id,
    parse_timestamp,
)
from complaintlens.sources.code_lists import Rules
from complaintlens.sources.csv_files import EXPORT_COLUMNS, null_tokens

CLEAN_COLUMNS = (
    "complaint_id",
    "date_received",
    "date_sent",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "state",
    "zip_code",
    "tags",
    "submitted_via",
    "company",
    "company_public_response",
    "company_response",
    "timely_response",
    "category",
    "year",
    "year_month",
    "has_narrative",
    "narrative_length",
)

STRUCTURED_COLUMNS = (
    "complaint_id",
    "category",
    "year",
    "year_month",
    "company",
    "company_response",
    "timely_response",
    "has_narrative",
)


def null_na_tokens(df: DataFrame, rules: Rules) -> DataFrame:
    """Export fields equal to a "missing" token become null (exact match)."""
    cols = [c for c in EXPORT_COLUMNS if c in df.columns]
    return null_tokens(df, rules.na_tokens, cols)


def with_category(df: DataFrame, rules: Rules) -> DataFrame:
    """Adds ``category`` from the exact product text, with the prepaid card exclusion."""
    return df.withColumn(
        "category", assign_category("product", "sub_product", rules.categories, rules.prepaid)
    )


def scope_predicate(
    rules: Rules, categories: Sequence[str] | None = None, companies: Sequence[str] | None = None
) -> Column:
    """A predicate on the *raw* fields implied by the scope (and optional category / company filters).

    It names only values that are not missing-value tokens, so it means the same before and
    after token nulling, and Spark can push it into the Parquet scan (``PushedFilters``) to
    skip row groups.
    """
    na = set(rules.na_tokens)
    products = [c for c, v in rules.categories.items() if c not in na and (categories is None or v in categories)]
    pred = F.col("product").isin(products)
    if companies is not None:
        pred = pred & F.col("company").isin([c for c in companies if c not in na])
    return pred


def select_in_scope(
    raw: DataFrame, rules: Rules, categories: Sequence[str] | None = None, companies: Sequence[str] | None = None
) -> DataFrame:
    """The subset table: in-scope rows with all 16 export fields (as text) and ``category``.

    Missing-value tokens become null first; repeated rows are kept as often as they occur.
    ``categories`` and ``companies`` narrow the rows further.
    """
    narrowed = raw.select(*EXPORT_COLUMNS).where(scope_predicate(rules, categories, companies))
    df = with_category(null_na_tokens(narrowed, rules), rules)
    cond = F.col("category").isNotNull()
    if categories is not None:
        cond = cond & F.col("category").isin(list(categories))
    return df.where(cond)


def enrich(df: DataFrame) -> DataFrame:
    """Adds typed and derived columns next to the raw text fields.

    ``id`` (bigint or null), ``received`` and ``sent`` (UTC ``timestamp_ntz``), ``year``,
    ``month``, ``year_month``, ``has_narrative``, ``narrative_length`` and ``narrative_clean``.
    """
    received = parse_timestamp("date_received")
    return df.withColumns(
        {
            "id": parse_id("complaint_id"),
            "received": received,
            "sent": parse_timestamp("date_sent"),
        }
    ).withColumns(
        {
            "year": F.year("received").cast("int"),
            "month": F.month("received").cast("int"),
            "year_month": F.date_format("received", "yyyy-MM"),
            "has_narrative": has_text("narrative"),
            "narrative_length": code_point_length("narrative"),
            "narrative_clean": clean_text("narrative"),
        }
    )


def scoped(
    raw: DataFrame, rules: Rules, categories: Sequence[str] | None = None, companies: Sequence[str] | None = None
) -> DataFrame:
    """In-scope rows with every derived column (``select_in_scope`` then ``enrich``)."""
    return enrich(select_in_scope(raw, rules, categories, companies))


def build_clean(subset: DataFrame) -> DataFrame:
    """The clean table: typed fields, time parts and narrative facts; narrative text dropped."""
    e = enrich(subset) if "id" not in subset.columns else subset
    return e.select(
        F.col("id").alias("complaint_id"),
        F.col("received").alias("date_received"),
        F.col("sent").alias("date_sent"),
        *[c for c in CLEAN_COLUMNS[3:16]],
        "year",
        "year_month",
        "has_narrative",
        "narrative_length",
    )


def build_narratives(subset: DataFrame) -> DataFrame:
    """In-scope rows carrying a narrative, with raw and cleaned text.

    Rows whose cleaned text is empty stay, so counts reconcile with ``has_narrative``.
    """
    e = enrich(subset) if "id" not in subset.columns else subset
    return e.where("has_narrative").select(
        F.col("id").alias("complaint_id"),
        "category",
        F.col("received").alias("date_received"),
        "narrative",
        "narrative_clean",
    )


def build_structured(clean: DataFrame) -> DataFrame:
    """The eight-column serving table, one row per clean row."""
    return clean.select(*STRUCTURED_COLUMNS)


def apply_filters(
    df: DataFrame,
    categories: Sequence[str] = (),
    years: tuple[int, int] | None = None,
    companies: Sequence[str] = (),
    year_col: str = "year",
) -> DataFrame:
    """Dashboard filter: empty lists mean all; the year range is inclusive, so null years drop."""
    out = df
    if categories:
        out = out.where(F.col("category").isin(list(categories)))
    if years is not None:
        out = out.where(F.col(year_col).between(years[0], years[1]))
    if companies:
        out = out.where(F.col("company").isin(list(companies)))
    return out
