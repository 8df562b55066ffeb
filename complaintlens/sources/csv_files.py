"""Headed, multi-line CSV exports: reading, header matching, writing and line audits.

A quoted CSV field may hold commas, doubled quotes and line breaks, so a record can span several
physical lines. Files in UTF-8 are cut into ranges all the same and read by many tasks (see
``csv_ranges``).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from complaintlens.sources.csv_ranges import file_ranges, read_records

# The 16 export fields, in export order, under their snake_case names.
EXPORT_COLUMNS = (
    "complaint_id",
    "date_received",
    "date_sent",
    "narrative",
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
)

# Header spellings of the public export, mapped to the names above. Matching ignores case,
# spaces, '-' and '_' (see ``header_key``).
HEADER_ALIASES = {
    "Complaint ID": "complaint_id",
    "Date received": "date_received",
    "Date sent to company": "date_sent",
    "Consumer complaint narrative": "narrative",
    "Product": "product",
    "Sub-product": "sub_product",
    "Issue": "issue",
    "Sub-issue": "sub_issue",
    "State": "state",
    "ZIP code": "zip_code",
    "Tags": "tags",
    "Submitted via": "submitted_via",
    "Company": "company",
    "Company public response": "company_public_response",
    "Company response to consumer": "company_response",
    "Timely response?": "timely_response",
}

EXPORT_SCHEMA = StructType([StructField(c, StringType(), True) for c in EXPORT_COLUMNS])


def header_key(name: str) -> str:
    """Header text with case, spaces, '-' and '_' ignored."""
    return re.sub(r"[\s\-_]", "", name).lower()


def _alias_index(aliases: Mapping[str, str]) -> dict[str, str]:
    index = {header_key(c): c for c in EXPORT_COLUMNS}
    index.update({header_key(k): v for k, v in aliases.items()})
    return index


def standardize_columns(df: DataFrame, aliases: Mapping[str, str] = HEADER_ALIASES) -> DataFrame:
    """Rename export headers to the snake_case field names.

    Fails when no product column is found; other fields (such as the sub-product) are
    optional and are added as null text when absent, so downstream jobs see one schema.
    """
    index = _alias_index(aliases)
    renames = {}
    for c in df.columns:
        target = index.get(header_key(c))
        if target is not None and target not in renames.values():
            renames[c] = target
    if "product" not in renames.values():
        raise ValueError(f"no product column among headers {df.columns!r}")
    out = df.withColumnsRenamed(renames)
    missing = [c for c in EXPORT_COLUMNS if c not in out.columns]
    if missing:
        out = out.withColumns({c: F.lit(None).cast("string") for c in missing})
    return out


def null_tokens(df: DataFrame, na_values: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Turn fields that equal a "missing" token (exact match) into null."""
    cols = list(columns) if columns is not None else [c for c, t in df.dtypes if t == "string"]
    tokens = list(na_values)
    if not tokens:
        return df
    return df.withColumns(
        {c: F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c)) for c in cols}
    )


def read_raw_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    sep: str = ",",
    encoding: str = "utf-8",
    na_values: Sequence[str] = (),
    aliases: Mapping[str, str] = HEADER_ALIASES,
    joined: bool = False,
) -> DataFrame:
    """Read a headed CSV export with every field as text.

    Quoted fields may hold separators, doubled quotes and line breaks. Leading and trailing
    spaces and leading zeros are kept. Fields equal to one of ``na_values`` become null.
    ``joined`` files are parts of one, as ``write_export_parts`` makes them: only the first has a
    header. Files in other encodings than UTF-8 are read whole, each by one task.
    """
    form = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    whole = spark.read.options(**form, header=True, multiLine=True, encoding=encoding).csv(f"{path}/part-00000*" if joined else path)
    if encoding.lower().replace("-", "") == "utf8":
        fields = ", ".join(f"`{c.replace('`', '``')}` string" for c in whole.columns)
        # Records outgrow the parser's usual limit only where it is lifted.
        raw = read_records(spark, path, joined).select(F.from_csv("record", fields, form | {"maxCharsPerColumn": "-1"}).alias("r")).select("r.*")
    else:
        raw = whole
    df = standardize_columns(raw, aliases)
    keep = list(columns) if columns is not None else list(EXPORT_COLUMNS)
    df = df.select(*[F.col(c).cast("string").alias(c) for c in keep])
    return null_tokens(df, na_values)


_WRITTEN = {"quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "utf-8"}


def write_export_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write rows as headed UTF-8 CSV in RFC 4180 style.

    Fields holding a comma, quote, CR or LF are quoted with inner quotes doubled; records end
    with LF; spaces are written as they are. ``single_file`` gives one file, which one task writes;
    otherwise each partition writes its own file.
    """
    (df.coalesce(1) if single_file else df).write.mode("overwrite").options(**_WRITTEN, header=True).csv(path)
    return path


def write_export_parts(df: DataFrame, path: str) -> str:
    """Write one headed CSV file in parts, as many tasks as there are: joined in name order they are that file."""
    header = df.sparkSession.createDataFrame([tuple(df.columns)], ", ".join(f"`{c}` string" for c in df.columns)).coalesce(1)
    header.union(df).write.mode("overwrite").options(**_WRITTEN, header=False).csv(path)
    return path


def line_audit(spark: SparkSession, path: str, header: bool = True, joined: bool = False) -> DataFrame:
    """Physical lines (LF count, less the headers) against parsed records of a CSV export in UTF-8.

    The difference is the number of line breaks inside quoted fields. One output row. Many tasks
    count one file.
    """
    skip = F.count_if("headed") if header else F.lit(0)
    lines, records = (F.coalesce(F.sum(c), F.lit(0)) - skip for c in ("lines", "records"))
    return file_ranges(spark, path, joined).agg(
        lines.cast("bigint").alias("physical_lines"),
        records.cast("bigint").alias("records"),
        (lines - records).cast("bigint").alias("extra_lines"),
    )
