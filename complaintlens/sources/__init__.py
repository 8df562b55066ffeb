"""Readers and writers: exports, rule lists, Parquet tables and CSV files."""

from complaintlens.sources.code_lists import Rules, load_rules
from complaintlens.sources.tables import read_table, write_table, export_csv, read_export
from complaintlens.sources.csv_files import (
    EXPORT_COLUMNS,
    read_raw_csv,
    standardize_columns,
    write_export_csv,
    write_export_parts,
    line_audit,
)

__all__ = [
    "Rules",
    "load_rules",
    "read_table",
    "write_table",
    "export_csv",
    "read_export",
    "EXPORT_COLUMNS",
    "read_raw_csv",
    "standardize_columns",
    "write_export_csv",
    "write_export_parts",
    "line_audit",
]
