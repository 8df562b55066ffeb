"""Column expressions shared by the operators."""

from complaintlens.functions.dates import parse_timestamp
from complaintlens.functions.ids import parse_id, is_digit_id, spread_nulls
from complaintlens.functions.text import clean_text, has_text, code_point_length, text_key
from complaintlens.functions.recode import assign_category, map_code, relief_code

__all__ = [
    "parse_timestamp",
    "parse_id",
    "is_digit_id",
    "spread_nulls",
    "clean_text",
    "has_text",
    "code_point_length",
    "text_key",
    "assign_category",
    "map_code",
    "relief_code",
]
