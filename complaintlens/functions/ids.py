"""Complaint id parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGIT_ID = r"\A[0-9]{1,18}\z"


def is_digit_id(text: Column | str) -> Column:
    """True when the id text is 1 to 18 ASCII digits (null stays null)."""
    c = F.col(text) if isinstance(text, str) else text
    return c.rlike(DIGIT_ID)


def parse_id(text: Column | str) -> Column:
    """The id as bigint when it is 1 to 18 ASCII digits, else null.

    Texts such as ``123.0``, ``CMP-123`` or ``" 123"`` are rejected rather than coerced,
    so the id health report can count them.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(is_digit_id(c), c.cast("bigint"))


def spread_nulls(key: str) -> Column:
    """The id column ``key`` as a join key, with a negative number of its own for each null.

    Ids are never negative, so these rows match nothing, and they do not all go to one task.
    """
    return F.coalesce(F.col(key), -1 - F.monotonically_increasing_id())
