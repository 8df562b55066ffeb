"""Strict date parsing for the export's date fields.

Accepted forms: ``yyyy-MM-dd``, ``yyyyMMdd`` and ``yyyy-MM-ddTHH:mm:ss`` with an optional
``+HH:MM`` / ``-HH:MM`` offset, which is shifted to UTC. Anything else, including impossible
calendar dates, gives null. The result is a ``timestamp_ntz`` holding UTC wall-clock time, so
it does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE = r"\A[0-9]{8}\z"
ISO_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]([+-][0-9]{2}:[0-9]{2})?\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse a date field to a UTC ``timestamp_ntz``; null when the text is not accepted."""
    s = F.col(text) if isinstance(text, str) else text
    day = F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd")).when(
        s.rlike(COMPACT_DATE), F.try_to_date(s, "yyyyMMdd")
    )
    midnight = day.cast("timestamp_ntz")

    hh = F.substring(s, 12, 2).cast("int")
    mi = F.substring(s, 15, 2).cast("int")
    ss = F.substring(s, 18, 2).cast("int")
    local = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"),
        hh,
        mi,
        ss,
    )
    has_offset = F.length(s) == 25
    sign = F.when(F.substring(s, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(s, 21, 2).cast("int")
    off_m = F.substring(s, 24, 2).cast("int")
    offset_minutes = F.when(has_offset, sign * (off_h * 60 + off_m)).otherwise(F.lit(0))
    valid_offset = ~has_offset | ((off_h <= 23) & (off_m <= 59))
    # Local time minus its offset is UTC.
    utc = F.when(
        valid_offset,
        F.timestamp_add("MINUTE", -offset_minutes, local),
    )
    dated = F.when(s.rlike(ISO_DATETIME), utc)
    return F.coalesce(midnight, dated)
