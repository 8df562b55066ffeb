"""Text expressions: the narrative cleaner, blank detection and the duplicate key.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Listed explicitly so the rule does not
# depend on a regex engine's idea of "\s".
WHITE_SPACE_CLASS = (
    "\\x{9}-\\x{d}\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)

# Masked amounts look like {$1,234.00}; the token keeps the fact that an amount was there.
MONEY_PATTERN = r"\{\$[^}]*\}"
MONEY_TOKEN = " moneyamt "
# Redaction marks (XX, XXXX, XX/XX/XXXX) become runs of two or more x after lower-casing.
REDACTION_PATTERN = r"x{2,}"
# Anything that is not a lower-case ASCII letter separates words.
NON_LETTER_PATTERN = r"[^a-z]+"


def clean_text(text: Column | str) -> Column:
    """Normalised narrative used for duplicate detection and text features.

    Null becomes ``""``; the text is lower-cased; each ``{$...}`` amount becomes
    ``moneyamt``; runs of two or more ``x`` are removed; every run of characters other
    than ``a``-``z`` becomes one space; the result is trimmed.
    """
    t = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    t = F.regexp_replace(t, MONEY_PATTERN, MONEY_TOKEN)
    t = F.regexp_replace(t, REDACTION_PATTERN, " ")
    t = F.regexp_replace(t, NON_LETTER_PATTERN, " ")
    return F.trim(t)


def has_text(text: Column | str) -> Column:
    """True when the value is not null and holds a character that is not white space."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c.rlike(f"[^{WHITE_SPACE_CLASS}]"), F.lit(False))


def code_point_length(text: Column | str) -> Column:
    """Length in code points of the untrimmed text, 0 for null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.length(c), F.lit(0)).cast("int")


def text_key(text: Column | str) -> Column:
    """32-byte SHA-256 digest of a text, used as a compact shuffle key for exact matching.

    Grouping and joining on the digest moves 32 bytes per row instead of the whole
    narrative; a 256-bit digest makes accidental collisions negligible.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(c, 256))
