"""The rule lists that drive scoping and recoding.

The lists live in a small ``code_lists`` table of ``(list_name, code, value)`` rows. It is
configuration, fixed in size, so it is read once on the driver and turned into literal
expressions (maps and ``isin`` sets) that Spark evaluates inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# A rule table larger than this is not configuration; refuse to pull it to the driver.
MAX_RULE_ROWS = 100_000


@dataclass(frozen=True)
class Rules:
    """Exact-match rule lists.

    ``categories`` maps product spellings to one of the four categories; ``prepaid`` lists the
    sub-products that take a card product out of scope; ``bureaus`` maps the three credit-bureau
    company names to short names; ``outcome3``, ``outcome4`` and ``relief3`` recode the company
    response; ``na_tokens`` are field texts meaning "missing"; ``stop_words`` are left out of
    text features.
    """

    categories: dict[str, str] = field(default_factory=dict)
    prepaid: tuple[str, ...] = ()
    bureaus: dict[str, str] = field(default_factory=dict)
    outcome3: dict[str, str] = field(default_factory=dict)
    outcome4: dict[str, str] = field(default_factory=dict)
    relief3: dict[str, str] = field(default_factory=dict)
    na_tokens: tuple[str, ...] = ()
    stop_words: tuple[str, ...] = ()

    @property
    def category_labels(self) -> list[str]:
        """The distinct category values in a fixed (sorted) order."""
        return sorted(set(self.categories.values()))

    @classmethod
    def from_rows(cls, rows) -> "Rules":
        lists: dict[str, dict[str, str | None]] = {}
        for list_name, code, value in rows:
            lists.setdefault(list_name, {})[code] = value

        def get(name: str) -> dict[str, str | None]:
            return lists.get(name, {})

        return cls(
            categories={k: v for k, v in get("category").items()},
            prepaid=tuple(sorted(get("prepaid"))),
            bureaus={k: v for k, v in get("bureau").items()},
            outcome3={k: v for k, v in get("outcome3").items()},
            outcome4={k: v for k, v in get("outcome4").items()},
            relief3={k: v for k, v in get("relief3").items()},
            na_tokens=tuple(sorted(get("na_token"))),
            stop_words=tuple(sorted(get("stop_word"))),
        )


def load_rules(spark: SparkSession, path_or_df: str | DataFrame) -> Rules:
    """Read the rule lists from a ``code_lists`` Parquet table (or DataFrame)."""
    df = spark.read.parquet(path_or_df) if isinstance(path_or_df, str) else path_or_df
    df = df.select("list_name", "code", "value").dropDuplicates()
    rows = df.limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"rule table has more than {MAX_RULE_ROWS} rows; it is not a rule list")
    return Rules.from_rows((r.list_name, r.code, r.value) for r in rows)
