"""Exact duplicate detection on cleaned narrative text.

Mass-filed letters make a few texts extremely common; one template can hold a large share of
all narratives. Every operator here therefore counts copies by *aggregating* on a 32-byte
digest of the clean text (map-side partial aggregation collapses hot texts before the
shuffle) and, where per-row flags are needed, joins the counts back. The counts are written as
a table first: adaptive execution can broadcast or split a join whose sides are plain reads, but
not one that shares its exchange with the aggregate that made them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions import spread_nulls, text_key
from complaintlens.sources.tables import materialize

KEY = "_text_key"


def flag_templated(
    df: DataFrame,
    text: str = "narrative_clean",
    within: Sequence[str] = (),
    name: str = "mult",
) -> DataFrame:
    """Adds ``name`` (copies of the row's text within the scope) and ``is_templated`` style flag.

    The scope is the whole input, or each group of ``within`` (null is a group of its own).
    Every copy is counted and flagged, the first too.
    """
    keyed = df.withColumn(KEY, text_key(text))
    by = [*within, KEY]
    counts = materialize(keyed.groupBy(*by).agg(F.count(F.lit(1)).alias(name)), "text-counts")
    if not within:
        return keyed.join(counts, KEY, "left").drop(KEY)
    c = counts.select(*[F.col(x).alias(f"_r_{x}") for x in by], name)
    cond = None
    for x in by:
        term = keyed[x].eqNullSafe(c[f"_r_{x}"])
        cond = term if cond is None else cond & term
    return keyed.join(c, cond, "left").drop(KEY, *[f"_r_{x}" for x in by])


def repeats_per_year(narr: DataFrame, text: str = "narrative_clean") -> DataFrame:
    """Per year: ``narratives``, and how many have a copy in any year or in the same one.

    Rows are counted per text and year first; only these counts meet again by text.
    """
    counts = narr.groupBy(text_key(text).alias(KEY), "year").agg(F.count("*").alias("n"))
    counts = counts.withColumn("_total", F.sum("n").over(Window.partitionBy(KEY)))
    copied = lambda of: F.sum(F.when(F.col(of) >= 2, F.col("n")).otherwise(0))
    return counts.groupBy("year").agg(F.sum("n").alias("narratives"), copied("_total").alias("templated_global"), copied("n").alias("templated_in_year"))


def copy_flags(df: DataFrame, text: str = "narrative_clean", period: str = "year") -> DataFrame:
    """Per row: ``mult`` (copies over all rows) and ``mult_in_year`` (copies in the same period).

    Counts are taken once per (text, period) and summed per text on that small table, so
    the rows are shuffled once for the aggregate and once for the join back.
    """
    keyed = df.withColumn(KEY, text_key(text))
    per_period = keyed.groupBy(KEY, period).agg(F.count(F.lit(1)).alias("mult_in_year"))
    per_period = per_period.withColumn("mult", F.sum("mult_in_year").over(Window.partitionBy(KEY)))
    c = per_period.select(
        F.col(KEY).alias("_r_key"), F.col(period).alias("_r_period"), "mult", "mult_in_year"
    )
    c = materialize(c, "text-counts")
    cond = (keyed[KEY] == c["_r_key"]) & keyed[period].eqNullSafe(c["_r_period"])
    return keyed.join(c, cond, "left").drop(KEY, "_r_key", "_r_period")


def narrative_status(narr: DataFrame, text: str = "narrative_clean") -> DataFrame:
    """Adds ``status``: ``empty_after_cleaning``, else ``templated`` (2+ copies), else ``unique``.

    Copies are counted across all categories and years.
    """
    flagged = flag_templated(narr, text)
    return flagged.withColumn(
        "status",
        F.when(F.col(text) == "", "empty_after_cleaning")
        .when(F.col("mult") >= 2, "templated")
        .otherwise("unique"),
    ).drop("mult")


def templated_cube(
    narr: DataFrame,
    dims: Sequence[str] = ("year", "category", "company"),
    text: str = "narrative_clean",
) -> DataFrame:
    """Counts of narratives with non-empty clean text by ``dims`` and ``is_templated``.

    A text is templated when at least two such narratives share it, across all values of
    ``dims``. Null dimension values form their own groups.
    """
    nonempty = narr.where(F.col(text) != "").withColumn(KEY, text_key(text))
    grain = nonempty.groupBy(KEY, *dims).agg(F.count(F.lit(1)).alias("n"))
    grain = grain.withColumn("_total", F.sum("n").over(Window.partitionBy(KEY)))
    return (
        grain.withColumn("is_templated", F.col("_total") >= 2)
        .groupBy(*dims, "is_templated")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def templated_share(cube: DataFrame, by: Sequence[str] = ("year", "category"), before_year: int | None = None) -> DataFrame:
    """Rolls a templated cube up to ``by``: ``narr``, ``templated`` and ``share``.

    ``before_year`` leaves out that year and later (and null years); null means keep all.
    """
    c = cube
    if before_year is not None:
        c = c.where(F.col("year") < before_year)
    return (
        c.groupBy(*by)
        .agg(
            F.sum("n").cast("bigint").alias("narr"),
            F.sum(F.when(F.col("is_templated"), F.col("n")).otherwise(0)).cast("bigint").alias("templated"),
        )
        .withColumn("share", F.col("templated") / F.col("narr"))
    )


#: Greater than any id, which have 18 digits at most.
NO_ID = (1 << 63) - 1


def deduplicate(
    narr: DataFrame,
    labels: Sequence[str],
    text: str = "narrative_clean",
    id_col: str = "id",
    label: str = "category",
) -> DataFrame:
    """One row per distinct non-empty text: the kept copy's id and label, and ``mult`` copies.

    The kept copy is the row with the smallest id (null ids last), then the smallest label.
    ``labels`` lists every value of ``label``. Only numbers are aggregated, one smallest id for each
    label, so Spark can hash the texts and need not sort them. The empty text is dropped by its length
    afterwards: Spark would move a condition on ``text`` to the scan and clean each narrative twice.
    """
    id_ = F.coalesce(F.col(id_col), F.lit(NO_ID))
    least = {f"_least_{i}": value for i, value in enumerate(sorted(labels))}
    found = (
        narr.groupBy(text)
        .agg(F.count(F.lit(1)).alias("mult"), F.max(F.length(text)).alias("_chars"), *[F.min(F.when(F.col(label) == value, id_)).alias(c) for c, value in least.items()])
        .where("_chars > 0")
        .withColumn("_kept", F.array_min(F.array(*least)))
    )
    return found.select(
        text,
        F.when(F.col("_kept") != NO_ID, F.col("_kept")).alias("complaint_id"),
        F.coalesce(*[F.when(F.col(c) == F.col("_kept"), value) for c, value in least.items()]).alias(label),
        "mult",
    )


def duplicate_report(narr: DataFrame, text: str = "narrative_clean", id_col: str = "id", label: str = "category", total_label: str = "All") -> DataFrame:
    """Copies removed by de-duplication, charged to each removed row's own category.

    Per text the kept copy is the smallest id (nulls last), then smallest category; each other
    copy is removed. Per category and overall: narratives, removed, % removed and share of all
    removals.
    """
    nonempty = narr.where(F.col(text) != "").withColumn(KEY, text_key(text))
    # Rows per (text, category), plus the kept copy per text.
    per = nonempty.groupBy(KEY, label).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct(F.col(id_col).isNull().alias("n"), F.col(id_col).alias("i"), F.col(label).alias("l"))).alias("best"),
    )
    per = per.withColumn("_kept_label", F.min("best").over(Window.partitionBy(KEY)).getField("l"))
    per = per.withColumn("removed", F.col("rows") - F.when(F.col(label) == F.col("_kept_label"), 1).otherwise(0))
    by_cat = per.groupBy(label).agg(
        F.sum("rows").cast("bigint").alias("narratives"), F.sum("removed").cast("bigint").alias("removed")
    )
    total = by_cat.agg(
        F.lit(total_label).alias(label),
        F.sum("narratives").cast("bigint").alias("narratives"),
        F.sum("removed").cast("bigint").alias("removed"),
    )
    both = by_cat.unionByName(total)
    all_removed = F.sum(F.when(F.col(label) == total_label, F.col("removed"))).over(Window.partitionBy())
    return both.select(
        label,
        "narratives",
        "removed",
        (F.lit(100.0) * F.col("removed") / F.col("narratives")).alias("pct_removed"),
        F.when(all_removed > 0, F.lit(100.0) * F.col("removed") / all_removed).alias("share_of_removals"),
    )


def top_templates(narr: DataFrame, n: int = 4, text: str = "narrative_clean", preview_chars: int = 300) -> DataFrame:
    """The ``n`` most repeated non-empty texts (ties by text), with counts and a preview.

    Counting is a partial aggregate on the digest; only the top ``n`` digests are joined back
    to fetch their text.
    """
    nonempty = narr.where(F.col(text) != "").withColumn(KEY, text_key(text))
    counts = nonempty.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.min(text).alias(text))
    ranked = counts.orderBy(F.desc("n"), F.asc(text)).limit(n)
    w = Window.orderBy(F.desc("n"), F.asc(text))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("n").cast("bigint").alias("n"),
        text,
        F.substring(text, 1, preview_chars).alias("preview"),
    )


def template_watch(narr: DataFrame, text: str = "narrative_clean") -> DataFrame:
    """Every repeated non-empty text: copies, first and last receipt dates, companies, categories."""
    nonempty = narr.where(F.col(text) != "")
    # Rows of one text, company and category are combined first, so that the sets stay small.
    parts = nonempty.groupBy(text, "company", "category").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.to_date("received")).alias("first_received"),
        F.max(F.to_date("received")).alias("last_received"),
    )
    g = parts.groupBy(text).agg(
        F.sum("copies").alias("copies"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.size(F.collect_set("company")).alias("companies"),
        F.size(F.collect_set("category")).alias("categories"),
    )
    return g.where(F.col("copies") >= 2).select(
        text,
        F.col("copies").cast("bigint"),
        "first_received",
        "last_received",
        F.col("companies").cast("bigint"),
        F.col("categories").cast("bigint"),
    )


def status_flags(rows: DataFrame, text: str = "narrative_clean") -> DataFrame:
    """One status per row of the clean table: the narrative status of its id, or a fallback.

    The lookup holds, per non-null id, the smallest narrative status of the id's narrative
    rows (a lookup of distinct ids, joined back on the id). Rows without a lookup entry are
    ``narrative_unmatched`` when they carry a narrative, else ``no_narrative``.
    """
    status = narrative_status(rows.where("has_narrative"), text)
    lookup = status.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("status").alias("_status"))
    joined = rows.withColumn("_id", spread_nulls("id")).join(lookup.withColumnRenamed("id", "_id"), "_id", "left")
    return joined.select(
        F.col("id").alias("complaint_id"),
        F.coalesce(
            F.col("_status"),
            F.when(F.col("has_narrative"), F.lit("narrative_unmatched")).otherwise(F.lit("no_narrative")),
        ).alias("templated_status"),
    )
