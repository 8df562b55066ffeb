"""Profiling and data-quality audits of exports and derived tables.

Each audit is one or two aggregations over the scan; example lists are bounded top-k
selections, so nothing unbounded is gathered into one task or onto the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.functions import is_digit_id, spread_nulls
from complaintlens.sources.tables import materialize


def attach_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put the columns of two one-row aggregates side by side (an equi-join on a constant key)."""
    lk = left.withColumn("_one", F.lit(1))
    rk = F.broadcast(right.withColumn("_one", F.lit(1)))
    return lk.join(rk, "_one", "left").drop("_one")


def value_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and value (null is a value of its own): count, %, distinct values, total rows."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_cv")
    ).select("_cv.column_name", "_cv.value")
    g = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name")
    return g.select(
        "column_name",
        "value",
        F.col("n").cast("bigint"),
        (F.lit(100.0) * F.col("n") / F.sum("n").over(w)).alias("pct"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("n_distinct"),
        F.sum("n").over(w).cast("bigint").alias("total_rows"),
    )


def narrative_coverage(spark: SparkSession, df: DataFrame, labels: Sequence[str], total_label: str = "Total") -> DataFrame:
    """Rows, rows with a narrative and % per category (every label shown) and a total row."""
    g = df.rollup("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("has_narrative").alias("with_narrative"),
        F.grouping("category").alias("_g"),
    )
    g = g.select(
        F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(F.col("category")).alias("category"),
        "rows",
        "with_narrative",
    )
    names = spark.createDataFrame([(x,) for x in [*labels, total_label]], "category string")
    j = names.join(g, "category", "left").fillna(0, subset=["rows", "with_narrative"])
    return j.select(
        "category",
        F.col("rows").cast("bigint"),
        F.col("with_narrative").cast("bigint"),
        F.when(F.col("rows") > 0, F.lit(100.0) * F.col("with_narrative") / F.col("rows"))
        .otherwise(F.lit(0.0))
        .alias("pct_narrative"),
    )


def exclusion_audit(df: DataFrame, card_products: Sequence[str], prepaid: Sequence[str]) -> DataFrame:
    """Card rows before, kept after and dropped by the prepaid sub-product exclusion."""
    card = F.coalesce(F.col("product").isin(list(card_products)), F.lit(False))
    drop = card & F.coalesce(F.col("sub_product").isin(list(prepaid)), F.lit(False))
    a = df.agg(F.count_if(card).alias("before"), F.count_if(drop).alias("dropped"))
    return a.select(
        F.col("before").cast("bigint"),
        (F.col("before") - F.col("dropped")).cast("bigint").alias("kept"),
        F.col("dropped").cast("bigint"),
    )


def date_audit(df: DataFrame, text: str = "date_received", parsed: str = "received", k: int = 10) -> DataFrame:
    """Blank, unparseable, null-after-parse and usable counts, plus the first ``k`` bad texts."""
    bad = F.col(text).isNotNull() & F.col(parsed).isNull()
    counts = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(text).isNull()).alias("blank"),
        F.count_if(bad).alias("unparseable"),
    )
    counts = counts.select(
        F.col("total").cast("bigint"),
        F.col("blank").cast("bigint"),
        F.col("unparseable").cast("bigint"),
        (F.col("blank") + F.col("unparseable")).cast("bigint").alias("null_after_parse"),
        (F.col("total") - F.col("blank") - F.col("unparseable")).cast("bigint").alias("usable"),
    )
    examples = (
        df.where(bad)
        .select(F.col(text).alias("v"))
        .distinct()
        .orderBy("v")
        .limit(k)
        .agg(F.sort_array(F.collect_list("v")).alias("examples"))
    )
    return attach_row(counts, examples).select(
        "total", "blank", "unparseable", "null_after_parse", "usable", F.coalesce("examples", F.array().cast("array<string>")).alias("examples")
    )


def year_crosscheck(spark: SparkSession, df: DataFrame, text: str = "date_received") -> DataFrame:
    """Yearly counts from parsed dates against the first four characters of the date text."""
    sliced = F.when(F.substring(text, 1, 4).rlike("^[0-9]{4}$"), F.substring(text, 1, 4).cast("int"))
    both = df.select(
        F.explode(
            F.array(
                F.struct(F.col("year").alias("year"), F.lit(1).alias("p"), F.lit(0).alias("s")),
                F.struct(sliced.alias("year"), F.lit(0).alias("p"), F.lit(1).alias("s")),
            )
        ).alias("c")
    ).select("c.*")
    g = both.groupBy("year").agg(F.sum("p").alias("parsed_n"), F.sum("s").alias("sliced_n"))
    null_row = spark.createDataFrame([(None, 0, 0)], "year int, parsed_n bigint, sliced_n bigint")
    g = g.unionByName(null_row).groupBy("year").agg(
        F.sum("parsed_n").cast("bigint").alias("parsed_n"), F.sum("sliced_n").cast("bigint").alias("sliced_n")
    )
    return g.withColumn("match", F.col("parsed_n") == F.col("sliced_n"))


def key_health(df: DataFrame, text: str = "complaint_id", key: str = "id") -> DataFrame:
    """Digit-only check, null, distinct and surplus-duplicate counts of a key, and uniqueness."""
    a = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(text).isNotNull() & ~F.coalesce(is_digit_id(text), F.lit(False))).alias("non_digit"),
        F.count_if(F.col(key).isNull()).alias("null_ids"),
        F.count_distinct(key).alias("distinct_ids"),
        F.count(key).alias("_nonnull"),
    )
    return a.select(
        F.col("rows").cast("bigint"),
        F.col("non_digit").cast("bigint"),
        (F.col("non_digit") == 0).alias("all_digits"),
        F.col("null_ids").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        (F.col("_nonnull") - F.col("distinct_ids")).cast("bigint").alias("surplus"),
        ((F.col("null_ids") == 0) & (F.col("_nonnull") == F.col("distinct_ids"))).alias("is_unique"),
    )


def missing_profile(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Null count and % (half-up, 2 dp) per named column expression, in one aggregation."""
    a = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(c.isNull()).alias(n) for n, c in columns.items()])
    stacked = a.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("nulls")) for n in columns])).alias("c"),
    )
    return stacked.select(
        "c.column_name",
        F.col("c.nulls").cast("bigint").alias("nulls"),
        F.round(F.lit(100.0) * F.col("c.nulls") / F.col("_rows"), 2).alias("pct"),
        F.col("_rows").cast("bigint").alias("rows"),
    )


def length_summary(df: DataFrame, length: str = "narrative_length") -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and maximum.

    ``percentile`` is exact; it keeps a count per distinct value, which stays small for lengths.
    """
    q = F.percentile(F.col(length), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    a = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(length).alias("mean"),
        F.stddev_samp(length).alias("std"),
        F.min(length).alias("min"),
        q.alias("q"),
        F.max(length).alias("max"),
    )
    return a.select(
        F.col("n").cast("bigint"),
        "mean",
        "std",
        F.col("min").cast("int"),
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q75"),
        F.col("max").cast("int"),
    )


def cleaning_audit(narr: DataFrame, text: str = "narrative_clean", total_label: str = "Total") -> DataFrame:
    """Count and % of narratives that clean to empty text, per category and in total."""
    g = narr.rollup("category").agg(
        F.count(F.lit(1)).alias("narratives"),
        F.count_if(F.col(text) == "").alias("emptied"),
        F.grouping("category").alias("_g"),
    )
    return g.select(
        F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(F.col("category")).alias("category"),
        F.col("narratives").cast("bigint"),
        F.col("emptied").cast("bigint"),
        (F.lit(100.0) * F.col("emptied") / F.col("narratives")).alias("pct"),
    )


def cleaning_examples(narr: DataFrame, k: int = 3, text: str = "narrative", clean: str = "narrative_clean") -> DataFrame:
    """Before/after examples of three kinds, the ``k`` smallest distinct (id, text) pairs each.

    ``dense_rank() <= k`` lets Spark keep only each partition's ``k`` smallest distinct pairs
    before the shuffle (a window group limit), so the work stays proportional to the scan.
    """
    cand = narr.where(F.col("id").isNotNull())
    kinds = F.array_compact(
        F.array(
            F.when(F.col(text).contains("XXXX") & F.col(text).contains("{$"), F.lit("masked")),
            F.when(F.col(clean).contains("moneyamt"), F.lit("money")),
            F.when(F.col(clean) == "", F.lit("emptied")),
        )
    )
    x = cand.select(F.explode(kinds).alias("kind"), "id", text, clean)
    w = Window.partitionBy("kind").orderBy("id", text)
    top = x.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= k)
    return top.dropDuplicates(["kind", "id", text]).select(
        "kind", F.col("id").alias("complaint_id"), F.col(text).alias("before"), F.col(clean).alias("after")
    )


RULE_NAMES = (
    "bad_date_received",
    "bad_date_sent",
    "bad_id",
    "no_company",
    "repeated_id",
    "sent_before_received",
)


def bad_rows(rows: DataFrame) -> DataFrame:
    """Rows breaking a field rule, with the broken rule names in ascending order.

    ``repeated_id`` needs the number of rows per id: counted by aggregation and joined back
    on the id; rows without an id are spread over all tasks.
    """
    per_id = rows.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("_id_rows"))
    j = rows.withColumn("_id", spread_nulls("id")).join(materialize(per_id, "id-counts"), "_id", "left")
    checks = {
        "bad_date_received": F.col("received").isNull(),
        "bad_date_sent": F.col("date_sent").isNotNull() & F.col("sent").isNull(),
        "bad_id": F.col("id").isNull(),
        "no_company": F.col("company").isNull(),
        "repeated_id": F.coalesce(F.col("_id_rows") > 1, F.lit(False)),
        "sent_before_received": F.coalesce(F.col("sent") < F.col("received"), F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULE_NAMES]))
    return (
        j.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select("complaint_id", "date_received", "reasons")
    )


def line_count(rows: DataFrame) -> DataFrame:
    """``physical_lines, parsed_records`` of an export: the header, each record, and line breaks inside fields."""
    breaks = sum((F.coalesce(F.length(c) - F.length(F.replace(F.col(c), F.lit("\n"))), F.lit(0)) for c in rows.columns), F.lit(0))
    return rows.agg(
        (F.count(F.lit(1)) + F.coalesce(F.sum(breaks), F.lit(0)) + 1).alias("physical_lines"), F.count(F.lit(1)).alias("parsed_records")
    )


def reconcile(checks: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Row-count checks: per name, a one-row ``n`` frame for the left and for the right side."""
    parts = []
    for name, left, right in checks:
        parts.append(left.select(F.lit(name).alias("check_name"), F.lit("l").alias("side"), F.col("n").cast("bigint")))
        parts.append(right.select(F.lit(name).alias("check_name"), F.lit("r").alias("side"), F.col("n").cast("bigint")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "l", F.col("n"))).alias("left_n"),
        F.max(F.when(F.col("side") == "r", F.col("n"))).alias("right_n"),
    )
    return g.withColumn("passed", F.coalesce(F.col("left_n") == F.col("right_n"), F.lit(False)))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))
