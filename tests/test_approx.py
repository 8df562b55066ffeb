"""Approximate gauges stay within their stated error bounds."""

from pyspark.sql import functions as F

from complaintlens.operators.approx import heavy_hitters
from complaintlens.plans import approx as A
from complaintlens.plans.common import scoped_of


def test_bounds(spark, data_root):
    d = f"{data_root}/odd"
    rows, _ = scoped_of(spark, d)
    exact = rows.where(F.col("year").isNotNull() & F.col("company").isNotNull()).groupBy("year", "category").agg(
        F.count_distinct("company").alias("c"), F.count("*").alias("n")
    )
    got = {(r.year, r.category): r for r in A.approx_distinct_companies(spark, d).collect()}
    for r in exact.collect():
        g = got[(r.year, r.category)]
        assert abs(g.companies - r.c) <= 0.05 * r.c and g.rows == r.n
    narr = rows.where(F.col("has_narrative") & (F.col("narrative_clean") != ""))
    counts = narr.groupBy("narrative_clean").count().collect()
    n = sum(r["count"] for r in counts)
    hh = {r.narrative_clean: r.est_count for r in A.approx_top_templates(spark, d).collect()}
    for r in counts:
        if r["count"] > 0.01 * n:
            assert abs(hh[r.narrative_clean] - r["count"]) <= 0.001 * n
        if r["count"] < 0.005 * n:
            assert r.narrative_clean not in hh


def test_heavy_hitters_spread_over_many_tasks(spark):
    # 10 values hold 1 % to 10 % of the rows each and are spread over all tasks; the rest are rare.
    rows = spark.range(0, 100_000, numPartitions=40).select(F.pmod(F.xxhash64("id"), F.lit(100)).alias("h"), "id")
    value = F.lit(None).cast("string")
    for i in range(1, 11):
        value = F.when((F.col("h") >= i * (i - 1) // 2) & (F.col("h") < i * (i + 1) // 2), f"value {i}").otherwise(value)
    rows = rows.select(F.coalesce(value, F.when(F.col("h") < 99, F.concat(F.lit("rare "), "id"))).alias("text"))
    exact = {r.text: r["count"] for r in rows.groupBy("text").count().where("count > 1500 AND text IS NOT NULL").collect()}
    found = heavy_hitters(rows, "text", phi=0.015, tasks_per_merge=7)
    assert {r.text: r.est_count for r in found.collect()} == exact and len(exact) == 9
    assert heavy_hitters(rows.where("false"), "text").count() == 0
    assert heavy_hitters(rows.select(F.lit(None).cast("string").alias("text")), "text").count() == 0
