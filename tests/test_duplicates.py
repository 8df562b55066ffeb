"""Duplicate detection on a small hand-made table (texts are made up for the test)."""

from pyspark.sql import functions as F

from complaintlens.functions import clean_text
from complaintlens.operators import duplicates as dup

ROWS = [
    (1, "Credit reporting", 2020, "fix my file", "A"),
    (2, "Credit reporting", 2020, "fix my file", "A"),
    (3, "Credit reporting", 2021, "fix my file", "B"),
    (4, "Credit reporting", 2021, "stop calling", "B"),
    (5, "Debt collection", 2021, "stop calling", None),
    (6, "Mortgage", 2021, "escrow error", "C"),
    (7, "Credit reporting", 2021, "", "A"),
    (8, "Credit reporting", 2021, "", "A"),
    (None, "Debt collection", None, "fix my file", "A"),
]


def narr(spark):
    return spark.createDataFrame(ROWS, "id bigint, category string, year int, narrative_clean string, company string")


def test_status(spark):
    got = {r.id: r.status for r in dup.narrative_status(narr(spark)).collect() if r.id is not None}
    assert got == {1: "templated", 2: "templated", 3: "templated", 4: "templated", 5: "templated", 6: "unique",
                   7: "empty_after_cleaning", 8: "empty_after_cleaning"}


def test_copy_flags_within_year(spark):
    cr = narr(spark).where(F.col("category") == "Credit reporting")
    got = {r.id: (r.mult >= 2, r.mult_in_year >= 2) for r in dup.copy_flags(cr).collect()}
    assert got[1] == (True, True) and got[3] == (True, False) and got[4] == (False, False) and got[7] == (True, True)
    assert all(r.mult_in_year <= r.mult for r in dup.copy_flags(narr(spark)).collect())


LABELS = ["Mortgage", "Debt collection", "Credit reporting"]


def test_deduplicate_keeps_smallest_id(spark):
    d = {r.narrative_clean: (r.complaint_id, r.category, r.mult) for r in dup.deduplicate(narr(spark), LABELS).collect()}
    assert d == {"fix my file": (1, "Credit reporting", 4), "stop calling": (4, "Credit reporting", 2), "escrow error": (6, "Mortgage", 1)}


def test_duplicate_report(spark):
    rep = {r.category: (r.narratives, r.removed) for r in dup.duplicate_report(narr(spark)).collect()}
    assert rep == {"Credit reporting": (4, 2), "Debt collection": (2, 2), "Mortgage": (1, 0), "All": (7, 4)}


def test_cube_totals(spark):
    cube = dup.templated_cube(narr(spark))
    assert cube.agg(F.sum("n")).first()[0] == 7
    share = {(r.year, r.category): (r.narr, r.templated) for r in dup.templated_share(cube).collect()}
    assert share[(2021, "Mortgage")] == (1, 0) and share[(2020, "Credit reporting")] == (2, 2)


def test_status_flags(spark):
    rows = narr(spark).withColumn("has_narrative", F.lit(True)).unionByName(
        spark.createDataFrame([(9, "Mortgage", 2021, "", None, False)],
                              "id bigint, category string, year int, narrative_clean string, company string, has_narrative boolean")
    )
    got = [(r.complaint_id, r.templated_status) for r in dup.status_flags(rows).collect()]
    assert (9, "no_narrative") in got and (None, "narrative_unmatched") in got and len(got) == 10


def test_results_survive_repartitioning(spark):
    a = sorted(map(str, dup.templated_cube(narr(spark)).collect()))
    b = sorted(map(str, dup.templated_cube(narr(spark).repartition(7)).collect()))
    assert a == b


def test_deduplicate_settles_equal_and_missing_ids_by_label(spark):
    rows = [(None, "Mortgage", "a"), (None, "Debt collection", "a"), (5, "Mortgage", "b"), (5, "Credit reporting", "b"), (None, "Credit reporting", "c"), (9, "Mortgage", "c")]
    found = dup.deduplicate(spark.createDataFrame(rows, "id long, category string, narrative_clean string"), LABELS)
    assert {tuple(r) for r in found.collect()} == {("a", None, "Debt collection", 2), ("b", 5, "Credit reporting", 2), ("c", 9, "Mortgage", 2)}
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()


def test_deduplicate_cleans_each_text_once(spark):
    rows = [(1, "Mortgage", "Pay {$5.00}"), (2, "Mortgage", "pay {$7.00}!"), (3, "Mortgage", "123"), (4, "Mortgage", None)]
    texts = spark.createDataFrame(rows, "id long, category string, narrative string").withColumn("narrative_clean", clean_text("narrative"))
    found = dup.deduplicate(texts, LABELS)
    assert [tuple(r) for r in found.collect()] == [("pay moneyamt", 1, "Mortgage", 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("moneyamt") == 1


def test_repeats_per_year(spark):
    found = {r.year: (r.narratives, r.templated_global, r.templated_in_year) for r in dup.repeats_per_year(narr(spark)).collect()}
    assert found == {2020: (2, 2, 2), 2021: (6, 5, 4), None: (1, 1, 0)}
