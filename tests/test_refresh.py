"""Stored tables go on from run to run. All complaints are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from complaintlens.plans import refresh
from complaintlens.plans.common import rules_of
from complaintlens.sources.csv_files import EXPORT_COLUMNS


def test_merging_the_exports_again_changes_nothing(spark, data_root):
    first = refresh.refresh_upsert(spark, f"{data_root}/sf0.001")
    again = refresh.refresh_upsert(spark, f"{data_root}/sf0.001")
    assert first.count() == again.count() > 0
    assert first.exceptAll(again).isEmpty()


def export(spark, rows):
    """Mortgage complaints with these ids, answers and narratives."""
    base = dict.fromkeys(EXPORT_COLUMNS) | {"product": "Mortgage", "date_received": "2024-05-01"}
    rows = [tuple((base | {"complaint_id": str(i), "company_response": answer, "narrative": text})[c] for c in EXPORT_COLUMNS) for i, answer, text in rows]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXPORT_COLUMNS))


@pytest.fixture(scope="module")
def rules(spark, data_root):
    return rules_of(spark, f"{data_root}/sf0.001")


def test_newest_refresh_wins_in_any_rerun(spark, rules, tmp_path):
    store = str(tmp_path / "store")
    whole = export(spark, [(i, "In progress", None) for i in range(1, 40)])
    second = export(spark, [(1, "In progress", "first"), (2, "Untimely response", None)])
    third = export(spark, [(1, "Closed", None), (99, "Closed", None)])
    answers = lambda t: {r.id: r.a for r in t.select("id", F.col("_version.company_response").alias("a")).collect()}
    want = {i: "In progress" for i in range(1, 40)}
    assert answers(refresh.merge_into_store(whole, store, rules, False)) == want
    want[2] = "Untimely response"
    assert answers(refresh.merge_into_store(second, store, rules, True)) == want
    want |= {1: "Closed", 99: "Closed"}
    assert answers(refresh.merge_into_store(third, store, rules, True)) == want
    for old, republished in ((whole, False), (second, True), (third, True)):
        assert answers(refresh.merge_into_store(old, store, rules, republished)) == want


def test_statuses_after_a_refresh(spark, rules, tmp_path):
    store = str(tmp_path / "statuses")
    refresh.create_status_store(spark, store, export(spark, [(1, "", "same"), (2, "", "Same!"), (3, "", "once"), (4, "", "5"), (5, "", None), (6, "", "other")]), rules)
    later = export(spark, [(1, "", "changed"), (5, "", "once"), (7, "", "other"), (8, "", " "), (6, "x", "other")])
    changed = refresh.apply_to_statuses(spark, store, later, rules)
    assert {tuple(r) for r in changed.collect()} == {
        (1, "templated", "unique"), (2, "templated", "unique"), (3, "unique", "templated"), (5, "no_narrative", "templated"),
        (6, "unique", "templated"), (7, None, "templated"), (8, None, "no_narrative"),
    }  # 2 and 3 are not in the later export
    assert refresh.apply_to_statuses(spark, store, later, rules).isEmpty()
