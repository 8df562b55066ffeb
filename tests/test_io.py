"""CSV exports survive a write-read round trip, and line audits count embedded line breaks."""

import csv
import random

import pytest

from complaintlens.sources.csv_files import (
    EXPORT_COLUMNS,
    line_audit,
    read_raw_csv,
    standardize_columns,
    write_export_csv,
    write_export_parts,
)
from complaintlens.sources.csv_ranges import file_ranges


def awkward_rows():
    # Made-up field values with commas, quotes, line breaks and spaces.
    base = dict.fromkeys(EXPORT_COLUMNS, "x")
    rows = []
    r = dict(base, complaint_id="1", narrative='He said "pay", then,\nleft \\', zip_code="00501")
    rows.append(r)
    rows.append(dict(base, complaint_id="2", narrative="plain", state=" TX ", tags="Older American, Servicemember"))
    rows.append(dict(base, complaint_id="3", narrative="a\r\nb\rc", company="ACME ", sub_product=None))
    return rows


def test_round_trip(spark, tmp_path):
    rows = awkward_rows()
    df = spark.createDataFrame([tuple(r[c] for c in EXPORT_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    out = str(tmp_path / "export")
    write_export_csv(df, out)
    back = read_raw_csv(spark, out)
    got = sorted(tuple(r) for r in back.collect())
    exp = sorted(tuple(r[c] for c in EXPORT_COLUMNS) for r in rows)
    assert got == exp
    audit = line_audit(spark, out).first()
    assert audit.records == 3
    assert audit.extra_lines == 2


def test_na_tokens_become_null(spark, tmp_path):
    p = tmp_path / "raw.csv"
    p.write_text('Complaint ID,Product,ZIP code,Sub-product\n1,Mortgage,00501,None\n2,N/A,NA,""\n')
    df = read_raw_csv(spark, str(p), na_values=["", "None", "N/A", "NA"])
    got = sorted((r.complaint_id, r.product, r.zip_code, r.sub_product) for r in df.collect())
    assert got == [("1", "Mortgage", "00501", None), ("2", None, None, None)]


def test_headers_must_name_a_product(spark):
    df = spark.createDataFrame([("1",)], "`Complaint ID` string")
    with pytest.raises(ValueError):
        standardize_columns(df)
    ok = standardize_columns(spark.createDataFrame([("1", "m")], "`COMPLAINT-ID` string, `product ` string"))
    assert "complaint_id" in ok.columns and "product" in ok.columns and "narrative" in ok.columns


def test_csv_copy_gives_same_subset(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from complaintlens.operators.prepare import select_in_scope
    from complaintlens.plans.common import export_of, rules_of

    d = f"{data_root}/odd"
    rules = rules_of(spark, d)
    raw = export_of(spark, d)
    out = str(tmp_path / "csv")
    write_export_csv(raw, out)
    back = read_raw_csv(spark, out)
    # Every field comes back unchanged; a null may come back as an empty string.
    same = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in EXPORT_COLUMNS]
    assert sorted(map(str, back.select(*same).collect())) == sorted(map(str, raw.select(*same).collect()))
    a = sorted(map(str, select_in_scope(back, rules).collect()))
    b = sorted(map(str, select_in_scope(raw, rules).collect()))
    assert a == b
    audit = line_audit(spark, out).first()
    assert audit.records == raw.count()


def test_build_subset_from_csv_matches_parquet_route(spark, data_root, tmp_path):
    from complaintlens.plans.common import export_of, rules_of, table_path
    from complaintlens.plans.ingest import build_subset_from_csv, run_build_subset

    d = f"{data_root}/odd"
    rules_of(spark, d)
    csv_dir = str(tmp_path / "export_csv")
    write_export_csv(export_of(spark, d), csv_dir)
    rules_path = table_path(d, "code_lists")
    from_csv = build_subset_from_csv(spark, csv_dir, rules_path, str(tmp_path / "subset_csv"))
    from_parquet = run_build_subset(spark, export_of(spark, d), rules_path, str(tmp_path / "subset_pq"), report=False)
    assert sorted(map(str, from_csv.collect())) == sorted(map(str, from_parquet.collect()))
    again = build_subset_from_csv(spark, csv_dir, rules_path, str(tmp_path / "subset_csv"))
    assert again.count() == from_parquet.count()


@pytest.fixture
def small_ranges(spark):
    """Files are cut every few bytes, so that fields lie across many ranges."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.openCostInBytes", "1")

    def cut(n):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(n))

    yield cut
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("size", [37, 1000])
def test_many_tasks_read_one_file(spark, tmp_path, small_ranges, size, end):
    r = random.Random(size)
    pieces = ["a", ",", '"', "\n", "\n\n", " ", "ü", "text that goes on", '""', "x"]
    rows = [[str(i), "Mortgage", "".join(r.choice(pieces) for _ in range(r.choice([0, 1, 4, 30]))), "z"] for i in range(60)]
    path = tmp_path / "export.csv"
    with open(path, "w", newline="") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerows([["Complaint ID", "Product", "Issue", "Broken\nheader"], *rows[:30]])
        f.write(end)  # a blank line is no record
        out.writerows(rows[30:])
    small_ranges(size)
    got = read_raw_csv(spark, str(path), columns=["complaint_id", "product", "issue"])
    want = sorted((i, p, text or None) for i, p, text, _ in rows)
    assert sorted((x[0], x[1], x[2]) for x in got.collect()) == want
    assert file_ranges(spark, str(path)).count() > 1
    audit = line_audit(spark, str(path)).first()
    assert (audit.physical_lines, audit.records) == (path.read_bytes().count(b"\n") - 1, 60)


def test_parts_make_one_file(spark, tmp_path, small_ranges):
    rows = [tuple(r[c] for c in EXPORT_COLUMNS) for r in awkward_rows()] * 9
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXPORT_COLUMNS)).repartition(4)
    folder = write_export_parts(df, str(tmp_path / "parts"))
    joined = tmp_path / "joined.csv"
    joined.write_bytes(b"".join(p.read_bytes() for p in sorted((tmp_path / "parts").glob("part-*"))))
    small_ranges(200)
    for path, parts in ((folder, True), (str(joined), False)):
        assert sorted(map(tuple, read_raw_csv(spark, path, joined=parts).collect()), key=str) == sorted(rows, key=str)
        assert line_audit(spark, path, joined=parts).first() == (45, 27, 18)
