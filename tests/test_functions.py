"""Column expressions: cleaner, blank detection, length, id and date parsing, category."""

import datetime as dt

from pyspark.sql import functions as F

from complaintlens.functions import assign_category, clean_text, code_point_length, has_text, parse_id, parse_timestamp


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_cases(spark):
    cases = {
        "Paid {$75.50} on XX/XX/2021 to XXXX!": "paid moneyamt on to",
        "XXXX XX/XX 1234": "",
        "Exxon taxx box": "e on ta box",
        "can't café ok": "can t caf ok",
        "{$12 open": "open",
        None: "",
        "Line one\r\nline TWO\tend": "line one line two end",
    }
    got = one_col(spark, list(cases), clean_text)
    assert got == list(cases.values())


def test_has_text_and_length(spark):
    values = ["\t\n ", "  ", "x", None, " a "]
    assert one_col(spark, values, has_text) == [False, False, True, False, True]
    assert one_col(spark, values, code_point_length) == [3, 2, 1, 0, 3]
    assert one_col(spark, ["a😀b"], code_point_length) == [3]


def test_parse_id(spark):
    values = ["123", "0012", "123.0", "CMP-123", " 123", "", None, "1" * 18, "1" * 19]
    assert one_col(spark, values, parse_id) == [123, 12, None, None, None, None, None, int("1" * 18), None]


def test_parse_timestamp(spark):
    values = [
        "2023-12-31T23:30:00-05:00",
        "2024-02-30",
        "03/01/2024",
        "10:00:00",
        "20240301",
        "2024-03-01",
        "2024-03-01T00:00:00",
        " 2024-03-01",
        "N/A",
        None,
        "2019-02-29",
        "2020-02-29",
    ]
    got = one_col(spark, values, parse_timestamp)
    assert got == [
        dt.datetime(2024, 1, 1, 4, 30),
        None,
        None,
        None,
        dt.datetime(2024, 3, 1),
        dt.datetime(2024, 3, 1),
        dt.datetime(2024, 3, 1),
        None,
        None,
        None,
        None,
        dt.datetime(2020, 2, 29),
    ]


def test_assign_category(spark):
    cats = {
        "Credit card or prepaid card": "Credit card",
        "Credit card": "Credit card",
        "Mortgage": "Mortgage",
        "Credit reporting or other personal consumer reports": "Credit reporting",
    }
    prepaid = ["Gift card"]
    rows = [
        ("Credit card or prepaid card", None, "Credit card"),
        ("Credit card", "Gift card", None),
        ("Mortgage", "Gift card", "Mortgage"),
        ("Credit reporting or other personal consumer reports", "x", "Credit reporting"),
        ("mortgage", None, None),
        (" Mortgage", None, None),
        ("Student loan", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "p string, s string, e string")
    got = df.select(assign_category("p", "s", cats, prepaid).alias("c"), "e").collect()
    assert [r.c for r in got] == [r.e for r in got]


def test_ids_and_dates_reject_trailing_line_breaks_and_second_60(spark):
    rows = [("123", "2020-01-02T03:04:05"), ("123\n", "2020-01-02\n"), ("1", "2020-01-02T03:04:05+01:00\n"), ("1", "2020-01-02T03:04:60"), ("1", "20200102\n")]
    df = spark.createDataFrame(rows, "id string, day string")
    got = df.select(parse_id("id").alias("id"), parse_timestamp("day").isNotNull().alias("dated")).collect()
    assert [(r.id, r.dated) for r in got] == [(123, True), (None, False), (1, False), (1, False), (1, False)]
