"""Physical plans: filters and columns reach the Parquet scan, and the cleaner runs without Python."""

from complaintlens.plans.common import scoped_of


def plan_text(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def scan_line(text):
    return [line for line in text.splitlines() if "PushedFilters" in line][0]


def test_scope_and_filters_reach_scan(spark, data_root):
    bureaus = list(rules_bureaus(spark, data_root))
    rows, _ = scoped_of(spark, f"{data_root}/sf0.001", categories=["Credit reporting"], companies=bureaus)
    text = plan_text(rows.groupBy("category").count())
    scan = scan_line(text)
    assert "In(product, [Credit reporting" in scan and "In(company, [EQUIFAX, INC." in scan
    read = scan.split("ReadSchema: ")[1]
    assert "narrative" not in read and "zip_code" not in read


def rules_bureaus(spark, data_root):
    _, rules = scoped_of(spark, f"{data_root}/sf0.001")
    return rules.bureaus


def test_cleaner_has_no_python(spark, data_root):
    rows, _ = scoped_of(spark, f"{data_root}/sf0.001")
    text = plan_text(rows.select("narrative_clean", "has_narrative", "received"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
    assert "In(product, [" in scan_line(text)
