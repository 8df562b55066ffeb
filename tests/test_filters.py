"""Dashboard filters, null ids and line counts."""

import pytest
from pyspark.sql import functions as F

from complaintlens.functions import spread_nulls
from complaintlens.operators import quality


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_null_ids_do_not_share_a_key(spark):
    keys = spark.range(100).select(F.when(F.col("id") < 10, F.col("id")).alias("id")).select("id", spread_nulls("id").alias("key")).collect()
    assert len({r.key for r in keys}) == 100
    assert all(r.key == r.id if r.id is not None else r.key < 0 for r in keys)


def test_line_breaks_in_fields_are_lines(spark):
    rows = spark.createDataFrame([("a\nb", None), ("c", "\n\n")], "x string, y string")
    assert tuple(quality.line_count(rows).first()) == (6, 2)
    assert tuple(quality.line_count(rows.where("false")).first()) == (1, 0)
