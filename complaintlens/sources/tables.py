"""Parquet tables and CSV result exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Parquet scan with an optional row filter and column list.

    Both reach the scan: the filter shows up as ``PushedFilters`` and the column list as the
    ``ReadSchema`` of the Parquet source.
    """
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """A complaint export stored as Parquet with every field as text."""
    return spark.read.parquet(path)


def first_file(spark: SparkSession, path: str) -> str:
    """Time, name and size of the oldest file at ``path``: they stay as files are added and change when the table is written anew."""
    files = spark.read.format("binaryFile").load(path)
    return str(files.agg(F.min(F.struct(F.unix_micros("modificationTime"), "path", "length"))).first()[0])


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    """Replace the Parquet table at ``path`` (Snappy).

    Spark's commit protocol writes task output to a staging area and moves it into place on
    job commit, so a stopped or failed run leaves no partial files in the table and a rerun
    replaces it.
    """
    w = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def export_csv(df: DataFrame, path: str) -> str:
    """Export a (small) result table as one headed CSV file in folder ``path``."""
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor recomputes from the table, not from the source)
    and, unlike an eager ``checkpoint()``, computes the input only once.
    """
    from complaintlens.session import work_path

    path = work_path(df.sparkSession, "materialized", name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
