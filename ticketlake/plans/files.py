"""Jobs over the landed files: conversion, parsing and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import clean as P
from ticketlake.plans import inputs
from ticketlake.session import new_work_dir
from ticketlake.sources import registry as R
from ticketlake.sources import workbooks as W
from ticketlake.sources.csv_text import parse_csv_contents
from ticketlake.sources.landing import land_extract
from ticketlake.sources.tables import publish_table, read_table


def convert_workbooks_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every workbook's data sheet and land it as new all-string files.

    Returns the landed rows, read back from the landing area.
    """
    rows = W.cells_to_rows(read_table(spark, data_dir, "workbook_cells"))
    landing = new_work_dir(spark, "landing")
    land_extract(rows, landing)
    return spark.read.parquet(landing)


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-string incident rows parsed from whole-file CSV exports."""
    return parse_csv_contents(read_table(spark, data_dir, "csv_exports"))


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: missing and extra header columns, order kept."""
    return W.header_check(read_table(spark, data_dir, "workbook_cells"))


def landed_file_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's stated row count against the rows found in it."""
    parquet = (inputs.bronze(spark, data_dir).groupBy("source_file")
               .agg(F.count(F.lit(1)).alias("rows"))
               .select(F.col("source_file").alias("file_name"), F.lit("parquet").alias("fmt"), "rows"))
    xlsx = (W.data_row_counts(read_table(spark, data_dir, "workbook_cells"))
            .select("file_name", F.lit("xlsx").alias("fmt"), "rows"))
    csv = (read_csv_exports(spark, data_dir).groupBy("source_file")
           .agg(F.count(F.lit(1)).alias("rows"))
           .select(F.col("source_file").alias("file_name"), F.lit("csv").alias("fmt"), "rows"))
    found = parquet.unionByName(xlsx).unionByName(csv)
    landed = read_table(spark, data_dir, "landed_files")
    joined = landed.join(found, (landed.file_name == found.file_name)
                         & (landed.file_format == found.fmt), "left")
    actual = F.coalesce(found.rows, F.lit(0)).cast("bigint")
    return joined.select(landed.file_name, landed.file_format, landed.stated_rows,
                         actual.alias("actual_rows"),
                         (landed.stated_rows == actual).alias("matches"))


def validate_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a clean-layer parse rule, with their reasons.

    The quarantine is published as ``bronze.quarantine``; valid rows pass on
    unchanged through ``ticketlake.operators.clean.valid_rows``.
    """
    bad = P.invalid_rows(inputs.bronze(spark, data_dir))
    return publish_table(bad, "bronze", "quarantine", inputs.warehouse(spark))


def landing_schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column that landed files have carried, since when, and in how many files.

    The registry is kept between runs, which read only files new to it.
    Columns that bronze lacks are published as ``audit.columns_lacking``.
    """
    root = inputs.kept_tables(spark, data_dir)
    registry = R.register_files(inputs.bronze(spark, data_dir), read_table(spark, data_dir, "workbook_cells"),
                                read_table(spark, data_dir, "csv_exports"), root)
    history = R.column_history(registry, read_table(spark, data_dir, "landed_files"))
    lacking = R.columns_lacking(history, inputs.bronze(spark, data_dir))
    publish_table(spark.createDataFrame([(c,) for c in lacking], "column_name string"), "audit", "columns_lacking", root)
    return history
