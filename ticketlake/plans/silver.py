"""Silver layer jobs: the clean incident table, the calendar and the series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.parsing import priority_label, priority_rank, sla_for_rank
from ticketlake.operators import series as S
from ticketlake.operators.star import rows_outside_calendar as outside_rows
from ticketlake.plans import inputs
from ticketlake.policy import DEFAULT_POLICY
from ticketlake.sources.tables import publish_table


def build_silver_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rename and flag every bronze row; publish ``silver.incidents``."""
    clean = inputs.clean(spark, data_dir)
    return publish_table(clean, "silver", "incidents", inputs.warehouse(spark))


def kpi_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose reported KPI flag is true, all 25 columns."""
    return inputs.kpi(spark, data_dir)


def daily_kpi_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse KPI counts per opening day and product."""
    return S.daily_counts(inputs.kpi(spark, data_dir), "product")


def build_silver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily calendar of the series; publish ``silver.calendar``."""
    cal = S.calendar_features(spark, DEFAULT_POLICY.calendar_start, DEFAULT_POLICY.calendar_end)
    return publish_table(cal, "silver", "calendar", inputs.warehouse(spark))


def _series(spark: SparkSession, data_dir: str, segment: str) -> DataFrame:
    return S.series_features(inputs.kpi(spark, data_dir), segment)


def build_series_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily KPI series per product; publish ``silver.series_product``."""
    return publish_table(_series(spark, data_dir, "product"), "silver", "series_product",
                         inputs.warehouse(spark))


def build_series_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily KPI series per category; publish ``silver.series_category``."""
    return publish_table(_series(spark, data_dir, "category"), "silver", "series_category",
                         inputs.warehouse(spark))


def build_series_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily KPI series per priority rank (NULL rank kept)."""
    return _series(spark, data_dir, "priority_rank")


def build_series_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily KPI series per team (NULL team kept)."""
    return _series(spark, data_dir, "team")


def build_series_config_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily KPI series per configuration item; publish ``silver.series_config_item``."""
    return publish_table(_series(spark, data_dir, "config_item"), "silver", "series_config_item",
                         inputs.warehouse(spark))


def rows_outside_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per opening day that is NULL or outside the calendar."""
    return outside_rows(inputs.clean(spark, data_dir))


def priority_parse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw priority text with the rank, label and SLA derived from it.

    Counts first (one row per distinct text), then parses the few distinct
    values.
    """
    sla = inputs.sla_seconds(spark, data_dir)
    counts = inputs.bronze(spark, data_dir).groupBy("priority").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "priority",
        priority_rank("priority").alias("priority_rank"),
        priority_label("priority").alias("priority_label"),
        sla_for_rank(priority_rank("priority"), sla).alias("sla_s"),
        "rows",
    )
