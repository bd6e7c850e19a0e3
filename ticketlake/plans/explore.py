"""Exploration and dashboard reports over bronze and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import profile as A
from ticketlake.operators import series as S
from ticketlake.operators.clean import clean_incidents
from ticketlake.plans import inputs
from ticketlake.policy import DEFAULT_POLICY
from ticketlake.sources.tables import read_table

INPUT_TABLES = ("incident_extract", "landed_files", "workbook_cells", "csv_exports", "sla_policy")
DIMENSION_COLUMNS = ("product", "category", "subcategory", "team", "config_item", "close_code")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table."""
    return A.table_row_counts({t: read_table(spark, data_dir, t) for t in INPUT_TABLES})


def opening_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last parsed opening time in bronze."""
    return A.time_coverage(inputs.bronze(spark, data_dir), "opened_at")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing percentage per bronze column, the text ``nan`` counted as missing."""
    return A.null_profile(inputs.bronze(spark, data_dir))


def duplicate_incident_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket numbers occurring more than once, and their surplus rows."""
    return A.duplicate_keys(inputs.bronze(spark, data_dir), ["incident_id"])


def priority_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw priority values by frequency."""
    return A.value_counts(inputs.bronze(spark, data_dir), "priority")


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status values by frequency."""
    return A.value_counts(inputs.bronze(spark, data_dir), "status")


def kpi_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source KPI flag against the KPI rule, both directions."""
    return A.rule_audit(inputs.bronze(spark, data_dir))


def missing_product_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows without product per opening channel."""
    return A.missing_by_group(inputs.bronze(spark, data_dir), "opened_by", "product")


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of the dimension-forming columns."""
    return A.cardinality_profile(inputs.bronze(spark, data_dir), DIMENSION_COLUMNS)


def duration_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stated duration is off by more than 60 s."""
    return A.duration_reconciliation(inputs.bronze(spark, data_dir),
                                     DEFAULT_POLICY.duration_tolerance_s)


def duration_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows whose stated duration is off by more than 60 s."""
    return A.duration_mismatches(inputs.bronze(spark, data_dir),
                                 DEFAULT_POLICY.duration_tolerance_s)


def outlier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI incidents over ten SLAs, per raw breach token."""
    clean = clean_incidents(inputs.bronze(spark, data_dir), inputs.sla_seconds(spark, data_dir),
                            keep=("breach_token",))
    return A.outlier_breakdown(clean)


def monthly_volume_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per opening month: all, monitoring-opened and KPI-reported."""
    return A.monthly_volume(inputs.bronze(spark, data_dir))


def breach_rate_by_priority_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI incidents, breaches and breach rate per priority rank and month."""
    return A.breach_rate(inputs.kpi(spark, data_dir), "priority_rank")


def breach_rate_by_team_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI incidents, breaches and breach rate per team and month."""
    return A.breach_rate(inputs.kpi(spark, data_dir), "team")


def duration_stats_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics and outliers per priority rank."""
    return A.duration_stats(inputs.clean(spark, data_dir), "priority_rank")


def weekday_kpi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean KPI incidents per calendar day of each weekday."""
    return A.weekday_profile(inputs.kpi(spark, data_dir), S.calendar_features(spark))


def product_monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI incidents, breaches and mean duration per product and month."""
    return A.monthly_kpi(inputs.kpi(spark, data_dir), "product")


def kpi_divergence_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months where the KPI flag and the rule disagree, by direction."""
    return A.divergence_by_month(inputs.clean(spark, data_dir))


def repeated_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ticket numbers: rows, files, versions, identical."""
    return A.repeated_rows(inputs.bronze(spark, data_dir))


def unclassified_share_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each team's incidents without a product."""
    clean = inputs.clean(spark, data_dir)
    return A.share_by_group(clean, "team",
                            F.col("product") == DEFAULT_POLICY.unclassified_label, "unclassified")


def close_code_counts_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close codes per team."""
    return A.pair_counts(inputs.bronze(spark, data_dir), "team", "close_code")


def top_config_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty configuration items with most incidents."""
    return A.top_items(inputs.clean(spark, data_dir), "config_item", 20)


def parent_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parent ticket: children and whether the parent exists."""
    return A.parent_child_counts(inputs.bronze(spark, data_dir))


def file_lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed extract file: rows, tickets, opening range, landing."""
    return A.file_lineage(inputs.bronze(spark, data_dir), read_table(spark, data_dir, "landed_files"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening-to-landing delay per opening month."""
    return A.late_arrivals(inputs.bronze(spark, data_dir), read_table(spark, data_dir, "landed_files"))


def explore_bronze_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration job: bronze quality and rule findings in one report."""
    return A.exploration_report(inputs.bronze(spark, data_dir), inputs.sla_seconds(spark, data_dir))


def resolution_time_by_team_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution-time statistics per team and opening month."""
    return A.resolution_stats(inputs.clean(spark, data_dir), "team")


def breach_flag_audit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source's breach flag against duration over SLA, per month."""
    return A.breach_flag_audit(inputs.kpi(spark, data_dir))
