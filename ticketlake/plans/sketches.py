"""Approximate reports with bounded error and bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import sketches as K
from ticketlake.plans import inputs


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 duration per priority rank."""
    return K.duration_quantiles(inputs.clean(spark, data_dir))


def approx_distinct_config_items_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct configuration items per opening month."""
    return K.distinct_by_month(inputs.clean(spark, data_dir), "config_item")


def approx_frequent_config_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration items holding at least 1% of all rows."""
    return K.frequent_items(inputs.bronze(spark, data_dir), "config_item", 0.01)
