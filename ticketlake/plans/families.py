"""Incident family jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import families as FAM
from ticketlake.plans import inputs


def incident_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket's top-most existing ancestor and its depth."""
    return FAM.resolve_roots(FAM.parent_links(inputs.bronze(spark, data_dir)))


def incident_family_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of two or more tickets: size, depth, direct children."""
    return FAM.family_sizes(incident_family_roots(spark, data_dir))
