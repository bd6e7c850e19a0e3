"""Loading the incident inputs and the shared derived layers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators.clean import clean_incidents, kpi_incidents, sla_mapping
from ticketlake.policy import DEFAULT_POLICY, IncidentPolicy
from ticketlake.session import work_root
from ticketlake.sources.tables import read_table


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed extract rows, treated as the bronze table."""
    return read_table(spark, data_dir, "incident_extract")


def sla_seconds(spark: SparkSession, data_dir: str) -> dict[int, int]:
    """SLA seconds per priority rank from the SLA policy table."""
    return sla_mapping(read_table(spark, data_dir, "sla_policy"))


def clean(spark: SparkSession, data_dir: str,
          policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """The clean incident table computed from bronze."""
    return clean_incidents(bronze(spark, data_dir), sla_seconds(spark, data_dir), policy)


def kpi(spark: SparkSession, data_dir: str,
        policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """Clean rows the source reports as KPI incidents."""
    return kpi_incidents(clean(spark, data_dir, policy))


def warehouse(spark: SparkSession) -> str:
    """Root folder of published layer tables."""
    return f"{work_root(spark)}/warehouse"


def kept_tables(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tables that jobs over ``data_dir`` keep from run to run.

    The session setting ``spark.ticketlake.state.dir`` names a folder that
    outlives the session; without it, every session starts anew.
    """
    base = spark.conf.get("spark.ticketlake.state.dir", None) or (
        f"{work_root(spark)}/state-{spark.sparkContext.applicationId}")
    return f"{base.rstrip('/')}/{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
