"""What a service desk watches, from the current state of each ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import operations as O
from ticketlake.plans.current import silver_current_incidents


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of monitoring alerts per configuration item."""
    return O.alert_episodes(silver_current_incidents(spark, data_dir))


def open_backlog_by_team_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents opened, ended and still open per team and day."""
    return O.open_backlog(silver_current_incidents(spark, data_dir))


def rising_critical_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a product's high or medium KPI incidents climb."""
    return O.rising_priorities(silver_current_incidents(spark, data_dir))
