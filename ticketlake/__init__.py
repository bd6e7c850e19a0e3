"""Incident analytics on Apache Spark.

Takes IT service-desk incident extracts from a landing area through bronze
(verbatim rows with lineage), silver (typed and flagged incidents, daily
series) and gold (a star schema for dashboards), with data-quality profiles
and business-rule audits along the way.  Every transformation is a lazy
``DataFrame -> DataFrame`` function; only sinks, ingestion and quality gates
run Spark actions.
"""

from ticketlake.policy import IncidentPolicy, SOURCE_COLUMNS

__all__ = ["IncidentPolicy", "SOURCE_COLUMNS"]
