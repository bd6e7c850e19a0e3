"""Column expressions shared by the batch and streaming jobs."""

from ticketlake.functions.parsing import (
    parse_duration,
    parse_timestamp,
    priority_label,
    priority_rank,
    sla_for_rank,
    token_flag,
    kpi_rule,
    month_of,
    date_key,
)

__all__ = [
    "parse_duration",
    "parse_timestamp",
    "priority_label",
    "priority_rank",
    "sla_for_rank",
    "token_flag",
    "kpi_rule",
    "month_of",
    "date_key",
]
