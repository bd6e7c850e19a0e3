"""Parse rules of the clean layer, as built-in Spark column expressions.

Everything here stays inside the JVM and whole-stage code generation.  In the
default lenient mode a malformed value becomes NULL; in strict mode the same
value raises, naming the column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date-time as exported: ``yyyy-MM-dd HH:mm:ss``, with ``T`` allowed as the
# separator and an optional fractional second.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(value: Column, raw: Column, name: str, strict: bool) -> Column:
    """Raise when ``raw`` is present but ``value`` could not be derived."""
    if not strict:
        return value
    return F.when(raw.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed {name}: "), raw))
                  ).otherwise(value)


def parse_timestamp(c, name: str = "timestamp", strict: bool = False) -> Column:
    """Export date-time text as ``timestamp_ntz``; other forms become NULL."""
    raw = _col(c)
    value = F.when(raw.rlike(TIMESTAMP_PATTERN), raw.try_cast("timestamp_ntz"))
    return _strict(value, raw, name, strict)


def parse_duration(c, name: str = "duration_s", strict: bool = False) -> Column:
    """Seconds as a long: the text read as a decimal and truncated.

    ``'12.0'`` is 12; ``'nan'``, ``''`` and other non-numbers are NULL.
    """
    raw = _col(c)
    whole = F.regexp_extract(raw, r"^\s*([+-]?\d+)(?:\.\d*)?\s*$", 1)
    value = F.when(whole != "", whole.try_cast("bigint")).otherwise(raw.try_cast("decimal(38,6)").try_cast("bigint"))
    return _strict(value, raw, name, strict)


def priority_rank(c, strict: bool = False) -> Column:
    """Rank = the first character when it is a digit, else NULL."""
    raw = _col(c)
    value = F.regexp_extract(raw, r"^(\d)", 1).try_cast("int")
    return _strict(value, raw, "priority", strict)


def priority_label(c) -> Column:
    """Text after the first ``-``, spaces trimmed; empty without a ``-``."""
    raw = _col(c)
    return F.when(raw.isNotNull(),
                  F.trim(F.regexp_extract(raw, r"(?s)-(.*)$", 1)))


def token_flag(c, true_token: str = "SIM") -> Column:
    """Three-valued flag: the token equals ``true_token`` exactly."""
    return _col(c) == F.lit(true_token)


def sla_for_rank(rank, sla_seconds: Mapping[int, int]) -> Column:
    """SLA seconds for a priority rank as a CASE chain; NULL when unknown."""
    rank = _col(rank)
    expr = None
    for r, seconds in sorted(sla_seconds.items()):
        cond = rank == F.lit(int(r))
        expr = F.when(cond, F.lit(int(seconds))) if expr is None \
            else expr.when(cond, F.lit(int(seconds)))
    return F.lit(None).cast("int") if expr is None else expr.cast("int")


def kpi_rule(rank, has_parent, status, kpi_ranks=(1, 2, 3),
             no_action_status: str = "Sem Intervenção") -> Column:
    """Whether an incident should count in the KPI (SQL three-valued)."""
    return (_col(rank).isin(*kpi_ranks)
            & ~_col(has_parent)
            & (_col(status) != F.lit(no_action_status)))


def month_of(c) -> Column:
    """``yyyy-MM`` of a date or timestamp; NULL for NULL."""
    return F.date_format(_col(c), "yyyy-MM")


def date_key(c) -> Column:
    """Integer ``yyyyMMdd`` key of a date; NULL for NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 of a ``timestamp_ntz``, independent of the
    session time zone (fractions of a second are dropped)."""
    t = _col(c)
    return (F.unix_date(F.to_date(t)).cast("bigint") * 86400
            + F.hour(t) * 3600 + F.minute(t) * 60 + F.floor(F.second(t)))
