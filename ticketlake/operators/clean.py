"""Bronze rows to the clean incident table.

``clean_incidents`` types, renames and flags every bronze row; nothing is
dropped or deduplicated, so the clean table has exactly the bronze row count.
It is a pure projection: one narrow stage, no shuffle, usable on a batch or a
streaming DataFrame alike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.parsing import (
    kpi_rule,
    parse_duration,
    parse_timestamp,
    priority_label,
    priority_rank,
    sla_for_rank,
    token_flag,
)
from ticketlake.policy import DEFAULT_POLICY, IncidentPolicy

# Column order of the clean incident table.
CLEAN_COLUMNS = (
    "incident_id", "priority_rank", "priority_label", "product", "category",
    "subcategory", "team", "config_item", "opened_at", "resolved_at",
    "closed_at", "opened_date", "duration_s", "sla_s", "close_code",
    "summary", "solution", "opened_by", "has_parent", "status",
    "kpi_reported", "kpi_eligible", "kpi_divergent", "kpi_breached",
    "duration_outlier",
)


def sla_mapping(sla_policy: DataFrame, rank_col: str = "priority_rank",
                seconds_col: str = "sla_seconds") -> dict[int, int]:
    """Seconds per priority rank.

    Ranks are one digit, so at most ten rows reach the driver however long the
    table is; of several rows for a rank the longest target counts.
    """
    rank = F.col(rank_col).cast("int")
    rows = (sla_policy.where(rank.between(0, 9)).groupBy(rank.alias("rank"))
            .agg(F.max(F.col(seconds_col).cast("int")).alias("seconds")).collect())
    return {r["rank"]: r["seconds"] for r in rows}


def parse_priority(df: DataFrame, col: str = "priority", strict: bool = False) -> DataFrame:
    """Adds priority_rank (leading digit) and priority_label (text after the first ``-``)."""
    return df.withColumns({"priority_rank": priority_rank(col, strict),
                           "priority_label": priority_label(col)})


def cast_columns(df: DataFrame, times: tuple[str, ...] = ("opened_at", "resolved_at", "closed_at"),
                 duration: str = "duration_s", strict: bool = False) -> DataFrame:
    """Times to ``timestamp_ntz``, the opening date, and duration to whole seconds."""
    typed = {c: parse_timestamp(c, c, strict) for c in times}
    typed[duration] = parse_duration(duration, duration, strict)
    return df.withColumns(typed).withColumn("opened_date", F.to_date(times[0]))


def decode_flags(df: DataFrame, true_token: str = "SIM") -> DataFrame:
    """has_parent, kpi_reported and kpi_breached from the source's tokens."""
    return df.withColumns({
        "has_parent": F.col("parent_id").isNotNull(),
        "kpi_reported": token_flag("kpi_token", true_token),
        "kpi_breached": token_flag("breach_token", true_token),
    })


def label_missing(df: DataFrame, cols: tuple[str, ...] = ("product", "category"),
                  label: str = "NAO_CLASSIFICADO") -> DataFrame:
    """A NULL in ``cols`` becomes ``label``; no other column is filled."""
    return df.withColumns({c: F.coalesce(c, F.lit(label)) for c in cols})


def kpi_eligibility(df: DataFrame, policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """kpi_eligible: rank in the KPI ranks, no parent, status not the no-action one."""
    return df.withColumn("kpi_eligible", kpi_rule("priority_rank", "has_parent", "status",
                                                  policy.kpi_ranks, policy.no_action_status))


def flag_divergence(df: DataFrame, reported: str = "kpi_reported",
                    derived: str = "kpi_eligible") -> DataFrame:
    """kpi_divergent: the source flag and the rule differ (NULL when either is)."""
    return df.withColumn("kpi_divergent", F.col(reported) != F.col(derived))


def assign_sla(df: DataFrame, sla_seconds: Mapping[int, int]) -> DataFrame:
    """sla_s from the SLA mapping by priority rank; NULL for an unknown rank."""
    return df.withColumn("sla_s", sla_for_rank("priority_rank", sla_seconds))


def flag_duration_outliers(df: DataFrame, factor: int = 10) -> DataFrame:
    """duration_outlier: a reported KPI incident lasting over ``factor`` SLAs."""
    return df.withColumn("duration_outlier", F.col("kpi_reported") & (
        F.col("duration_s") > F.col("sla_s").cast("bigint") * factor))


def clean_incidents(bronze: DataFrame, sla_seconds: Mapping[int, int] | None = None,
                    policy: IncidentPolicy = DEFAULT_POLICY,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Type, rename and flag bronze incident rows (one output row per input row).

    The composition of the steps above: priority parsed, times and duration
    typed, flags decoded, missing product and category labelled, eligibility,
    divergence, SLA and outliers derived, then the 25 clean columns selected.
    Catalyst collapses the steps into a single projection.  ``keep`` names
    raw columns to carry through after the 25, renamed ``raw_<name>``.
    """
    sla = dict(policy.sla_seconds if sla_seconds is None else sla_seconds)
    raw = bronze.select(*bronze.columns, *[F.col(c).alias(f"raw_{c}") for c in keep])
    df = parse_priority(raw, "priority", policy.strict)
    df = cast_columns(df, strict=policy.strict)
    df = decode_flags(df, policy.true_token)
    df = label_missing(df, ("product", "category"), policy.unclassified_label)
    df = kpi_eligibility(df, policy)
    df = flag_divergence(df)
    df = assign_sla(df, sla)
    df = flag_duration_outliers(df, policy.outlier_factor)
    return df.select(*CLEAN_COLUMNS, *[f"raw_{c}" for c in keep])


def kpi_incidents(clean: DataFrame) -> DataFrame:
    """Rows the source reports as counted in the KPI (reported flag true)."""
    return clean.filter(F.col("kpi_reported"))


# Parse rules checked by ``validation_reasons``, in report order.
RULE_NAMES = ("priority", "opened_at", "resolved_at", "closed_at",
              "duration_s", "kpi_token")


def validation_reasons(policy: IncidentPolicy = DEFAULT_POLICY) -> Column:
    """Array of the parse rules a raw row breaks, in RULE_NAMES order."""
    def broken(name: str, cond: Column) -> Column:
        return F.when(cond, F.lit(name))

    tokens = (policy.true_token, policy.false_token)
    checks = [
        broken("priority", ~F.coalesce(F.col("priority").rlike("^[1-5]"), F.lit(False))),
        *[broken(c, F.col(c).isNotNull() & parse_timestamp(c).isNull())
          for c in ("opened_at", "resolved_at", "closed_at")],
        broken("duration_s", parse_duration("duration_s").isNull()),
        broken("kpi_token", ~F.coalesce(F.col("kpi_token").isin(*tokens), F.lit(False))),
    ]
    return F.array_compact(F.array(*checks))


def with_validation(raw: DataFrame, policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """Raw rows plus a ``reasons`` array (empty for a valid row)."""
    return raw.withColumn("reasons", validation_reasons(policy))


def invalid_rows(raw: DataFrame, policy: IncidentPolicy = DEFAULT_POLICY,
                 file_col: str = "source_file") -> DataFrame:
    """Quarantine rows: incident_id, source file and the broken rules."""
    checked = with_validation(raw, policy)
    return (checked.filter(F.size("reasons") > 0)
            .select("incident_id", F.col(file_col).alias("source_file"), "reasons"))


def valid_rows(raw: DataFrame, policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """Rows that break no parse rule, unchanged."""
    return raw.filter(F.size(validation_reasons(policy)) == 0)
