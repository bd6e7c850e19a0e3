"""Data-quality profiles, business-rule audits and dashboard aggregates.

Every report is a single aggregation (a partial aggregate per task, then one
shuffle of partial results), so a hot key - a monitoring probe holding a
large share of rows, or the unclassified product - is combined map-side
before it is shuffled.  None of them collects rows on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.parsing import (
    epoch_seconds,
    kpi_rule,
    month_of,
    parse_duration,
    parse_timestamp,
    priority_rank,
    token_flag,
)
from ticketlake.policy import DEFAULT_POLICY, SOURCE_COLUMNS, IncidentPolicy




def _count() -> Column:
    return F.count(F.lit(1))


def _pct(part: str, whole: str) -> Column:
    return (F.lit(100.0) * F.col(part) / F.col(whole)).cast("double")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, one result row per table, in one job."""
    parts = [df.agg(_count().alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def time_coverage(bronze: DataFrame, col: str = "opened_at") -> DataFrame:
    """First and last parsed time, and how many rows parse."""
    t = parse_timestamp(col)
    return bronze.agg(
        F.min(t).alias(f"first_{col}"),
        F.max(t).alias(f"last_{col}"),
        F.count(t).alias("parsed_rows"),
        F.count_if(t.isNull()).alias("unparsed_rows"),
    )


def null_profile(df: DataFrame, tokens: Sequence[str] = ("nan",)) -> DataFrame:
    """Percentage of NULL (or token) values per column, skipping ``_`` columns."""
    cols = [c for c in df.columns if not c.startswith("_")]
    missing = [F.count_if(F.col(c).isNull() | F.col(c).cast("string").isin(*tokens)).alias(c)
               for c in cols]
    counts = df.agg(_count().alias("_rows"), *missing)
    long = counts.unpivot(["_rows"], cols, "column_name", "missing")
    return long.select("column_name",
                       (F.lit(100.0) * F.col("missing") / F.col("_rows")).alias("missing_pct"))


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("incident_id",)) -> DataFrame:
    """Keys occurring more than once (groups) and the surplus rows beyond the first."""
    per_key = df.groupBy(*keys).agg(_count().alias("n")).filter(F.col("n") > 1)
    return per_key.agg(_count().alias("duplicate_keys"),
                       F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each exact value (NULL included), most frequent first."""
    return df.groupBy(col).agg(_count().alias("rows")).orderBy(F.desc("rows"), F.asc_nulls_first(col))


def rule_audit(bronze: DataFrame, policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """Source KPI flag against the KPI rule, both directions, NULLs in neither."""
    reported = token_flag("kpi_token", policy.true_token)
    rule = kpi_rule(priority_rank("priority"), F.col("parent_id").isNotNull(), F.col("status"),
                    policy.kpi_ranks, policy.no_action_status)
    return bronze.agg(
        F.count_if(reported & ~rule).alias("flagged_ineligible"),
        F.count_if(~reported & rule).alias("eligible_unflagged"),
    )


def missing_by_group(df: DataFrame, group: str, col: str) -> DataFrame:
    """Rows and rows with ``col`` NULL, per value of ``group``."""
    return df.groupBy(group).agg(_count().alias("total"),
                                 F.count_if(F.col(col).isNull()).alias(f"{col}_missing"))


def cardinality_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct values per column, NULL counted as one value.

    One pass: the columns are unpivoted to (column, value) pairs, deduplicated
    (map-side first) and counted per column.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]) \
        .unpivot([], list(cols), "column_name", "value")
    return long.distinct().groupBy("column_name").agg(_count().alias("distinct_values"))


def implied_duration(opened: Column, resolved: Column, closed: Column) -> Column:
    """Seconds from opening to resolution, or to closure when not resolved."""
    return epoch_seconds(F.coalesce(resolved, closed)) - epoch_seconds(opened)


def with_duration_check(bronze: DataFrame) -> DataFrame:
    """Bronze rows with parsed stated and implied durations."""
    return bronze.select(
        "*",
        parse_duration("duration_s").alias("_stated"),
        implied_duration(parse_timestamp("opened_at"), parse_timestamp("resolved_at"),
                         parse_timestamp("closed_at")).alias("_implied"),
    )


def duration_reconciliation(bronze: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """Rows whose stated duration is more than ``tolerance_s`` from the implied one."""
    checked = with_duration_check(bronze)
    known = F.col("_stated").isNotNull() & F.col("_implied").isNotNull()
    return checked.agg(
        F.count_if(known & (F.abs(F.col("_stated") - F.col("_implied")) > tolerance_s)).alias("mismatched"),
        F.count_if(known).alias("compared"),
        F.count_if(~known).alias("unknown"),
    )


def duration_mismatches(bronze: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """The mismatched rows themselves, with the signed difference."""
    checked = with_duration_check(bronze)
    diff = F.col("_stated") - F.col("_implied")
    return checked.filter(F.abs(diff) > tolerance_s).select(
        "incident_id", "source_file", F.col("_stated").alias("duration_s"),
        F.col("_implied").alias("implied_s"), diff.alias("difference_s"))


def outlier_breakdown(clean_with_token: DataFrame) -> DataFrame:
    """Duration outliers per raw breach token (breached or not)."""
    return (clean_with_token.filter(F.col("duration_outlier"))
            .groupBy(F.col("raw_breach_token").alias("breach_token"))
            .agg(_count().alias("outliers")))


def monthly_volume(bronze: DataFrame, policy: IncidentPolicy = DEFAULT_POLICY,
                   first_month: str | None = None, last_month: str | None = None,
                   cohorts: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows per opening month for all rows and each cohort, in one scan.

    ``cohorts`` maps an output column to a row predicate; the default counts
    monitoring-opened and KPI-reported rows.  Months are ``yyyy-MM`` of the
    parsed opening time (unparseable rows left out); bounds are inclusive.
    Works on a batch or a streaming DataFrame.
    """
    if cohorts is None:
        cohorts = {
            "monitoring_rows": F.col("opened_by") == policy.monitoring_channel,
            "kpi_rows": token_flag("kpi_token", policy.true_token),
        }
    month = month_of(parse_timestamp("opened_at"))
    rows = bronze.withColumn("_month", month).filter(F.col("_month").isNotNull())
    if first_month:
        rows = rows.filter(F.col("_month") >= first_month)
    if last_month:
        rows = rows.filter(F.col("_month") <= last_month)
    return rows.groupBy(F.col("_month").alias("month")).agg(
        _count().alias("all_rows"),
        *[F.count_if(pred).alias(name) for name, pred in cohorts.items()],
    )


def breach_rate(kpi: DataFrame, group: str) -> DataFrame:
    """KPI incidents, breaches and breach percentage per group and month."""
    return (kpi.groupBy(group, month_of("opened_date").alias("month"))
            .agg(_count().alias("incidents"), F.count_if(F.col("kpi_breached")).alias("breaches"))
            .withColumn("breach_pct", _pct("breaches", "incidents")))


def duration_stats(clean: DataFrame, group: str = "priority_rank") -> DataFrame:
    """Duration statistics and outlier counts per group."""
    d = F.col("duration_s")
    return clean.groupBy(group).agg(
        _count().alias("rows"),
        F.count(d).alias("known"),
        F.min(d).alias("min_s"),
        F.max(d).alias("max_s"),
        F.avg(d).alias("mean_s"),
        F.max("sla_s").alias("sla_s"),
        F.count_if(F.col("duration_outlier")).alias("outliers"),
    )


def weekday_profile(kpi: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean KPI incidents per calendar day, per weekday (Sunday = 1)."""
    days = calendar.groupBy("weekday", "weekday_name").agg(_count().alias("days"))
    cal_days = calendar.select("opened_date")
    hits = (kpi.select("opened_date").join(cal_days, "opened_date", "left_semi")
            .groupBy(F.dayofweek("opened_date").alias("weekday"))
            .agg(_count().alias("kpi_rows")))
    return (days.join(hits, "weekday", "left")
            .select("weekday", "weekday_name", "days",
                    F.coalesce("kpi_rows", F.lit(0)).cast("bigint").alias("kpi_rows"))
            .withColumn("mean_per_day", (F.col("kpi_rows") / F.col("days")).cast("double")))


def monthly_kpi(kpi: DataFrame, group: str = "product") -> DataFrame:
    """KPI incidents, breaches and mean duration per group and month."""
    return kpi.groupBy(group, month_of("opened_date").alias("month")).agg(
        _count().alias("incidents"),
        F.count_if(F.col("kpi_breached")).alias("breaches"),
        F.avg("duration_s").alias("mean_duration_s"),
    )


def divergence_by_month(clean: DataFrame) -> DataFrame:
    """Months where the source KPI flag and the rule disagree, by direction."""
    return (clean.filter(F.col("kpi_divergent"))
            .groupBy(month_of("opened_date").alias("month"))
            .agg(F.count_if(F.col("kpi_reported")).alias("flagged_ineligible"),
                 F.count_if(~F.col("kpi_reported")).alias("eligible_unflagged")))


def repeated_rows(bronze: DataFrame, key: str = "incident_id",
                  file_col: str = "source_file") -> DataFrame:
    """Keys with two or more rows: rows, files, distinct versions, identical.

    A version is a distinct row ignoring the file column.  Rows are compared
    through a SHA-256 digest of their JSON form (field names included, so
    NULLs in different columns stay apart); only the key, the file name and
    the digest are shuffled, never the wide text columns.
    """
    others = [c for c in bronze.columns if c != file_col]
    digest = F.sha2(F.to_json(F.struct(*others)), 256)
    stats = bronze.select(key, file_col, digest.alias("_digest")).groupBy(key).agg(
        _count().alias("rows"),
        F.count_distinct(file_col).alias("files"),
        F.count_distinct("_digest").alias("versions"),
    )
    return (stats.filter(F.col("rows") > 1)
            .withColumn("identical", F.col("versions") == 1))


def share_by_group(clean: DataFrame, group: str, flag: Column, name: str) -> DataFrame:
    """Rows per group, those matching ``flag`` and their percentage."""
    return (clean.groupBy(group).agg(_count().alias("rows"), F.count_if(flag).alias(name))
            .withColumn(f"{name}_pct", _pct(name, "rows")))


def pair_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Occurrences of each (a, b) pair, NULL as its own value."""
    return df.groupBy(a, b).agg(_count().alias("rows"))


def top_items(clean: DataFrame, col: str = "config_item", k: int = 20,
              policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """The k items with most rows (ties by ascending text), with KPI and monitoring rows.

    The ordered limit runs as a per-task top-k merged once, so only k rows per
    task reach the final merge.
    """
    counts = clean.filter(F.col(col).isNotNull()).groupBy(col).agg(
        _count().alias("rows"),
        F.count_if(F.col("kpi_reported")).alias("kpi_rows"),
        F.count_if(F.col("opened_by") == policy.monitoring_channel).alias("monitoring_rows"),
    )
    top = counts.orderBy(F.desc("rows"), F.asc(col)).limit(k)
    ranked = Window.orderBy(F.desc("rows"), F.asc(col))
    return top.select(F.row_number().over(ranked).alias("rank"), col, "rows", "kpi_rows",
                      "monitoring_rows")


def parent_child_counts(bronze: DataFrame) -> DataFrame:
    """Per named parent: child rows, distinct children, and whether it exists.

    Child rows (keyed by the parent they name) and ticket rows (keyed by
    their own number) are unioned and answered by one aggregation, so the
    existence check needs no separate distinct and join.
    """
    kids = bronze.filter(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("key"), F.col("incident_id").alias("child"),
        F.lit(False).alias("is_ticket"))
    tickets = bronze.select(F.col("incident_id").alias("key"),
                            F.lit(None).cast("string").alias("child"),
                            F.lit(True).alias("is_ticket"))
    return (kids.unionByName(tickets).groupBy("key")
            .agg(F.count("child").alias("children"),
                 F.count_distinct("child").alias("distinct_children"),
                 F.max("is_ticket").alias("parent_found"))
            .filter(F.col("children") > 0)
            .select(F.col("key").alias("parent_id"), "children", "distinct_children",
                    "parent_found"))


def file_lineage(bronze: DataFrame, landed: DataFrame) -> DataFrame:
    """Per landed extract file: rows, tickets, opening-time range, landing facts."""
    t = parse_timestamp("opened_at")
    per_file = bronze.groupBy("source_file").agg(
        _count().alias("rows"),
        F.count_distinct("incident_id").alias("tickets"),
        F.min(t).alias("first_opened_at"),
        F.max(t).alias("last_opened_at"),
    )
    files = landed.select(F.col("file_name").alias("source_file"), "landed_at",
                          F.col("committed_at").isNotNull().alias("committed"))
    return per_file.join(files, "source_file", "left")


def late_arrivals(bronze: DataFrame, landed: DataFrame, late_days: int = 14) -> DataFrame:
    """Delay from opening day to landing day, per opening month."""
    opened = parse_timestamp("opened_at")
    rows = (bronze.select("source_file", opened.alias("_opened"))
            .filter(F.col("_opened").isNotNull())
            .join(landed.select(F.col("file_name").alias("source_file"), "landed_at"),
                  "source_file"))
    delay = F.datediff(F.to_date("landed_at"), F.to_date("_opened"))
    return (rows.select(month_of("_opened").alias("month"), delay.alias("delay"))
            .groupBy("month").agg(
                _count().alias("rows"),
                F.max("delay").cast("int").alias("max_delay_days"),
                F.count_if(F.col("delay") > late_days).alias("late_rows"))
            .withColumn("late_pct", _pct("late_rows", "rows")))


EXPECTED_HEADER = SOURCE_COLUMNS


def exploration_report(bronze: DataFrame, sla_seconds: Mapping[int, int],
                       policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """Bronze quality and rule-consistency findings as (report, item, value) rows.

    All row-level checks (volume, coverage, missing values, rule audit,
    duration reconciliation, outliers) share one scan and one aggregate;
    duplicate keys and cardinalities add one aggregation each.  Everything
    runs as one job.
    """
    from ticketlake.functions.parsing import sla_for_rank

    opened = parse_timestamp("opened_at")
    stated = parse_duration("duration_s")
    implied = implied_duration(opened, parse_timestamp("resolved_at"), parse_timestamp("closed_at"))
    rank = priority_rank("priority")
    reported = token_flag("kpi_token", policy.true_token)
    rule = kpi_rule(rank, F.col("parent_id").isNotNull(), F.col("status"),
                    policy.kpi_ranks, policy.no_action_status)
    outlier = reported & (stated > sla_for_rank(rank, sla_seconds).cast("bigint")
                          * policy.outlier_factor)
    cols = [c for c in bronze.columns if not c.startswith("_")]
    known = stated.isNotNull() & implied.isNotNull()
    scalars = {
        "volume__rows": _count(),
        "coverage__first_opened_epoch_s": epoch_seconds(F.min(opened)),
        "coverage__last_opened_epoch_s": epoch_seconds(F.max(opened)),
        "coverage__unparsed_opened_at": F.count_if(opened.isNull()),
        "rule_audit__flagged_ineligible": F.count_if(reported & ~rule),
        "rule_audit__eligible_unflagged": F.count_if(~reported & rule),
        "duration__mismatched": F.count_if(known & (F.abs(stated - implied) > policy.duration_tolerance_s)),
        "duration__compared": F.count_if(known),
        "duration__outliers": F.count_if(outlier),
        "kpi__reported_rows": F.count_if(reported),
        **{f"missing_pct__{c}": F.lit(100.0) * F.count_if(F.col(c).isNull() | (F.col(c) == "nan")) / _count()
           for c in cols},
    }
    row_checks = bronze.agg(*[e.cast("double").alias(k) for k, e in scalars.items()])
    dupes = duplicate_keys(bronze).select(
        F.col("duplicate_keys").cast("double").alias("keys__duplicate_keys"),
        F.col("surplus_rows").cast("double").alias("keys__surplus_rows"))

    def long(df: DataFrame) -> DataFrame:
        return (df.unpivot([], df.columns, "name", "value")
                .select(F.split("name", "__", 2)[0].alias("report"),
                        F.split("name", "__", 2)[1].alias("item"), "value"))

    card = cardinality_profile(bronze, ["product", "category", "subcategory", "team",
                                        "config_item", "close_code"]).select(
        F.lit("cardinality").alias("report"), F.col("column_name").alias("item"),
        F.col("distinct_values").cast("double").alias("value"))
    return long(row_checks).unionByName(long(dupes)).unionByName(card)


def resolution_stats(clean: DataFrame, group: str = "team") -> DataFrame:
    """Resolution time (opening to resolution, else closure) per group and month.

    Rows whose times do not both parse count in ``rows`` but not in
    ``timed``; mean, min and max are over the timed rows.
    """
    secs = implied_duration(F.col("opened_at"), F.col("resolved_at"), F.col("closed_at"))
    return (clean.select(group, month_of("opened_date").alias("month"), secs.alias("_s"))
            .groupBy(group, "month")
            .agg(_count().alias("rows"), F.count("_s").alias("timed"),
                 F.avg("_s").alias("mean_s"), F.min("_s").alias("min_s"),
                 F.max("_s").alias("max_s")))


def breach_flag_audit(kpi: DataFrame) -> DataFrame:
    """Per month: the source's breach flag against duration over SLA.

    ``computed_breaches`` counts KPI rows whose duration exceeds their SLA;
    ``flag_only`` and ``duration_only`` count rows where just one side says
    breached (rows with an unknown side count in neither).
    """
    over = F.col("duration_s") > F.col("sla_s").cast("bigint")
    flag = F.col("kpi_breached")
    return (kpi.groupBy(month_of("opened_date").alias("month"))
            .agg(_count().alias("kpi_rows"),
                 F.count_if(flag).alias("flagged_breaches"),
                 F.count_if(over).alias("computed_breaches"),
                 F.count_if(flag & ~over).alias("flag_only"),
                 F.count_if(~flag & over).alias("duration_only")))
