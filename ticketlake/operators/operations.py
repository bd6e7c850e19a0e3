"""What a service desk watches day by day: alert noise, backlog and rising volumes.

All operators take clean incidents with one row per ticket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.policy import DEFAULT_POLICY, IncidentPolicy


def _joined_runs(runs: DataFrame, by: list[str], gap_minutes: int) -> DataFrame:
    """Runs of alerts that follow each other within the gap become one."""
    in_order = Window.partitionBy(*by).orderBy("started_at")
    earliest = F.lag("last_alert_at").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    starts = F.coalesce(F.col("started_at") > earliest, F.lit(True)).cast("int")
    return (runs.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(in_order))
            .groupBy(*by, "episode")
            .agg(F.min("started_at").alias("started_at"), F.max("last_alert_at").alias("last_alert_at"),
                 F.sum("alerts").alias("alerts"), F.sum("kpi_alerts").alias("kpi_alerts")).drop("episode"))


def alert_episodes(current: DataFrame, gap_minutes: int = 30, policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """Monitoring alerts of one configuration item at most ``gap_minutes`` apart, as one row.

    Episodes are first formed within each day and then joined across days, so
    a noisy probe's alerts are never sorted in one task.
    """
    alerts = (current.where((F.col("opened_by") == policy.monitoring_channel)
                            & F.col("config_item").isNotNull() & F.col("opened_at").isNotNull())
              .groupBy("config_item", "opened_date", F.col("opened_at").alias("started_at"))
              .agg(F.count(F.lit(1)).alias("alerts"), F.count_if("kpi_reported").alias("kpi_alerts"))
              .withColumn("last_alert_at", F.col("started_at")))
    daily = _joined_runs(alerts, ["config_item", "opened_date"], gap_minutes)
    return (_joined_runs(daily, ["config_item"], gap_minutes)
            .select("config_item", "started_at", "last_alert_at", "alerts", "kpi_alerts"))


def open_backlog(current: DataFrame) -> DataFrame:
    """Per team and day: incidents opened, ended and open at the day's end, quiet days included.

    An incident ends when resolved, else when closed.  Days run from the first
    to the last opening; one that ended before it opened is never open.
    """
    spans = current.where("opened_at is not null").select(
        "team", "opened_date", F.to_date(F.coalesce("resolved_at", "closed_at")).alias("ended_date"))
    first, last = spans.agg(F.min("opened_date"), F.max("opened_date")).first()
    start, end = (F.lit(day).cast("date") for day in (first, last))

    def event(day, opened: int, ended: int, change: int):
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(ended).alias("ended"), F.lit(change).alias("change"))

    opened, ended = F.col("opened_date"), F.col("ended_date")
    leaves = F.when(ended.isNotNull(), F.greatest(opened, ended))
    events = spans.select("team", F.inline(F.array(event(opened, 1, 0, 1), event(ended, 0, 1, 0), event(leaves, 0, 0, -1))))
    counts = events.where(F.col("day").between(start, end)).groupBy("team", "day").agg(
        *[F.sum(c).alias(c) for c in ("opened", "ended", "change")])
    quiet = counts.select("team").distinct().select(
        "team", F.explode(F.sequence(start, end)).alias("day"), *[F.lit(0).cast("long").alias(c) for c in ("opened", "ended", "change")])
    so_far = Window.partitionBy("team").orderBy("day")
    return (counts.unionByName(quiet).repartition("team").groupBy("team", "day")
            .agg(*[F.sum(c).alias(c) for c in ("opened", "ended", "change")])
            .select("day", "team", "opened", "ended", F.sum("change").over(so_far).alias("open_at_end")))


def rising_priorities(current: DataFrame, ranks: tuple[int, ...] = (2, 3), deviations: float = 3.0,
                      policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """Days on which a product's KPI incidents of a rank far exceed those of the weeks before.

    The last 7 days are compared with a quarter of the 28 days before them, at
    least 1; a rise counts beyond ``deviations`` square roots of that.  Each
    daily count is added to the 35 days it matters to, so no day needs a join.
    """
    recent, history = 7, 28
    counts = (current.where(F.col("kpi_reported") & F.col("priority_rank").isin(*ranks) & F.col("opened_date").isNotNull())
              .groupBy("product", "priority_rank", "opened_date").agg(F.count(F.lit(1)).alias("n")))
    ages = F.posexplode(F.sequence("opened_date", F.date_add("opened_date", recent + history - 1))).alias("age", "day")
    sums = (counts.select("product", "priority_rank", "n", ages)
            .where(F.col("day").between(F.lit(policy.calendar_start + dt.timedelta(recent + history - 1)), F.lit(policy.calendar_end)))
            .groupBy("day", "product", "priority_rank")
            .agg(F.sum(F.when(F.col("age") < recent, F.col("n")).otherwise(0)).alias("recent_7d"),
                 (F.sum(F.when(F.col("age") >= recent, F.col("n")).otherwise(0)) * recent / history).alias("baseline_7d")))
    expected = F.greatest("baseline_7d", F.lit(1.0))
    return sums.where(F.col("recent_7d") - expected > deviations * F.sqrt(expected))
