"""Calendar and gap-free daily KPI series with lag, mean and target features.

The series grid has one row per calendar day and segment, whatever the input
size, so the heavy work is the first partial aggregation over the KPI rows;
everything after it runs on at most days x segments rows.  Densifying uses a
generator, not a join, and the zero-fill aggregate and all the window functions
share one hash partitioning by segment, so after the first aggregation there is
a single exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.parsing import date_key
from ticketlake.policy import DEFAULT_POLICY, IncidentPolicy


def _days(start: dt.date, end: dt.date) -> Column:
    if start > end:
        raise ValueError("calendar start must not be after its end")
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))


def calendar_features(spark: SparkSession, start: dt.date = DEFAULT_POLICY.calendar_start,
                      end: dt.date = DEFAULT_POLICY.calendar_end) -> DataFrame:
    """One row per day from start to end, both included.

    weekday counts Sunday as 1 and Saturday as 7; weekday_name is English;
    iso_week is the ISO week number while year stays the calendar year.
    """
    days = spark.range(1).select(_days(start, end).alias("opened_date"))
    d = F.col("opened_date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("weekday"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.weekofyear(d).alias("iso_week"),
    )


def date_dimension(spark: SparkSession, start: dt.date = DEFAULT_POLICY.calendar_start,
                   end: dt.date = DEFAULT_POLICY.calendar_end) -> DataFrame:
    """Calendar keyed by an integer ``yyyyMMdd`` date_key, without ISO week."""
    cal = calendar_features(spark, start, end)
    return cal.select(
        F.col("opened_date").alias("date"),
        date_key("opened_date").alias("date_key"),
        "year", "month", "day", "quarter", "weekday", "weekday_name",
        "is_weekend",
    )


def daily_counts(kpi: DataFrame, segment: str = "product",
                 day: str = "opened_date") -> DataFrame:
    """KPI rows per (day, segment); sparse, NULL day and segment included."""
    return kpi.groupBy(day, segment).agg(F.count(F.lit(1)).alias("incidents"))


def mean_half_up(total: Column, count: Column, places: int) -> Column:
    """total / count rounded half away from zero, computed in decimal."""
    exact = total.cast("decimal(20,0)") / count.cast("decimal(10,0)")
    return F.round(exact, places).cast("double")


def densify_series(per_day: DataFrame, segment: str, start: dt.date, end: dt.date,
                   day: str = "opened_date") -> DataFrame:
    """Every calendar day for every segment of ``per_day``; absent counts are 0.

    Segments come from all of ``per_day`` (any date, NULL included); counts
    only from days inside the calendar.  Each segment gathers its counts, at
    most one row per calendar day, and adds a zero for every day, so
    ``per_day`` is computed once and the window functions that follow need no
    further exchange.
    """
    inside = F.col(day).between(F.lit(start), F.lit(end))
    zeros = F.transform(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")),
                        lambda d: F.struct(d.alias("day"), F.lit(0).cast("bigint").alias("incidents")))
    observed = F.collect_list(F.when(inside, F.struct(F.col(day).alias("day"), "incidents")))
    return (per_day.groupBy(segment).agg(observed.alias("observed"))
            .select(segment, F.inline(F.concat(zeros, "observed")).alias(day, "incidents"))
            .groupBy(segment, day)
            .agg(F.sum("incidents").alias("incidents")))


def _ordered(segment: str, day: str = "opened_date") -> Window:
    return Window.partitionBy(segment).orderBy(day)


def lag_features(dense: DataFrame, segment: str, lags=(1, 7, 14),
                 day: str = "opened_date") -> DataFrame:
    """lag_<k>d: the count k days earlier (NULL before the start)."""
    w = _ordered(segment, day)
    return dense.withColumns({f"lag_{k}d": F.lag("incidents", k).over(w) for k in lags})


def moving_averages(dense: DataFrame, segment: str, widths=(7, 14),
                    day: str = "opened_date") -> DataFrame:
    """avg_<w>d: trailing mean including the day, partial at the start, 2 places."""
    cols = {}
    for width in widths:
        frame = _ordered(segment, day).rowsBetween(1 - width, Window.currentRow)
        cols[f"avg_{width}d"] = mean_half_up(F.sum("incidents").over(frame),
                                             F.count("incidents").over(frame), 2)
    return dense.withColumns(cols)


def forecast_targets(dense: DataFrame, segment: str, horizons=(1, 7),
                     day: str = "opened_date") -> DataFrame:
    """target_<h>d: the count exactly h days later (NULL past the end)."""
    w = _ordered(segment, day)
    return dense.withColumns({f"target_{h}d": F.lead("incidents", h).over(w) for h in horizons})


def series_features(kpi: DataFrame, segment: str,
                    policy: IncidentPolicy = DEFAULT_POLICY,
                    day: str = "opened_date") -> DataFrame:
    """Gap-free daily series per segment with lags, trailing means and targets.

    Daily counts, densified, then lags, means and targets; all windows share
    one partitioning and ordering, so the plan has a single exchange after
    the first aggregation.
    """
    return series_of_counts(daily_counts(kpi, segment, day), segment, policy, day)


def series_of_counts(per_day: DataFrame, segment: str, policy: IncidentPolicy = DEFAULT_POLICY,
                     day: str = "opened_date") -> DataFrame:
    """``series_features`` from counts per day and segment."""
    dense = densify_series(per_day, segment, policy.calendar_start, policy.calendar_end, day)
    out = forecast_targets(moving_averages(lag_features(dense, segment, policy.lags, day),
                                           segment, policy.mean_widths, day),
                           segment, policy.horizons, day)
    return out.select(day, segment, "incidents",
                      *[f"lag_{k}d" for k in policy.lags],
                      *[f"avg_{w}d" for w in policy.mean_widths],
                      *[f"target_{h}d" for h in policy.horizons])
