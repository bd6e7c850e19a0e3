"""Months in which incident volume changed its level for good.

A series is cut into runs of at least three months.  The cut that counts has
the smallest sum of squared distances between ln(1 + incidents) and its run's
mean, plus a price per run, so a run must explain more than it costs.  Spark
counts the incidents; what remains is one short series per cohort and product.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.parsing import month_of
from ticketlake.policy import DEFAULT_POLICY, IncidentPolicy
from ticketlake.session import ship_with_tasks

LEAST_MONTHS = 3
RUN_PRICE = 1.0
TIE = 1e-9


def cheapest_cut(incidents: np.ndarray, least: int = LEAST_MONTHS, price: float = RUN_PRICE) -> list[int]:
    """Where the runs after the first begin.

    Of cuts within ``TIE`` of the cheapest, the one with the fewest runs, and
    then the earliest shifts, counts.
    """
    x, n = np.log1p(incidents.astype(float)), len(incidents)
    cost = np.full((n + 1, n + 1), np.inf)
    for start in range(n):
        for end in range(start + least, n + 1):
            run = x[start:end]
            cost[start, end] = ((run - run.mean()) ** 2).sum() + price
    # rest[k][i]: the cheapest cut of the months from i on into k runs.
    rest = [np.where(np.arange(n + 1) == n, 0.0, np.inf)]
    while len(rest) <= n // least:
        rest.append((cost + rest[-1]).min(axis=1))
    limit = min(r[0] for r in rest) + TIE
    runs = next((k for k, r in enumerate(rest) if r[0] <= limit), 0)
    shifts, at, spent = [], 0, 0.0
    for left in range(runs - 1, 0, -1):
        end = int(np.flatnonzero(spent + cost[at] + rest[left] <= limit)[0])
        spent += cost[at, end]
        shifts.append(end)
        at = end
    return shifts


def monthly_series(current: DataFrame, months: list[str], policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """``(cohort, product, months)``: incidents by month for every cohort, whole (NULL product) and by product."""
    month = month_of("opened_date")
    counted = (current.where(month.between(months[0], months[-1]))
               .groupBy("product", month.alias("month"),
                        F.coalesce(F.col("opened_by") == policy.monitoring_channel, F.lit(False)).alias("monitoring"),
                        F.coalesce("kpi_reported", F.lit(False)).alias("kpi"))
               .agg(F.count(F.lit(1)).alias("incidents")))
    cohorts = F.array_compact(F.array(F.lit("all"), *[F.when(F.col(c), F.lit(c)) for c in ("monitoring", "kpi")]))
    parts = counted.select("month", "incidents", F.explode(cohorts).alias("cohort"),
                           F.explode(F.array("product", F.lit(None))).alias("product"))
    return (parts.groupBy("cohort", "product", "month").agg(F.sum("incidents").alias("incidents"))
            .groupBy("cohort", "product").agg(F.map_from_entries(F.collect_list(F.struct("month", "incidents"))).alias("months")))


def regime_shifts(current: DataFrame, first_year: int = 2023, last_year: int = 2025,
                  policy: IncidentPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per lasting change of volume: when, for how many months, and the monthly means around it."""
    months = [f"{year}-{month:02}" for year in range(first_year, last_year + 1) for month in range(1, 13)]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for cohort, product, counts in zip(batch["cohort"], batch["product"], batch["months"]):
                counts = dict(counts)
                series = np.array([counts.get(m, 0) for m in months])
                edges = [0, *cheapest_cut(series), len(months)]
                for a, b, c in zip(edges, edges[1:], edges[2:]):
                    rows.append((cohort, product, months[b], c - b, series[a:b].mean(), series[b:c].mean()))
            yield pd.DataFrame(rows, columns=["cohort", "product", "shift_month", "months", "mean_before", "mean_after"])

    return monthly_series(current, months, policy).mapInPandas(
        find, "cohort string, product string, shift_month string, months int, mean_before double, mean_after double")


ship_with_tasks(sys.modules[__name__])
