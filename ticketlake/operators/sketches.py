"""Approximate aggregates with stated error bounds.

* quantiles: Spark's Greenwald-Khanna ``percentile_approx`` with accuracy
  10,000, i.e. rank error at most n / 10,000;
* distinct counts: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation, a few KB of state per group;
* frequent items: a Misra-Gries summary of at most ``counters`` items per
  task, merged by summing; estimates undercount by at most n / (counters + 1).
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.parsing import month_of
from ticketlake.session import checkpointed, ship_with_tasks

QUANTILE_ACCURACY = 10_000


def duration_quantiles(clean: DataFrame, group: str = "priority_rank",
                       probs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact row count and approximate duration quantiles per group."""
    names = [f"p{round(p * 100):d}_s" for p in probs]
    q = F.percentile_approx("duration_s", list(probs), QUANTILE_ACCURACY)
    out = (clean.filter(F.col("duration_s").isNotNull())
           .groupBy(group).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")))
    return out.select(group, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_by_month(clean: DataFrame, col: str = "config_item",
                      rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct non-NULL values per opening month."""
    return (clean.groupBy(month_of("opened_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(col, rsd).alias(f"distinct_{col}s")))


def _misra_gries(col: str, counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict = {}
        seen = 0
        for batch in batches:
            values = batch[col]
            seen += len(values)
            for item, c in values.dropna().value_counts().items():
                kept[item] = kept.get(item, 0) + int(c)
            if len(kept) > counters:
                cut = sorted(kept.values(), reverse=True)[counters]
                kept = {i: c - cut for i, c in kept.items() if c > cut}
        yield pd.DataFrame({"item": pd.Series(list(kept), dtype=object),
                            "count": pd.Series(list(kept.values()), dtype="int64"),
                            "seen": pd.Series([0] * len(kept), dtype="int64")})
        yield pd.DataFrame({"item": pd.Series([None], dtype=object),
                            "count": pd.Series([0], dtype="int64"),
                            "seen": pd.Series([seen], dtype="int64")})
    return summarise


def frequent_items(df: DataFrame, col: str, support: float = 0.01,
                   counters: int = 2000) -> DataFrame:
    """Items holding more than ``support`` of all rows, in one bounded pass.

    Every item above ``support * n`` is returned and none below
    ``(support - 1/(counters+1)) * n``; ``approx_rows`` undercounts by at most
    ``n / (counters + 1)``.  Only the per-task summaries (at most ``counters``
    rows each) are shuffled; they are checkpointed so the input is read once.
    """
    summaries = checkpointed(df.select(F.col(col).cast("string").alias(col))
                             .mapInPandas(_misra_gries(col, counters),
                                          "item string, count long, seen long"))
    total = summaries.agg(F.sum("seen")).scalar()
    slack = 1.0 / (counters + 1)
    return (summaries.filter(F.col("item").isNotNull())
            .groupBy("item").agg(F.sum("count").alias("approx_rows"))
            .filter(F.col("approx_rows") >= (support - slack) * total)
            .select(F.col("item").alias(col), "approx_rows"))


ship_with_tasks(sys.modules[__name__])
