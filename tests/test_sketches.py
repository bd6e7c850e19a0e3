"""Approximate jobs stay within their stated error bounds against exact answers."""

import math

from ticketlake.plans import sketches
from ticketlake.plans.oracle import reference_sql
from tests.compare import duckdb_rows


def _exact(data_dir, sql):
    return duckdb_rows(data_dir, sql)[1]


def test_duration_quantiles_within_rank_error(spark, odd):
    got = {r["priority_rank"]: r for r in sketches.approx_duration_quantiles(spark, odd).collect()}
    clean = f"({reference_sql('build_silver_incidents')})"
    rows = _exact(odd, f"SELECT priority_rank, list(duration_s ORDER BY duration_s) "
                       f"FROM {clean} WHERE duration_s IS NOT NULL GROUP BY 1")
    assert len(rows) == len(got)
    for rank, values in rows:
        r = got[rank]
        n = len(values)
        assert r["rows"] == n
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            v = r[col]
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1


def test_distinct_config_items_within_five_percent(spark, odd):
    got = {r["month"]: r for r in sketches.approx_distinct_config_items_by_month(spark, odd).collect()}
    clean = f"({reference_sql('build_silver_incidents')})"
    rows = _exact(odd, f"SELECT strftime(opened_date, '%Y-%m'), count(*), count(DISTINCT config_item) "
                       f"FROM {clean} GROUP BY 1")
    assert set(got) == {r[0] for r in rows}
    for month, n, distinct in rows:
        assert got[month]["rows"] == n
        assert abs(got[month]["distinct_config_items"] - distinct) <= 0.05 * distinct


def test_frequent_items_bounds(spark, odd):
    got = {r["config_item"]: r["approx_rows"]
           for r in sketches.approx_frequent_config_items(spark, odd).collect()}
    (n,), = _exact(odd, "SELECT count(*) FROM incident_extract")
    counts = dict(_exact(odd, "SELECT config_item, count(*) FROM incident_extract "
                              "WHERE config_item IS NOT NULL GROUP BY 1"))
    for item, c in counts.items():
        if c > 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= math.ceil(0.001 * n)
    assert None not in got


def test_frequent_items_hot_key_on_made_up_rows(spark):
    from ticketlake.operators.sketches import frequent_items
    # Made-up probe names: one probe holds a third of the rows.
    rows = [("probe-hot",)] * 3000 + [(f"ci-{i}",) for i in range(6000)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "config_item string").repartition(4)
    got = {r["config_item"]: r["approx_rows"] for r in frequent_items(df, "config_item", 0.01, 100).collect()}
    assert set(got) == {"probe-hot"}
    assert abs(got["probe-hot"] - 3000) <= len(rows) / 101
