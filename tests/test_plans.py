"""Physical plans: no row-at-a-time Python, no single-partition window over
incident rows, and pushdown into the Parquet scan."""

import pytest

from ticketlake.operators import series as S
from ticketlake.plans import explore, inputs, silver


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda sp, d: S.series_features(inputs.kpi(sp, d), "product"),
    lambda sp, d: silver.daily_kpi_counts(sp, d),
    lambda sp, d: explore.null_profile(sp, d),
    lambda sp, d: explore.repeated_incident_rows(sp, d),
])
def test_no_python_udf(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_kpi_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(silver.daily_kpi_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(kpi_token), EqualTo(kpi_token,SIM)]" in plan
    assert "ReadSchema: struct<product:string,opened_at:string,kpi_token:string>" in plan


def test_series_read_incidents_once_and_windows_share_one_exchange(spark, sf001):
    plan = _plan(S.series_features(inputs.kpi(spark, sf001), "product"))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SinglePartition" not in plan
