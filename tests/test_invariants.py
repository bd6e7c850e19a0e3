"""Laws that hold between layers, whatever the data."""

import decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ticketlake.functions.parsing import parse_duration
from ticketlake.plans import silver


@settings(max_examples=60, deadline=None)
@given(st.lists(st.decimals(min_value=-10**12, max_value=10**12, places=3,
                            allow_nan=False, allow_infinity=False), min_size=1, max_size=20))
def test_duration_parse_truncates_decimal_text(spark_session_for_property, values):
    spark = spark_session_for_property
    texts = [str(v) for v in values]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string")
           .select(parse_duration("d")).collect()]
    want = [int(decimal.Decimal(t).to_integral_value(rounding=decimal.ROUND_DOWN)) for t in texts]
    assert got == want


def test_config_item_series_keeps_every_kpi_row_of_the_calendar(spark, sf001):
    series = silver.build_series_config_item(spark, sf001)
    kpi = silver.kpi_incident_rows(spark, sf001)
    expected = kpi.where("opened_date between '2023-01-02' and '2025-12-31'").groupBy("config_item").count()
    found = series.groupBy("config_item").agg(F.sum("incidents").alias("count"), F.count("opened_date").alias("days"))
    assert found.where("days != 1095").count() == 0
    assert found.where("count > 0").select("config_item", "count").exceptAll(expected).count() == 0
    assert expected.exceptAll(found.select("config_item", "count")).count() == 0
