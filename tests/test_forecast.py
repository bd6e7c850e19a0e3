"""Forecasts: time split, non-negative predictions, and the quality bar."""

from pyspark.sql import functions as F

from ticketlake.plans import forecast


def test_forecast_beats_seasonal_baseline(spark, sf001):
    pred = forecast.forecast_kpi_volume(spark, sf001)
    frame = forecast.forecast_training_frame(spark, sf001)
    days = pred.select("opened_date").distinct().collect()
    assert {d[0].isoformat() for d in days} == {f"2025-12-{i:02d}" for i in range(1, 25)}
    assert pred.filter(F.col("predicted") < 0).count() == 0
    joined = pred.join(frame.select("opened_date", "product", "incidents"), ["opened_date", "product"])
    assert joined.count() == pred.count() == frame.filter(
        F.col("opened_date").between("2025-12-01", "2025-12-24")).count()
    m = joined.agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("model"),
                   F.avg(F.abs(F.col("actual") - F.col("incidents"))).alias("naive")).first()
    assert m["model"] <= 1.05 * m["naive"]


def test_error_report_rmse_not_below_mae(spark, sf001):
    rows = forecast.forecast_error_by_segment(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["rmse"] + 1e-9 >= r["mae"]
        assert r["days"] == 24


def test_feature_importances_cover_all_features(spark, sf001):
    rows = forecast.forecast_feature_importances(spark, sf001).collect()
    assert len(rows) == 12
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-6


def test_category_forecast_beats_seasonal_baseline(spark, sf001):
    from ticketlake.operators import forecast as FC
    from ticketlake.operators import series as S
    from ticketlake.plans import inputs
    pred = forecast.forecast_category_volume(spark, sf001)
    series = S.series_features(inputs.kpi(spark, sf001), "category")
    frame = FC.training_frame(series, S.calendar_features(spark), forecast.STABLE_SINCE)
    joined = pred.join(frame.select("opened_date", "category", "incidents"),
                       ["opened_date", "category"])
    assert joined.count() == pred.count() == 24 * frame.select("category").distinct().count()
    assert pred.filter(F.col("predicted") < 0).count() == 0
    m = joined.agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("model"),
                   F.avg(F.abs(F.col("actual") - F.col("incidents"))).alias("naive")).first()
    assert m["model"] <= 1.05 * m["naive"]
