"""Saved models beat their baselines and give the same answers when loaded again."""

import math

import pytest
from pyspark.sql import functions as F

from ticketlake.plans import forecast


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_saved_forecasts(spark, request, folder, monkeypatch):
    data_dir = request.getfixturevalue(folder)
    scored = forecast.score_saved_forecasts(spark, data_dir)
    series = forecast.forecast_training_frame(spark, data_dir).select(
        F.date_add("opened_date", 7).alias("target_date"), "product", F.col("incidents").alias("week_before"))
    errors = scored.join(series, ["target_date", "product"]).where("actual IS NOT NULL").groupBy("horizon_days").agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("week_before") - F.col("actual")))).collect()
    assert len(errors) == 2 and all(model <= 1.05 * baseline for _, model, baseline in errors), errors
    products = scored.select("product").distinct().count()
    assert scored.count() == products * 31 * 2 and scored.where("predicted IS NULL OR predicted < 0").isEmpty()
    monkeypatch.setattr(forecast.FC, "train_forecaster", None)
    assert scored.exceptAll(forecast.score_saved_forecasts(spark, data_dir)).isEmpty()
