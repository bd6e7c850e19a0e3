"""Forecast jobs: training frame, baseline, model, errors and importances."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.operators import breach_risk as R
from ticketlake.operators import forecast as FC
from ticketlake.operators import series as S
from ticketlake.plans import inputs
from ticketlake.plans.current import silver_current_incidents
from ticketlake.session import checkpointed, new_work_dir
from ticketlake.sources.tables import TableSet, active_set, input_version, publish_table, switch_set

# Start of the stable regime used for training.
STABLE_SINCE = dt.date(2025, 1, 1)
WINDOW = FC.ForecastWindow()
HORIZONS = (1, 7)
LAST_DAY = dt.date(2025, 12, 31)
RISK_MONTH = dt.date(2025, 12, 1)
COMPARED_MONTHS = (dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2025, 12, 1))


def _frame(spark: SparkSession, data_dir: str, segment: str) -> DataFrame:
    series = S.series_features(inputs.kpi(spark, data_dir), segment)
    return checkpointed(FC.training_frame(series, S.calendar_features(spark), STABLE_SINCE))


def forecast_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product series joined to the calendar from the stable period on."""
    return _frame(spark, data_dir, "product")


def seasonal_naive_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-weekday-last-week baseline errors per product."""
    return FC.seasonal_naive_errors(_frame(spark, data_dir, "product"), "product", WINDOW)


def _trained(spark: SparkSession, data_dir: str, segment: str):
    frame = _frame(spark, data_dir, segment)
    model, predictions = FC.forecast_volume(frame, segment,
                                            new_work_dir(spark, f"model-{segment}"), WINDOW)
    return frame, model, predictions


def forecast_kpi_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-week daily KPI volume per product for the test days."""
    return _trained(spark, data_dir, "product")[2]


def forecast_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-week daily KPI volume per category for the test days."""
    return _trained(spark, data_dir, "category")[2]


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast MAE and RMSE per product beside the baseline's MAE."""
    frame, _, predictions = _trained(spark, data_dir, "product")
    baseline = FC.seasonal_naive_errors(frame, "product", WINDOW)
    return FC.forecast_errors(predictions, baseline, "product")


def forecast_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global importance of each input feature of the product model."""
    _, model, _ = _trained(spark, data_dir, "product")
    pairs = FC.feature_importances(model, "product")
    ranked = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (spark.createDataFrame(pairs, "feature string, importance double")
            .select(F.row_number().over(ranked).alias("rank"), "feature", "importance"))


def saved_models(spark: SparkSession, data_dir: str, frame: DataFrame) -> dict[int, str]:
    """Where the product model of every horizon is saved.

    Models are trained where none is saved yet or the extracts have changed
    since; all horizons are replaced together.
    """
    root, version = inputs.kept_tables(spark, data_dir), input_version(spark, data_dir, "incident_extract", "sla_policy")
    saved = active_set(spark, "models", root)
    if saved.made_from != version:
        segments, paths = frame.select("product").distinct().count(), {}
        for days in HORIZONS:
            model = FC.train_forecaster(frame, "product", segments, replace(WINDOW, label=f"target_{days}d"))
            paths[str(days)] = new_work_dir(spark, f"model-product-{days}d")
            model.write().save(paths[str(days)])
        saved = TableSet(paths, version)
        switch_set(spark, "models", root, saved)
    return {int(days): path for days, path in saved.paths.items()}


def score_saved_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI incidents per product for the next day and the same day next week, from saved models.

    The forecasts are published as ``forecast.kpi_volume`` for dashboards.
    """
    frame, scored = _frame(spark, data_dir, "product"), None
    for days, path in saved_models(spark, data_dir, frame).items():
        window = replace(WINDOW, label=f"target_{days}d", test_end=LAST_DAY)
        rows = FC.forecast(PipelineModel.load(path), frame, "product", window).select(
            "opened_date", "product", F.lit(days).alias("horizon_days"),
            F.date_add("opened_date", days).alias("target_date"), "predicted", "actual")
        scored = rows if scored is None else scored.unionByName(rows)
    return publish_table(scored, "forecast", "kpi_volume", inputs.warehouse(spark))


def forecast_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each input feature raised or lowered every forecast of the saved models."""
    frame, explained = _frame(spark, data_dir, "product"), None
    for days, path in saved_models(spark, data_dir, frame).items():
        window = replace(WINDOW, label=f"target_{days}d", test_end=LAST_DAY)
        rows = FC.forecast_reasons(path, frame, "product", window).select(
            "opened_date", "product", F.lit(days).alias("horizon_days"), "feature", "contribution", "predicted")
        explained = rows if explained is None else explained.unionByName(rows)
    return explained


def compare_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of both model families in each test month, and which family is the better one.

    Every model learns from days whose label was known when its month began.
    All runs are published with their settings as ``forecast.model_runs``; the
    last model of the chosen family is saved where that table says.
    """
    frame = _frame(spark, data_dir, "product")
    segments, runs, last = frame.select("product").distinct().count(), [], {}
    for family, (_, settings) in FC.FAMILIES.items():
        for month in COMPARED_MONTHS:
            after = (month + dt.timedelta(days=31)).replace(day=1)
            window = FC.ForecastWindow(month - dt.timedelta(days=7), month, after - dt.timedelta(days=1))
            last[family] = FC.train_forecaster(frame, "product", segments, window, family=family)
            errors = FC.errors_on_test_days(last[family], frame, window).first()
            runs.append((family, month.strftime("%Y-%m"), *errors, json.dumps(settings)))
    squared = {family: sum(r[2] * (r[4] or 0.0) ** 2 for r in runs if r[0] == family) for family in FC.FAMILIES}
    # The first family wins a tie.
    chosen = min(squared, key=squared.get)
    saved = new_work_dir(spark, f"model-{chosen}")
    last[chosen].write().save(saved)
    newest = COMPARED_MONTHS[-1].strftime("%Y-%m")
    rows = [(*r[:6], r[0] == chosen, r[6], saved if r[:2] == (chosen, newest) else None) for r in runs]
    table = spark.createDataFrame(rows, "model string, test_month string, test_rows bigint, mae double, rmse double, "
                                        "baseline_rmse double, chosen boolean, settings string, saved_model string")
    return publish_table(table, "forecast", "model_runs", inputs.warehouse(spark)).drop("settings", "saved_model")


def breach_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, categories and teams by the SLA breaches to expect among December's incidents.

    Saves the model and publishes ``forecast.breach_calibration``.
    """
    facts = R.opening_facts(silver_current_incidents(spark, data_dir))
    path = new_work_dir(spark, "model-breach-risk")
    R.train_risk_model(facts, RISK_MONTH).write().save(path)
    month = (F.col("opened_date") >= F.lit(RISK_MONTH)) & (F.col("opened_date") <= F.lit(LAST_DAY))
    scored = checkpointed(R.with_risk(PipelineModel.load(path), facts.where(month)).drop(*R.INPUTS))
    publish_table(R.calibration(scored), "forecast", "breach_calibration", inputs.warehouse(spark))
    return R.rank_segments(scored)
