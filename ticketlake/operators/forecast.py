"""Next-week KPI volume forecasts from the daily series.

One regression model serves every segment, with the segment as a
categorical feature, so the model learns shared weekly and trend effects and
training cost does not multiply with the number of segments.  Training and
scoring run in MLlib (gradient-boosted trees); the split is by time, with a
gap of one horizon before the test days so no target leaks into training.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators import reasons

SERIES_FEATURES = ("incidents", "lag_1d", "lag_7d", "lag_14d", "avg_7d", "avg_14d")
CALENDAR_FEATURES = ("weekday", "month", "quarter", "is_weekend", "iso_week")


@dataclass(frozen=True)
class ForecastWindow:
    """Training cut-off and test days of a forecast run."""

    train_before: dt.date = dt.date(2025, 11, 24)
    test_start: dt.date = dt.date(2025, 12, 1)
    test_end: dt.date = dt.date(2025, 12, 24)
    label: str = "target_7d"


def training_frame(series: DataFrame, calendar: DataFrame, since: dt.date) -> DataFrame:
    """Series rows from ``since`` joined to their calendar features.

    The calendar has one row per day of a bounded range, so it is broadcast.
    """
    cal = calendar.select("opened_date", *CALENDAR_FEATURES)
    return series.filter(F.col("opened_date") >= F.lit(since)).join(F.broadcast(cal), "opened_date")


def _test_rows(frame: DataFrame, window: ForecastWindow) -> DataFrame:
    return frame.filter(F.col("opened_date").between(F.lit(window.test_start), F.lit(window.test_end)))


def seasonal_naive_errors(frame: DataFrame, segment: str,
                          window: ForecastWindow = ForecastWindow()) -> DataFrame:
    """Per segment: MAE and RMSE of predicting the count one week earlier."""
    err = F.col(window.label) - F.col("incidents")
    return (_test_rows(frame, window).groupBy(segment)
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse")))


def _features(segment: str) -> list[str]:
    return [f"{segment}_index", *SERIES_FEATURES, *CALENDAR_FEATURES]


def _prepared(frame: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c)
            for c in (*SERIES_FEATURES, *CALENDAR_FEATURES)]
    keep = [c for c in frame.columns if c not in (*SERIES_FEATURES, *CALENDAR_FEATURES)]
    return frame.select(*keep, *cols, *[F.col(c).alias(f"_raw_{c}") for c in ("incidents",)])


# Model families with their settings.
FAMILIES = {
    "gradient_boosted_trees": (GBTRegressor, {"maxIter": 25, "maxDepth": 4, "stepSize": 0.1, "subsamplingRate": 0.8}),
    "random_forest": (RandomForestRegressor, {"numTrees": 40, "maxDepth": 8, "subsamplingRate": 0.8}),
}


def train_forecaster(frame: DataFrame, segment: str, segments: int, window: ForecastWindow = ForecastWindow(),
                     seed: int = 7, family: str = "gradient_boosted_trees") -> PipelineModel:
    """Fit the multi-segment model on rows before the cut-off with a known label."""
    train = _prepared(frame).filter((F.col("opened_date") < F.lit(window.train_before))
                                    & F.col(window.label).isNotNull())
    indexer = StringIndexer(inputCol=segment, outputCol=f"{segment}_index",
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=_features(segment), outputCol="features")
    regressor, settings = FAMILIES[family]
    model = regressor(featuresCol="features", labelCol=window.label, maxBins=max(32, segments + 2),
                      seed=seed, **settings)
    return Pipeline(stages=[indexer, assembler, model]).fit(
        train.withColumn(window.label, F.col(window.label).cast("double")))


def forecast(model: PipelineModel, frame: DataFrame, segment: str,
             window: ForecastWindow = ForecastWindow()) -> DataFrame:
    """Predicted and actual next-week counts per segment and test day."""
    return _scored(model, frame, window).select("opened_date", segment, "predicted", F.col(window.label).alias("actual"))


def _scored(model: PipelineModel, frame: DataFrame, window: ForecastWindow) -> DataFrame:
    return (model.transform(_prepared(_test_rows(frame, window)))
            .withColumn("predicted", F.greatest(F.col("prediction"), F.lit(0.0))))


def forecast_reasons(model_dir: str, frame: DataFrame, segment: str,
                     window: ForecastWindow = ForecastWindow()) -> DataFrame:
    """What every feature adds to each forecast of the model saved in ``model_dir``.

    A forecast's contributions, with that of 'base', add up to the model's
    prediction, which is ``predicted`` unless it is negative.
    """
    names = [segment, *SERIES_FEATURES, *CALENDAR_FEATURES]
    scored = _scored(PipelineModel.load(model_dir), frame, window).select("opened_date", segment, "features", "predicted")
    return (reasons.with_reasons(scored, reasons.saved_trees(frame.sparkSession, model_dir), names)
            .select("opened_date", segment, "feature", "contribution", "predicted"))


def errors_on_test_days(model: PipelineModel, frame: DataFrame, window: ForecastWindow) -> DataFrame:
    """One row: labelled test rows, MAE and RMSE of the model, and RMSE of repeating the day's own count."""
    err, naive = F.col(window.label) - F.col("predicted"), F.col(window.label) - F.col("_raw_incidents")
    return _scored(model, frame, window).where(F.col(window.label).isNotNull()).agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(naive * naive)).alias("baseline_rmse"))


def forecast_volume(frame: DataFrame, segment: str, model_dir: str | None = None,
                    window: ForecastWindow = ForecastWindow()) -> tuple[PipelineModel, DataFrame]:
    """Train the multi-segment model, persist it under ``model_dir``, and
    forecast the test days.  Returns the model and the predictions."""
    segments = frame.select(segment).distinct().count()
    model = train_forecaster(frame, segment, segments, window)
    if model_dir:
        model.write().save(model_dir)
    return model, forecast(model, frame, segment, window)


def forecast_errors(predictions: DataFrame, baseline: DataFrame, segment: str) -> DataFrame:
    """Per segment: forecast MAE and RMSE next to the baseline's MAE."""
    err = F.col("actual") - F.col("predicted")
    model_err = predictions.groupBy(segment).agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"))
    return model_err.join(baseline.select(segment, F.col("mae").alias("baseline_mae")),
                          segment, "left")


def feature_importances(model: PipelineModel, segment: str) -> list[tuple[str, float]]:
    """(feature, importance) of the trained trees, most important first."""
    trees = model.stages[-1]
    pairs = list(zip(_features(segment), trees.featureImportances.toArray().tolist()))
    return sorted(pairs, key=lambda p: -p[1])
