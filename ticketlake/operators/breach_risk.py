"""How many SLA breaches to expect among incidents, judged when they open.

A logistic regression gives every KPI incident a breach probability from its
priority, classification, team, channel and opening time.  Nothing that becomes
known later is an input.  It learns from the most recent months, because
breach rates move with the volume regime.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.session import checkpointed

SEGMENTS = ("product", "category", "team")
INPUTS = ("priority", "product", "category", "team", "channel", "weekday", "part_of_day")


def opening_facts(incidents: DataFrame, channel: str = "Monitoramento") -> DataFrame:
    """KPI incidents with a known opening day: the model's inputs, the segments and the outcome."""
    def text(c):
        return F.coalesce(c.cast("string"), F.lit("-"))

    monitored = F.coalesce(F.col("opened_by") == channel, F.lit(False))
    return incidents.where("kpi_reported AND opened_date IS NOT NULL").select(
        "opened_date", *[F.col(c).alias(f"segment_{c}") for c in SEGMENTS],
        F.coalesce("kpi_breached", F.lit(False)).cast("double").alias("breached"),
        text(F.col("priority_rank")).alias("priority"), *[text(F.col(c)).alias(c) for c in SEGMENTS],
        text(monitored).alias("channel"), text(F.dayofweek("opened_date")).alias("weekday"),
        text(F.floor(F.hour("opened_at") / 6)).alias("part_of_day"))


def train_risk_model(facts: DataFrame, before: dt.date, months: int = 3) -> PipelineModel:
    """Fit on incidents of the ``months`` before ``before``, of which equal ones are combined first."""
    recent = facts.where((F.col("opened_date") < F.lit(before)) & (F.col("opened_date") >= F.add_months(F.lit(before), -months)))
    # Every stage of the pipeline reads these few rows again.
    rows = checkpointed(recent.groupBy(*INPUTS, "breached").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    indexed, coded = [f"{c}_index" for c in INPUTS], [f"{c}_code" for c in INPUTS]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(INPUTS), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=coded, handleInvalid="keep"),
        VectorAssembler(inputCols=coded, outputCol="features"),
        LogisticRegression(labelCol="breached", weightCol="weight", regParam=0.001, maxIter=50)]).fit(rows)


def with_risk(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """``facts`` with the probability that each incident breaches its SLA."""
    scored = model.transform(facts).withColumn("risk", vector_to_array("probability")[1])
    return scored.select(*facts.columns, "risk")


def rank_segments(scored: DataFrame) -> DataFrame:
    """Expected and actual breaches per product, category and team, most expected first."""
    parts = [scored.groupBy(F.col(f"segment_{c}").alias("segment")).agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("risk").alias("expected_breaches"),
        F.sum("breached").cast("bigint").alias("actual_breaches")).withColumn("segment_type", F.lit(c)) for c in SEGMENTS]
    ranked = Window.partitionBy("segment_type").orderBy(F.desc("expected_breaches"), F.asc_nulls_first("segment"))
    return reduce(DataFrame.unionByName, parts).select(
        "segment_type", "segment", "incidents", "expected_breaches", "actual_breaches", F.row_number().over(ranked).alias("risk_rank"))


def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Predicted against actual breach rate by band of probability."""
    band = F.least(F.floor(F.col("risk") * bands), F.lit(bands - 1)).cast("int")
    return scored.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("incidents"), F.avg("risk").alias("predicted_rate"),
                                                  F.avg("breached").alias("actual_rate"))
