"""Contributions of features to single forecasts, and the comparison of model families."""

from itertools import permutations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from ticketlake.operators import reasons
from ticketlake.plans import forecast


def expected_value(nodes, vector, known, at=0):
    """A tree's prediction while only the ``known`` features are."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    children = node["leftChild"], node["rightChild"]
    split = node["split"]
    if split["featureIndex"] in known:
        right = int(vector[split["featureIndex"]] > split["leftCategoriesOrThreshold"][0])
        return expected_value(nodes, vector, known, children[right])
    return sum(nodes[c]["rawCount"] / node["rawCount"] * expected_value(nodes, vector, known, c) for c in children)


def test_contributions_average_all_orders(spark, scratch):
    rows = spark.range(600).selectExpr("double(id % 7) a", "double(id % 11) b", "double(id * id % 13) c", "0D unused",
                                       "double(id % 7 * (id % 11) + id * id % 13) label")
    names = ["a", "b", "c", "unused"]
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                             GBTRegressor(maxIter=4, maxDepth=4, seed=1)]).fit(rows)
    model.write().save(f"{scratch}/model")
    trees = reasons.saved_trees(spark, f"{scratch}/model")
    scored = model.transform(rows.limit(12)).select("features", "prediction")
    for row in scored.select("*", reasons.contributions(F.col("features"), trees, 4).alias("found")).collect():
        orders = list(permutations(range(4)))
        value = lambda known: sum(w * expected_value(nodes, row["features"], known) for w, nodes in trees)
        for feature in range(4):
            gains = [value(set(o[:o.index(feature) + 1])) - value(set(o[:o.index(feature)])) for o in orders]
            assert row["found"][feature] == pytest.approx(sum(gains) / len(orders), abs=1e-9)
        assert row["found"][3] == 0 and row["found"][4] == pytest.approx(value(set()))
        assert sum(row["found"]) == pytest.approx(row["prediction"], abs=1e-9)


def test_reasons_add_up_to_saved_forecasts(spark, odd):
    found = forecast.forecast_reasons(spark, odd)
    keys = ["opened_date", "product", "horizon_days"]
    sums = found.groupBy(*keys, "predicted").agg(F.sum("contribution").alias("total"), F.count_distinct("feature").alias("features"))
    assert sums.where("features != 13 or abs(greatest(total, 0) - predicted) > 1e-6").isEmpty()
    scored = forecast.score_saved_forecasts(spark, odd).select(*keys, "predicted")
    assert scored.exceptAll(sums.select(*keys, "predicted")).isEmpty() and scored.count() == sums.count()
    assert found.where("feature = 'base'").select("horizon_days", "contribution").distinct().count() == 2


def test_comparison_chooses_the_smaller_error(spark, odd):
    rows = forecast.compare_forecast_models(spark, odd).collect()
    assert len(rows) == 6 and all(r["rmse"] >= r["mae"] for r in rows)
    squared = {c: sum(r["rmse"] ** 2 * r["test_rows"] for r in rows if r["chosen"] == c) for c in (True, False)}
    assert squared[True] <= squared[False]
    assert all(r["rmse"] <= 1.05 * r["baseline_rmse"] for r in rows if r["chosen"] and r["test_month"] == "2025-12")
    runs = spark.table("forecast.model_runs").where("saved_model is not null").collect()
    assert len(runs) == 1 and runs[0]["chosen"]
    assert PipelineModel.load(runs[0]["saved_model"]).stages
