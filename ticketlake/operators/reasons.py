"""How much each input feature raised or lowered a single forecast.

The contribution of a feature is its Shapley value: its effect on the forecast,
averaged over all orders in which the features can become known.  While a
feature is unknown, its splits average both branches by the rows the tree was
trained on.  Every leaf is a small game of its own in which only the features
on its path take part, so its values depend on nothing but which of them lead
towards the leaf.  Those few cases are worked out once per leaf; the tasks then
only look them up.
"""

from __future__ import annotations

import sys
from itertools import combinations
from math import factorial, prod

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import ship_with_tasks


def saved_trees(spark: SparkSession, model_dir: str) -> list[tuple[float, dict]]:
    """``(weight, nodes by id)`` of every boosted tree of the saved pipeline's last stage.

    The number of nodes is bounded by the trees' number and depth.
    """
    stages = PipelineModel.load(model_dir).stages
    trees = [(weight, {}) for weight in stages[-1].treeWeights]
    for row in spark.read.parquet(f"{model_dir}/stages/{len(stages) - 1}_{stages[-1].uid}/data").collect():
        trees[row["treeID"]][1][row["nodeData"]["id"]] = row["nodeData"].asDict(recursive=True)
    return trees


def leaf_paths(nodes: dict, at: int = 0, path: tuple = ()) -> list[tuple[float, tuple]]:
    """``(prediction, path)`` per leaf; a path has ``(split, went left, share of the rows that did so)`` per node."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return [(node["prediction"], path)]
    found = []
    for child in ("leftChild", "rightChild"):
        share = nodes[node[child]]["rawCount"] / node["rawCount"]
        found += leaf_paths(nodes, node[child], (*path, (node["split"], child == "leftChild", share)))
    return found


def shapley_values(value: float, shares: list[float]) -> np.ndarray:
    """Contributions of a leaf's features for every set of features that lead towards it.

    Row ``r`` is for the features whose bits are set in ``r``.  A feature left
    unknown leads there for its share of the rows.  The table doubles with
    every feature on the path, of which there are no more than the tree is deep.
    """
    count = len(shares)
    table = np.zeros((1 << count, count))
    for row in range(1 << count):
        leads = [row >> i & 1 for i in range(count)]
        for i in range(count):
            others = [j for j in range(count) if j != i]
            expected = sum(factorial(size) * factorial(count - size - 1) / factorial(count)
                           * prod(leads[j] if j in known else shares[j] for j in others)
                           for size in range(count) for known in combinations(others, size))
            table[row, i] = value * (leads[i] - shares[i]) * expected
    return table


def contributions(vector: Column, trees: list[tuple[float, dict]], features: int) -> Column:
    """Per feature of ``vector`` its contribution, and last the prediction with no feature known."""
    base, leaves = 0.0, []
    for weight, nodes in trees:
        for prediction, path in leaf_paths(nodes):
            on_path = sorted({split["featureIndex"] for split, _, _ in path})
            shares = [prod(share for split, _, share in path if split["featureIndex"] == f) for f in on_path]
            base += weight * prediction * prod(shares)
            leaves.append((on_path, [(split, left) for split, left, _ in path], shapley_values(weight * prediction, shares)))

    def goes_left(values: np.ndarray, split: dict) -> np.ndarray:
        bounds = split["leftCategoriesOrThreshold"]
        return values <= bounds[0] if split["numCategories"] < 0 else np.isin(values, bounds)

    @F.pandas_udf("array<double>")
    def explain(vectors: pd.Series) -> pd.Series:
        rows = np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, features))
        out = np.zeros((len(rows), features + 1))
        out[:, features] = base
        for on_path, splits, table in leaves:
            leads = {f: np.ones(len(rows), dtype=bool) for f in on_path}
            for split, left in splits:
                leads[split["featureIndex"]] &= goes_left(rows[:, split["featureIndex"]], split) == left
            case = sum((leads[f].astype(int) << i for i, f in enumerate(on_path)), np.zeros(len(rows), dtype=int))
            out[:, on_path] += table[case]
        return pd.Series(list(out))

    return explain(vector_to_array(vector))


def with_reasons(scored: DataFrame, trees: list[tuple[float, dict]], names: list[str]) -> DataFrame:
    """``scored`` with one row per feature of its ``features`` vector and one for 'base': ``feature``, ``contribution``."""
    labels = F.array(*[F.lit(name) for name in (*names, "base")])
    # Named before the explode, so that the contributions are computed once per row.
    explained = scored.withColumn("_reasons", F.arrays_zip(labels.alias("feature"),
                                                           contributions(F.col("features"), trees, len(names)).alias("contribution")))
    return explained.select(*scored.columns, F.inline("_reasons"))


ship_with_tasks(sys.modules[__name__])
