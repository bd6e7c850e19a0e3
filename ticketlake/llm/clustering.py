"""Centroid clustering over exact whole numbers, with a distance matrix kept up to date.

Every vector carries its dot product with every centroid.  When a centroid
moves, only the components that changed are multiplied and added to the stored
products; the nearest centroid then follows from them.  All sums are whole
numbers, so the result depends neither on the order of rows nor on how Spark
divides them.

What reaches the driver is one row per centroid and round.  A table of the
vectors is written per round; it replaces the one before.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.stored import Latest
from ticketlake.session import ship_with_tasks

# Larger whole numbers could make a squared distance overflow.
LARGEST = 2**24


@dataclass(frozen=True)
class Clustering:
    """``(id, cluster, distance)`` per vector, distances squared, and every centroid's components."""

    vectors: DataFrame
    centroids: list[list[int]]


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``(id, components)`` with each component x as floor(scale * x).

    Vectors that are null, of another length, or with a null, infinite or NaN
    component are left out.  A component beyond ``LARGEST`` raises an error.
    """
    def usable(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    def whole(x):
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) <= LARGEST, scaled.cast("int")).otherwise(
            F.raise_error(F.lit("vector component too large for exact distances")).cast("int"))

    vector = F.col(f"`{vector_col}`")
    return (vectors.where((F.size(vector) == dimensions) & F.forall(vector, usable))
            .select(F.col(f"`{id_col}`").alias("id"), F.transform(vector, whole).alias("components")))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of 64-bit numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _assigner(centroids: np.ndarray, before: np.ndarray | None):
    """Updates the dot products from ``before`` to ``centroids`` and takes the nearest."""
    lengths = (centroids * centroids).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column("components"))
            if before is None:
                dots = rows @ centroids.T
            else:
                dots = _matrix(batch.column("dots")).copy()
                for k in np.flatnonzero((centroids != before).any(axis=1)):
                    moved = np.flatnonzero(centroids[k] != before[k])
                    dots[:, k] += rows[:, moved] @ (centroids[k] - before[k])[moved]
            distances = (rows * rows).sum(axis=1)[:, None] + lengths - 2 * dots
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("components"), _lists(dots), pa.array(nearest.astype(np.int32)),
                 pa.array(distances[np.arange(len(rows)), nearest])],
                ["id", "components", "dots", "cluster", "distance"])

    return assign


def _moved(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; one without vectors stays."""
    sums = [F.sum(F.col("components")[i]).alias(str(i)) for i in range(centroids.shape[1])]
    means = centroids.copy()
    for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        means[row[0]] = [total // row[1] for total in row[2:]]
    return means


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` moves.

    The first centroids are the vectors whose SHA-256 of ``seed:id`` is
    smallest, ties by components; a null id counts as empty.  Ties between
    centroids go to the one with the smaller number.  Repeated rows are
    separate vectors.  With fewer vectors than ``clusters`` each is a first
    centroid; an empty table gives no rows and no centroids.
    """
    rows = whole_vectors(vectors, dimensions, scale, id_col, vector_col)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    first = rows.orderBy(F.sha2(name, 256), "components").limit(clusters).select("components").collect()
    centroids, before = np.array([r[0] for r in first], dtype=np.int64).reshape(-1, dimensions), None
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, components array<int>, dots array<bigint>, cluster int, distance bigint"
    if not len(centroids):
        return Clustering(vectors.sparkSession.createDataFrame([], f"`{id_col}` {id_type}, cluster int, distance bigint"), [])
    table = Latest("clustered-vectors")
    assigned = table.store(rows.mapInArrow(_assigner(centroids, None), schema))
    for _ in range(rounds):
        before, centroids = centroids, _moved(assigned, centroids)
        if (centroids == before).all():
            break
        assigned = table.store(assigned.mapInArrow(_assigner(centroids, before), schema))
    return Clustering(assigned.select(F.col("id").alias(id_col), "cluster", "distance"), centroids.tolist())


ship_with_tasks(sys.modules[__name__])
