"""Clusters against the same rounds done one vector at a time; all vectors are made up for the test."""

import hashlib
import math
import random

from ticketlake.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, id int"


def by_hand(rows, clusters, rounds, scale, seed):
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    ranked = sorted(whole, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in ranked[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        found = [(nearest(v)[1], v) for _, v in whole]
        for k in range(len(centroids)):
            if members := [v for c, v in found if c == k]:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((-1 if i is None else i, nearest(v)[1], nearest(v)[0]) for i, v in whole), centroids


def test_matches_recomputing_every_distance(spark):
    rng = random.Random(5)
    for clusters, n in ((5, 60), (4, 3)):
        good = [(i, [round(rng.uniform(-2, 2) * 8) / 8 for _ in range(6)]) for i in range(n)]
        good += [good[0], good[0], (None, [0.25] * 6), (99, [-0.0] * 6)]
        odd = [(200, None), (201, [1.0] * 5), (202, [None] + [1.0] * 5), (203, [math.nan] * 6), (204, [math.inf] + [0.0] * 5), (205, [])]
        frame = spark.createDataFrame([(*r, "x", 1) for r in good + odd], SCHEMA).repartition(3)
        found = cluster_vectors(frame, clusters=clusters, rounds=3, dimensions=6, scale=16, seed=7)
        expected, centroids = by_hand(good, clusters, 3, 16, 7)
        assert sorted((-1 if r[0] is None else r[0], r[1], r[2]) for r in found.vectors.collect()) == expected
        assert found.centroids == centroids


def test_no_vectors(spark):
    found = cluster_vectors(spark.createDataFrame([(1, [1.0], "x", 1)], SCHEMA), dimensions=6)
    assert found.vectors.columns == ["vec_id", "cluster", "distance"]
    assert found.vectors.collect() == [] and found.centroids == []
