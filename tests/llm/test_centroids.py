"""Exact clustering against plain loops, on vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from squadmetrics.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster int, id string, vector int, distance string"


def _expected(rows, dimension, clusters, rounds):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows if v and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in kept]
        groups = [[v for (_, v), g in zip(kept, of) if g == k] for k in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, c in found if c == k) for k in range(len(centres))]
    return sorted((i, c, d, inertia[c], sum(inertia), centres[c]) for i, d, c in found)


@pytest.mark.parametrize("dimension, clusters, n", [(64, 8, 300), (2, 30, 400), (3, 8, 5)])
def test_clusters_match_plain_loops(spark, dimension, clusters, n):
    rng = np.random.default_rng(n)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, dimension)) * rng.choice([0.01, 1, 30], (n, 1)))]
    rows += [(1000, None), (1001, []), (1002, [1.0] * (dimension - 1)), (1003, [1.0] * (dimension - 1) + [None])]
    rows += [(1004, [float("nan")] * dimension), (1005, [float("inf")] * dimension), (1006, [0.0] * dimension), (1007, [0.0] * dimension)]
    table = spark.createDataFrame([(i, v, 1, "x", 2, "y") for i, v in rows], SCHEMA).repartition(3)
    found = centroids.clustered(table, dimension=dimension, clusters=clusters).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in found) == _expected(rows, dimension, clusters, 10)


def test_no_vectors(spark):
    assert centroids.clustered(spark.createDataFrame([], SCHEMA)).count() == 0
    assert centroids.clustered(spark.createDataFrame([(1, [1e30] * 64, 1, "x", 2, "y")], SCHEMA)).count() == 0


def test_the_walk_stops_before_it_has_met_every_centroid():
    rng = np.random.default_rng(2)
    vectors, centres = rng.integers(-1000, 1000, (50, 2)), rng.integers(-1000, 1000, (3000, 2))
    compared = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                compared.append(np.size(at))
            return np.asarray(self)[at]

    lists = np.argsort(centres, 0, kind="stable")
    cluster, distance = centroids._walk(vectors, centres.view(Counted), lists, np.take_along_axis(centres, lists, 0))
    squared = ((vectors[:, None] - centres[None]) ** 2).sum(2)
    assert (distance == squared.min(1)).all() and (cluster == squared.argmin(1)).all()
    assert sum(compared) < 0.2 * squared.size
