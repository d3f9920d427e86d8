"""Exact k-means on whole-number vectors, with a threshold search for the nearest centroid.

The search keeps one sorted list of the centroids per dimension. From a
vector's own value it walks outward in every list at once and compares the
vector with each centroid that it meets. The squared gaps at the frontiers add
up to the least distance of any centroid not met yet, so the walk ends once
that sum is larger than the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.llm.scratch import written
from squadmetrics.llm.vectors import matrix

DIMENSION = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
# Squared distances of whole numbers below this fit 64 bits in up to 128 dimensions.
LARGEST = 1 << 27
# Vectors searched together.
TOGETHER = 2048


def clustered(
    table: DataFrame, id: str = "vec_id", vector: str = "embedding", dimension: int = DIMENSION, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = "3"
) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid`` for every vector that takes part.

    These are the vectors with exactly ``dimension`` components, none null or
    non-finite; each component x counts as floor(1024 x). A vector with a
    component of 2^27 or more after that takes no part, since its distances do
    not fit 64 bits. The first centroids are the vectors whose ids have the
    least SHA-256 of ``seed:id``. In every round each vector joins its nearest
    centroid (the first of equally near ones), which then moves to the floor of
    its vectors' mean; a centroid without vectors stays. Fewer vectors than
    ``clusters`` make fewer clusters, and equal rows count as often as they stand.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * SCALE))
    fits = (F.size(vector) == dimension) & F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE))
    rows = written(table.where(fits).select(F.col(id).alias("id"), scaled.alias("vector")), "whole-number-vectors")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.select(order.alias("order"), "id", "vector").orderBy(F.asc_nulls_last("order"), "vector").limit(clusters)
    centroids = np.array([r.vector for r in first.collect()], np.int64).reshape(-1, dimension)
    for _ in range(rounds):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(matrix(batch.column("vector"), dimension), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long"
    assigned = written(rows.mapInArrow(assign, schema), "assigned-vectors")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster.
    sums = {r.cluster: r.cluster_inertia for r in inertia.collect()}
    of_cluster = table.sparkSession.createDataFrame(
        [(k, sums[k], sum(sums.values()), c.tolist()) for k, c in enumerate(centroids) if k in sums],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(of_cluster), "cluster").select(F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; tasks send one sum per cluster and dimension."""
    n, dimension = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((n, dimension), object), np.zeros(n, np.int64)
        for batch in batches:
            vectors = matrix(batch.column("vector"), dimension)
            cluster, _ = nearest_centroids(vectors, centroids)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            if len(found):
                total[found] += np.add.reduceat(vectors[order], starts)
                count += np.bincount(cluster, minlength=n)
        for k in np.flatnonzero(count):
            yield pa.RecordBatch.from_pydict({"cluster": [int(k)], "n": [int(count[k])], "total": [[str(x) for x in total[k]]]})

    parts = rows.mapInArrow(sums, "cluster long, n long, total array<string>")
    summed = parts.select("cluster", "n", F.posexplode("total").alias("at", "total")).groupBy("cluster", "at").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )
    moved = centroids.copy()
    for r in summed.collect():
        moved[r.cluster, r.at] = int(r.total) // r.n
    return moved


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``vectors`` the nearest centroid, the first of equally near ones, and its squared distance."""
    lists = np.argsort(centroids, 0, kind="stable")
    values = np.take_along_axis(centroids, lists, 0)
    cluster, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    for i in range(0, len(vectors), TOGETHER):
        cluster[i : i + TOGETHER], distance[i : i + TOGETHER] = _walk(vectors[i : i + TOGETHER], centroids, lists, values)
    return cluster, distance


def _walk(vectors: np.ndarray, centroids: np.ndarray, lists: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, dimension = vectors.shape
    k = len(centroids)
    far = np.iinfo(np.int64).max
    best, cluster = np.full(n, far), np.full(n, k)
    met = np.zeros((n, k), bool)
    dimensions = np.arange(dimension)
    above = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in dimensions], 1)
    below = above - 1
    active = np.arange(n)
    while len(active):
        up, down, own = above[active], below[active], vectors[active]
        gap_up = np.where(up < k, values[np.minimum(up, k - 1), dimensions] - own, far)
        gap_down = np.where(down >= 0, own - values[np.maximum(down, 0), dimensions], far)
        rises = gap_up <= gap_down
        gaps = np.minimum(gap_up, gap_down)
        # A centroid further out in every list is at least as far as the frontiers together.
        # Where one list is at its end, every centroid has been met.
        ended = (gaps == far).any(1)
        frontier = np.where(gaps == far, 0, gaps)
        going = ~ended & ((frontier * frontier).sum(1) <= best[active])
        active, up, down, rises = active[going], up[going], down[going], rises[going]
        reached = lists[np.where(rises, up, down), dimensions]
        new = np.zeros((len(active), k), bool)
        np.put_along_axis(new, reached, True, 1)
        row, centroid = np.nonzero(new & ~met[active])
        met[active] |= new
        apart = vectors[active[row]] - centroids[centroid]
        squared = (apart * apart).sum(1)
        # The least distance of each vector, and of equal ones the first centroid.
        order = np.lexsort((centroid, squared, row))
        row, centroid, squared = row[order], centroid[order], squared[order]
        head = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else row
        vector, centroid, squared = active[row[head]], centroid[head], squared[head]
        nearer = (squared < best[vector]) | ((squared == best[vector]) & (centroid < cluster[vector]))
        best[vector[nearer]], cluster[vector[nearer]] = squared[nearer], centroid[nearer]
        above[active] = up + rises
        below[active] = down - ~rises
    return cluster, best
