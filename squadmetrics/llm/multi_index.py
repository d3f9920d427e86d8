"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised on their own, so a few centroids for
each half make many cells. A query visits cells in the order of the summed
distances of their two centroids, taken from a heap, until it has seen enough
entries, and the entries are ranked by their exact inner product. How many are
enough is measured: a sample of queries is compared with every vector first.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from squadmetrics.llm.blocks import by_group
from squadmetrics.llm.scratch import written
from squadmetrics.llm.vectors import matrix, usable

NEIGHBOURS = 20
RECALL = 0.96
# Vectors that the centroids are fitted on, and queries that the depth is measured with.
SAMPLE = 20_000
MEASURED = 200
ENTRIES_PER_CELL = 2000
MOST_CENTROIDS = 256
BLOCK_ROWS = 4096


def nearest(
    table: DataFrame, queries: Column, id: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """``query_id, rank, <id>, score``: the ``k`` rows with the largest inner product, for every row where ``queries`` holds.

    Ranks count from 1 and ties go to the smaller id. A row is no neighbour of
    rows with its own id, and rows with equal id and vector count once. With
    fewer than ``k`` candidates all are returned. Rows with a null id or a
    vector that cannot be compared (see ``vectors.usable``) take no part. Other
    columns are ignored.
    """
    rows, _, dimension = usable(table, id, vector)
    rows = rows.where("id is not null").dropDuplicates(["id", "vector"])
    asked = table.select(F.col(id).alias("id")).where(queries).distinct()
    queried = rows.join(asked, "id", "left_semi")
    # Of equal vectors only the first k + 1 ids can be among anyone's k nearest.
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = written(rows.withColumn("turn", turn).where(F.col("turn") <= k + 1).drop("turn"), "entries")
    sample = entries.orderBy(F.xxhash64("id", F.lit(23)), "id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return _ranked(entries.selectExpr("id query_id", "id", "cast(0 as double) score"), k, id)
    sampled = matrix(sample.column("vector"), dimension)
    index = Index(sampled, entries.count(), k + 1)
    indexed = written(_in_cells(entries, index, dimension), "cells")
    index.fill({row["cell"]: row["count"] for row in indexed.groupBy("cell").count().collect()})
    tried = queried.orderBy(F.xxhash64("id", F.lit(23)), "id").limit(MEASURED).toArrow()
    if tried.num_rows:
        vectors = matrix(tried.column("vector"), dimension)
        index.measure(_every_nearest(indexed, vectors, tried.column("id").to_numpy(), dimension, k), vectors, recall)
    return _ranked(_searched(indexed, queried, index, sampled, dimension, k), k, id)


class Index:
    """Centroids of both halves, the entries in each cell, and how many a query has to see."""

    def __init__(self, sample: np.ndarray, rows: int, least: int = 1):
        self.half = max(1, sample.shape[1] // 2)
        n = min(MOST_CENTROIDS, len(sample), max(1, round(math.sqrt(rows / ENTRIES_PER_CELL))))
        self.centroids = [_centroids(sample[:, : self.half], n), _centroids(sample[:, self.half :], n)]
        self.entries: dict[int, int] = {}
        self.depth, self.least = rows, least

    def fill(self, entries: dict[int, int]) -> None:
        self.entries = entries

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (_distances(part, c).argmin(1) for part, c in zip(self.halves(vectors), self.centroids, strict=True))
        return first * len(self.centroids[1]) + second

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    def visits(self, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
        """Cells by the sum of two distances, smallest first, until ``depth`` entries, and ``least`` in any case, are seen."""
        a, b = first.argsort(), second.argsort()
        heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], 0
        while heap and seen < max(self.depth, self.least):
            _, i, j = heapq.heappop(heap)
            cell = int(a[i] * len(b) + b[j])
            if cell in self.entries:
                seen += self.entries[cell]
                yield cell
            if j + 1 < len(b):
                heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))

    def measure(self, nearest_cells: dict[int, list[int]], queries: np.ndarray, recall: float) -> None:
        """Set ``depth`` to what finds the share ``recall`` of the true neighbours, whose cells are given by query."""
        needed = []
        for query, cells in nearest_cells.items():
            first, second = (_towards(part, c)[0] for part, c in zip(self.halves(queries[query : query + 1]), self.centroids, strict=True))
            seen, upto = 0, {}
            for cell in self.visits(first, second):
                upto[cell] = seen + 1
                seen += self.entries[cell]
            needed += [upto[cell] for cell in cells]
        if needed:
            self.depth = int(np.quantile(needed, recall, method="higher"))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids * centroids).sum(1) - 2 * points @ centroids.T


def _towards(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The distance that goes with the inner product: its negative."""
    return -points @ centroids.T


def _centroids(points: np.ndarray, n: int, steps: int = 12) -> np.ndarray:
    """k-means on the sample; an empty cluster keeps its centroid."""
    centroids = points[np.random.default_rng(29).choice(len(points), n, replace=False)].copy()
    for _ in range(steps):
        nearest_one = _distances(points, centroids).argmin(1)
        counts = np.bincount(nearest_one, minlength=n)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_one, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _in_cells(entries: DataFrame, index: Index, dimension: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = index.cells(matrix(batch.column("vector"), dimension))
                yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), batch.column("id"), batch.column("vector")], ["cell", "id", "vector"])

    return entries.select("id", "vector").mapInArrow(run, f"cell int, id {entries.schema['id'].dataType.simpleString()}, vector array<double>")


def _every_nearest(indexed: DataFrame, queries: np.ndarray, ids: np.ndarray, dimension: int, k: int) -> dict[int, list[int]]:
    """For each sampled query the cells of its true neighbours among all entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scores = queries @ matrix(batch.column("vector"), dimension).T
            scores[ids[:, None] == batch.column("id").to_numpy()[None, :]] = -np.inf
            best = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
            query = np.repeat(np.arange(len(queries), dtype=np.int32), best.shape[1])
            cells = batch.column("cell").to_numpy()[best.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(cells), pa.array(scores[query, best.ravel()])], ["query", "cell", "score"])

    rows = indexed.mapInArrow(run, "query int, cell int, score double").where("score > double('-infinity')")
    turn = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    found: dict[int, list[int]] = {}
    for row in rows.withColumn("turn", turn).where(F.col("turn") <= k).collect():
        found.setdefault(row["query"], []).append(row["cell"])
    return found


def _searched(indexed: DataFrame, queried: DataFrame, index: Index, sample: np.ndarray, dimension: int, k: int) -> DataFrame:
    """``query_id, id, score`` of the best entries in every cell that a query visits."""
    kind = indexed.schema["id"].dataType.simpleString()
    sampled_in, n_cells = index.cells(sample), len(index.centroids[0]) * len(index.centroids[1])

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                vectors = matrix(part.column("vector"), dimension)
                first, second = (_towards(half, c) for half, c in zip(index.halves(vectors), index.centroids, strict=True))
                cells = [list(index.visits(a, b)) for a, b in zip(first, second, strict=True)]
                # Whatever scores below k + 1 sampled vectors of the visited cells is not among the k nearest in them.
                least = np.full(len(vectors), -np.inf)
                if len(sample) > k:
                    scores = vectors @ sample.T
                    for mine, visited in zip(scores, cells, strict=True):
                        near = np.zeros(n_cells, bool)
                        near[visited] = True
                        mine[~near[sampled_in]] = -np.inf
                    least = np.partition(scores, len(sample) - k - 1, axis=1)[:, len(sample) - k - 1]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("vector"), pa.array(least), pa.array(cells, pa.list_(pa.int32()))], ["id", "vector", "least", "cells"])

    queries = written(queried.select("id", "vector").mapInArrow(visiting, f"id {kind}, vector array<double>, least double, cells array<int>"), "visits")
    visits = queries.select(F.explode("cells").alias("cell"), "id", "vector", "least")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    sizes = blocks(queries.select(F.explode("cells").alias("cell")), "sides").join(blocks(indexed, "heights"), "cell")

    def dealt(rows: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), own).cast("int")
        place = {own: number, other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
        placed = rows.join(sizes, "cell").withColumn(own, place[own]).withColumn(other, place[other])
        return placed.select("cell", "sides", "heights", F.lit(query).alias("query"), "id", "vector", "least")

    both = dealt(visits, "sides", "heights", True).unionByName(dealt(indexed.withColumn("least", F.lit(0.0)), "heights", "sides", False))

    def work(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, asks, least = (table.column(c).to_numpy() for c in ("id", "query", "least"))
        vectors = matrix(table.column("vector"), dimension)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            q, e = a + np.flatnonzero(asks[a:b]), a + np.flatnonzero(~asks[a:b])
            if not len(q) or not len(e):
                continue
            scores = vectors[q] @ vectors[e].T
            scores[ids[q][:, None] == ids[e][None, :]] = -np.inf
            bar = least[q]
            if len(e) > k:
                bar = np.maximum(bar, np.partition(scores, len(e) - k, axis=1)[:, len(e) - k])
            i, j = np.nonzero((scores >= bar[:, None] - 1e-9) & (scores > -np.inf))
            exact = (vectors[q[i]] * vectors[e[j]]).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[q[i]]), pa.array(ids[e[j]]), pa.array(exact)], ["query_id", "id", "score"])

    return by_group(both, ["cell", "sides", "heights"], work, f"query_id {kind}, id {kind}, score double")


def _ranked(found: DataFrame, k: int, id: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = found.where("query_id != id").withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")
