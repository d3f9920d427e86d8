"""Near-duplicate embeddings by Euclidean p-stable hashing.

Normalised vectors are projected on random Gaussian directions and the
projections are cut into steps; a table joins several steps into one bucket.
Vectors that share a bucket in any table are compared by exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.llm.blocks import by_group, paired_blocks, roots
from squadmetrics.llm.components import connected_components
from squadmetrics.llm.scratch import written
from squadmetrics.llm.vectors import matrix, unit, usable
from squadmetrics.llm.words import mixed

THRESHOLD = 0.9
RECALL = 0.99
STEP = 2.0
BLOCK_ROWS = 2048
# Unrelated vectors a bucket should hold on average: comparing them costs
# about as much as moving a vector to one more table.
STRANGERS = 32


def same_step(distance: float, step: float = STEP) -> float:
    """The probability that one projection puts two vectors at ``distance`` into the same step."""
    if distance <= 0:
        return 1.0
    r = step / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def tables_for(rows: int, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """Projections per table, and tables, to find a pair at the ``threshold`` with probability ``recall``."""
    strangers = same_step(math.sqrt(2))
    width = max(1, math.ceil(math.log(max(rows / STRANGERS, 1)) / -math.log(strangers)))
    together = same_step(math.sqrt(2 - 2 * threshold)) ** width
    return width, math.ceil(math.log(1 - recall) / math.log(1 - together)) if together < 1 else 1


def near_duplicates(
    table: DataFrame, id: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """One row per row of ``table``: ``id, n_links, component_id, kept``.

    ``n_links`` counts the other rows found with a cosine of at least
    ``threshold``, in double precision; ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the row that has it. Vectors that
    cannot be compared (see ``vectors.usable``) link with nothing and are kept.
    Rows with a null id take part but name no component of others. Other
    columns are ignored.
    """
    rows, count, dimension = usable(table, id, vector)
    keyed = rows.select("id", F.xxhash64("vector").alias("key"), "vector")
    distinct = written(keyed.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.first("vector").alias("vector")), "distinct-vectors")
    found = written(_links(distinct, count, max(dimension, 1), threshold, recall), "vector-links")
    classes = connected_components(found, "key", "root").withColumnsRenamed({"node": "key", "component": "class"})
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = distinct.drop("vector").join(links, "key", "left").join(classes, "key", "left").withColumn("class", F.coalesce("class", "key"))
    known = known.join(known.groupBy("class").agg(F.min("id").alias("component")), "class")
    known = known.select("key", "component", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    # Vectors that cannot be compared have a key as well, but no row in known.
    every = table.select(F.col(id).alias("id"), F.xxhash64(F.col(vector).cast("array<double>")).alias("key"))
    component = F.coalesce("component", "id")
    return every.join(known, "key", "left").select(
        F.col("id").alias(id),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _links(distinct: DataFrame, count: int, dimension: int, threshold: float, recall: float) -> DataFrame:
    """``key, root, links``: per bucket each vector's number of new links and the smallest row it reaches."""
    width, tables = tables_for(count, threshold, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(17)
        directions = random.standard_normal((dimension, tables * width))
        shifts = random.uniform(0, STEP, tables * width)
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = np.floor((unit(matrix(batch.column("vector"), dimension)) @ directions + shifts) / STEP).astype(np.int64).view(np.uint64)
            buckets = np.zeros((batch.num_rows, tables), np.uint64) + np.arange(1, tables + 1, dtype=np.uint64)
            for k in range(width):
                buckets = mixed(buckets * np.uint64(31) + steps[:, k::width])
            own = pa.array([b.tobytes() for b in buckets], pa.binary())
            lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, dtype=np.int32), buckets.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("copies"), batch.column("vector"), own, lists], ["key", "copies", "vector", "own", "buckets"])

    rows = distinct.select("key", "copies", "vector").mapInArrow(hashed, "key long, copies long, vector array<double>, own binary, buckets array<long>")
    rows = written(rows, "vector-buckets")
    places = rows.select("key", F.explode("buckets").alias("bucket"))
    blocks = paired_blocks(places, "bucket", "key", BLOCK_ROWS)
    placed = blocks.join(rows.drop("buckets"), "key")

    def work(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, copies, bucket, part = (table.column(c).to_numpy() for c in ("key", "copies", "bucket", "part"))
        vectors = unit(matrix(table.column("vector"), dimension))
        own = np.frombuffer(b"".join(table.column("own").to_pylist()), np.int64).reshape(len(keys), -1)
        head, links = np.arange(len(keys)), np.zeros(len(keys), np.int64)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            linked = vectors[a:b] @ vectors[a:b].T >= threshold
            np.fill_diagonal(linked, False)
            if part[a:b].any():
                linked &= part[a:b, None] != part[None, a:b]
            if not linked.any():
                continue
            head[a:b] = a + roots(linked)
            for i in np.flatnonzero(linked.any(1)):
                # A pair counts in the first table that has it in one bucket.
                others = a + np.flatnonzero(linked[i])
                first = own[a + i][(own[others] == own[a + i]).argmax(1)]
                links[a + i] = copies[others[first == bucket[a]]].sum()
        told = (links > 0) | (head != np.arange(len(keys)))
        yield pa.RecordBatch.from_arrays([pa.array(keys[told]), pa.array(keys[head[told]]), pa.array(links[told])], ["key", "root", "links"])

    columns = ["bucket", "block", "part", "key", "copies", "vector", "own"]
    return by_group(placed.select(*columns), ["bucket", "block"], work, "key long, root long, links long").groupBy("key", "root").agg(F.sum("links").alias("links"))
