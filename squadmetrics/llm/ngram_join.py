"""Similarity join on word shingles by chosen paths.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is at least the threshold. Candidates come from chosen paths: every
set is represented by minima of random hashes, each run splits the sets on a
few sampled positions of that representation, buckets that stay large are
split again, and small ones are compared outright. Runs repeat until a pair at
the threshold is found with the target recall. Candidate groups are then
compared exactly, on the full shingle sets.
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
from squadmetrics.llm.words import mixed, shingle_sets

THRESHOLD = 0.8
RECALL = 0.99
MINIMA = 128
BUCKET_ROWS = 1000
MAX_DEPTH = 3
BLOCK_SHINGLES = 1 << 20

# Candidates may fall this far below the threshold in the estimate from the
# minima: three standard deviations at a similarity of 0.8.
_SLACK = 3 * math.sqrt(0.8 * 0.2 / MINIMA)
_FACTORS = np.random.default_rng(3).integers(1, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)


def runs_for(recall: float, depth: int = MAX_DEPTH) -> int:
    """Runs after which a pair at the threshold has met in a bucket with probability ``recall``.

    A bucket samples one shared position on average, so a pair survives a
    split with probability 1 - exp(-p), where p is its chance before it.
    """
    meets = 1.0
    for _ in range(depth):
        meets = 1 - math.exp(-meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def near_duplicates(
    docs: DataFrame, text: str = "text", id: str = "doc_id", threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """One row per row of ``docs``: ``id, text_key, class_id, n_links, kept``.

    ``n_links`` counts the other rows linked directly, copies included;
    ``class_id`` is the smallest id reachable by links; ``kept`` marks the rows
    with that id and, of several texts under that id, the one with the smallest
    ``text_key`` (a hash of the text). Words are separated by white space and
    compared as written. Texts of one to four words are one shingle. Null texts
    and texts without words link with nothing and are kept. Rows with a null id
    take part; a class without any id has a null ``class_id`` and keeps its
    smallest ``text_key``. Other columns are ignored, whatever their names.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).withColumn("text_key", F.xxhash64("text"))
    described = written(_described(docs, threshold, runs_for(recall)), "shingle-minima")
    sets = (
        described.where("size > 0")
        .groupBy("set_key")
        .agg(F.count("*").alias("copies"), F.min("text_key").alias("text_key"), *(F.first(c).alias(c) for c in ("minima", "paths", "size")))
    )
    sets = written(sets, "shingle-sets")
    likely = connected_components(_candidates(sets, threshold), "set_key", "root")
    likely = written(likely.withColumnsRenamed({"node": "set_key", "component": "group"}), "shingle-groups")
    exact = written(_compared(docs, sets.drop("minima", "paths").join(likely, "set_key"), threshold), "shingle-links")
    classes = connected_components(exact, "set_key", "root").withColumnsRenamed({"node": "set_key", "component": "class"})
    linked = exact.groupBy("set_key").agg(F.sum("links").alias("links"))
    members = (
        described.drop("minima", "paths", "size")
        .join(sets.select("set_key", "copies"), "set_key", "left")
        .join(linked.join(classes, "set_key", "left"), "set_key", "left")
        .withColumn("class", F.coalesce("class", "set_key"))
    )
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first")
    heads = members.where("class is not null").groupBy("class").agg(first)
    return members.join(heads, "class", "left").select(
        F.col("id").alias(id),
        "text_key",
        F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        (F.col("class").isNull() | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key")))).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with one row of each near-duplicate class.

    Repeated rows with the same id and text leave one row when their class has
    several rows; texts without words all stay.
    """
    found = near_duplicates(docs, text, id).where("kept")
    keys = found.groupBy(F.col(id).alias("_id"), F.col("text_key").alias("_text_key")).agg(F.max("n_links").alias("_links"))
    keyed = docs.withColumn("_text_key", F.xxhash64(text))
    kept = keyed.join(keys, F.col("_id").eqNullSafe(F.col(id)) & (keyed["_text_key"] == keys["_text_key"])).drop(keys["_text_key"])
    alone = kept.where("_links = 0")
    return alone.unionByName(kept.where("_links > 0").dropDuplicates([id, "_text_key"])).select(*docs.columns)


def _described(docs: DataFrame, threshold: float, runs: int) -> DataFrame:
    """Per row its set's key (null without words), size, minima and first buckets in all ``runs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.arange(1, runs + 1, dtype=np.uint64)
        sampled = [_sampled(start, threshold) for start in starts]
        position, start = np.concatenate(sampled), np.repeat(starts, [len(s) for s in sampled])
        for batch in batches:
            keys, sizes, minima, paths = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                if len(shingles):
                    first = _minima(shingles)
                    keys.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
                    minima.append(first.astype(np.uint16).tobytes())
                    paths.append(_children(start, position, first[position]))
                else:
                    for column in (keys, minima, paths):
                        column.append(None)
            kinds = {"set_key": pa.int64(), "size": pa.int32(), "minima": pa.binary(), "paths": pa.list_(pa.int64())}
            made = [pa.array(c, kind) for c, kind in zip((keys, sizes, minima, paths), kinds.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), *made], ["id", "text_key", *kinds])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, text_key long, set_key long, size int, minima binary, paths array<long>")


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The shingle that comes first in each of the random orders."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least, first = np.full(MINIMA, 0xFFFFFFFF, np.uint32), np.zeros(MINIMA, np.int64)
    for start in range(0, len(high), 2048):
        values = _FACTORS[:, None] * high[start : start + 2048]
        at = values.argmin(1)
        value = values[np.arange(MINIMA), at]
        first = np.where(value < least, start + at, first)
        least = np.minimum(least, value)
    return shingles[first]


def _sampled(path: np.uint64, threshold: float) -> np.ndarray:
    """The positions at which a bucket is split: each with probability 1 / (threshold * MINIMA), the same for all its sets."""
    chance = mixed(mixed(np.array([path], np.uint64)) + mixed(np.arange(1, MINIMA + 1, dtype=np.uint64)))
    return np.flatnonzero(chance < np.uint64(int(2.0**64 / (threshold * MINIMA))))


def _children(path, position: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The buckets that hold the sets with these ``values`` at the ``position``s where ``path`` is split."""
    return mixed(mixed(path * np.uint64(0x9E3779B97F4A7C15) + position.astype(np.uint64)) + values).view(np.int64)


def _candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``set_key, root`` between sets that met in a bucket and look similar."""
    minima = sets.select("set_key", "minima")
    nodes = sets.select("set_key", F.explode("paths").alias("path"))
    found = None
    for depth in range(1, MAX_DEPTH + 1):
        sizes = nodes.groupBy("path").count().where("count > 1")
        nodes = nodes.join(sizes, "path")
        last = depth == MAX_DEPTH
        ready = nodes if last else nodes.where(F.col("count") <= BUCKET_ROWS)
        rows = paired_blocks(ready.drop("count").join(minima, "set_key"), "path", "set_key", 2 * BUCKET_ROWS)
        links = written(_alike(rows, threshold), "path-links")
        found = links if found is None else found.unionByName(links)
        large = nodes.where(F.col("count") > BUCKET_ROWS)
        if last or large.isEmpty():
            return found
        parents = large.groupBy("set_key").agg(F.collect_list("path").alias("paths"))
        nodes = written(_split(parents.join(minima, "set_key"), threshold), "paths")


def _split(rows: DataFrame, threshold: float) -> DataFrame:
    """The child buckets ``path, set_key`` of each set's buckets ``paths``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled: dict[int, np.ndarray] = {}
        for batch in batches:
            paths, owners = [np.empty(0, np.int64)], []
            for key, minima, own in zip(*(batch.column(c).to_pylist() for c in ("set_key", "minima", "paths")), strict=True):
                values = np.frombuffer(minima, np.uint16)
                for path in np.array(own, np.int64).view(np.uint64):
                    if (at := sampled.get(path)) is None:
                        at = sampled[path] = _sampled(path, threshold)
                    paths.append(_children(path, at, values[at]))
                    owners += [key] * len(at)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(paths)), pa.array(owners, pa.int64())], ["path", "set_key"])

    return rows.select("set_key", "minima", "paths").mapInArrow(run, "path long, set_key long")


def _alike(rows: DataFrame, threshold: float) -> DataFrame:
    """Within each bucket, every set that looks similar to another, with the smallest row it reaches there."""
    least = (threshold - _SLACK) * MINIMA

    def work(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys = table.column("set_key").to_numpy()
        part = table.column("part").to_numpy()
        minima = np.frombuffer(b"".join(table.column("minima").to_pylist()), np.uint16).reshape(-1, MINIMA)
        nodes, heads = [], []
        sizes = np.diff(bounds)
        pairs = bounds[:-1][sizes == 2]
        close = (minima[pairs] == minima[pairs + 1]).sum(1) >= least
        nodes.append(keys[pairs[close] + 1])
        heads.append(keys[pairs[close]])
        for a, b in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2], strict=True):
            linked = np.empty((b - a, b - a), bool)
            for i in range(a, b):
                linked[i - a] = (minima[a:b] == minima[i]).sum(1) >= least
            if part[a:b].any():
                linked &= part[a:b, None] != part[None, a:b]
            np.fill_diagonal(linked, False)
            root = roots(linked)
            own = np.flatnonzero(root != np.arange(b - a))
            nodes.append(keys[a:b][own])
            heads.append(keys[a:b][root[own]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(heads))], ["set_key", "root"])

    return by_group(rows.select("path", "block", "part", "set_key", "minima"), ["path", "block"], work, "set_key long, root long").distinct()


def _compared(docs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``set_key, root, links`` from the exact comparison of all sets of a candidate group."""
    texts = docs.select("text_key", "text").join(sets, "text_key").dropDuplicates(["text_key"])

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("group", "set_key", "copies", "size")), shingles], ["group", "set_key", "copies", "size", "shingles"])

    members = texts.mapInArrow(shingled, "group long, set_key long, copies long, size int, shingles binary")
    sizes = sets.groupBy("group").agg(F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / (2 * BUCKET_ROWS))).cast("int").alias("blocks"))
    rows = members.join(sizes, "group")
    own = F.pmod(F.xxhash64("set_key"), "blocks").cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("block", F.least("own", "other").cast("long") * F.col("blocks") + F.greatest("own", "other"))
    rows = rows.withColumn("part", (F.col("own") > F.col("other")).cast("int")).withColumn("within", F.col("own") == F.col("other"))

    def work(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, copies, size, part = (table.column(c).to_numpy() for c in ("set_key", "copies", "size", "part"))
        within = table.column("within").to_pylist()
        shingles = table.column("shingles").to_pylist()
        head, links = keys.copy(), np.zeros(len(keys), np.int64)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            shared = shared_counts([np.frombuffer(s, np.uint64) for s in shingles[a:b]])
            linked = shared >= threshold * (size[a:b, None] + size[None, a:b] - shared) - 1e-9
            if not within[a]:
                linked &= part[a:b, None] != part[None, a:b]
            np.fill_diagonal(linked, False)
            links[a:b] = linked @ copies[a:b]
            head[a:b] = keys[a:b][roots(linked)]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(head), pa.array(links)], ["set_key", "root", "links"])

    return by_group(rows.select("group", "block", "part", "within", "set_key", "copies", "size", "shingles"), ["group", "block"], work, "set_key long, root long, links long")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each pair of ``sets`` has in common, as a matrix."""
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    shared = np.zeros((n, n), np.float32)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.append(False, values[1:] != values[:-1]))
    counts = np.bincount(column)
    often = counts[column] > 1
    column, owner = np.unique(column[often], return_inverse=True)[1], owner[often]
    width = max(1, (1 << 23) // max(n, 1))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        held = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    return np.where(np.eye(n, dtype=bool), [len(s) for s in sets], shared.astype(np.int64))
