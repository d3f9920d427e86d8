"""Comparing all members of a group without gathering the group in one task.

``paired_blocks`` cuts every group into blocks of bounded size and sends each
pair of blocks to one task; ``whole_groups`` hands the tasks their groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paired_blocks(rows: DataFrame, group: str, member: str, limit: int, weight: Column | None = None) -> DataFrame:
    """``rows`` with ``block, part``: the pair of blocks to compare in, and the side (0 or 1) the row is on.

    A group of total ``weight`` W (its rows, by default) gets W / ``limit``
    blocks, rounded up; members are dealt by a hash of ``member``. A group
    within the limit has one block, numbered 0, that is compared with itself.
    Groups of one row are left out.
    """
    sizes = rows.groupBy(group).agg(
        F.count("*").alias("_rows"), F.ceil(F.sum(F.lit(1) if weight is None else weight) / limit).cast("int").alias("_blocks")
    )
    dealt = rows.join(sizes.where("_rows > 1").drop("_rows"), group).withColumn(
        "_own", F.pmod(F.xxhash64(F.col(member), F.lit(5)), F.col("_blocks")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (
        dealt.withColumn("_other", other)
        .withColumn("block", F.least("_own", "_other").cast("long") * F.col("_blocks") + F.greatest("_own", "_other"))
        .withColumn("part", (F.col("_own") > F.col("_other")).cast("int"))
        .drop("_own", "_other", "_blocks")
    )


def by_group(rows: DataFrame, keys: list[str], work: Callable, schema: str, order: list | None = None) -> DataFrame:
    """``work(table, bounds)`` for tables of whole groups of ``rows``, where a task sorts and streams its groups.

    ``order`` sorts the rows within groups too; it begins with ``keys``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, bounds in whole_groups(batches, keys):
            yield from work(groups, bounds)

    return rows.repartition(*keys).sortWithinPartitions(*(order or keys)).mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only whole groups of sorted ``batches``, and the row at which each group begins, with the end.

    Only the group that a batch leaves open is held back.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _starts(batch, keys)
        if held and _same(held[-1], batch, keys) and len(starts) == 1:
            held.append(batch)
            continue
        ready = [*held, batch.slice(0, starts[-1])]
        if held and not _same(held[-1], batch, keys) and len(starts) == 1:
            ready = held
        held = [batch.slice(starts[-1])]
        if sum(b.num_rows for b in ready):
            yield _bounded(ready, keys)
    if held:
        yield _bounded(held, keys)


def _bounded(batches: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    return table, np.append(_starts(table, keys), table.num_rows)


def _starts(rows, keys: list[str]) -> np.ndarray:
    new = np.zeros(rows.num_rows, bool)
    new[0] = True
    for key in keys:
        values = rows.column(key).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _same(last: pa.RecordBatch, following: pa.RecordBatch, keys: list[str]) -> bool:
    return all(last.column(k)[-1].as_py() == following.column(k)[0].as_py() for k in keys)


def roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest row that each row reaches."""
    n = len(linked)
    root = np.arange(n)
    todo = np.ones(n, bool)
    for start in range(n):
        if not todo[start]:
            continue
        todo[start] = False
        front = np.array([start])
        while len(front):
            front = np.flatnonzero(linked[front].any(0) & todo)
            todo[front] = False
            root[front] = start
    return root
