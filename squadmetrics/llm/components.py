"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.llm.scratch import saved


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each
    step is an aggregate and a join on the node, so a node with very many
    links is split by adaptive execution, and no group is gathered anywhere.
    The number of steps grows with the logarithm of the longest chain. Nodes
    must be of an orderable type. Links with a null end are ignored, and a link
    of a node to itself only makes the node appear.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    edges = saved(_downward(ends).distinct())
    seen = None
    while (state := _fingerprint(edges)) != seen:
        seen = state
        edges = saved(_small_star(_large_star(edges)))
    return edges.groupBy(F.col("node")).agg(F.min("parent").alias("component"))


def _downward(ends: DataFrame) -> DataFrame:
    """Every link from its larger to its smaller end, and every smaller end to itself."""
    pair = F.array(
        F.struct(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")),
        F.struct(F.least("a", "b").alias("node"), F.least("a", "b").alias("parent")),
    )
    return ends.select(F.inline(pair))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(
        F.inline(F.array(F.struct("node", "parent"), F.struct(F.col("parent").alias("node"), F.col("node").alias("parent"))))
    )
    least = both.groupBy("node").agg(F.min("parent").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = both.join(least, "node").where("parent >= node")
    return moved.select(F.col("parent").alias("node"), F.col("least").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    moved = edges.join(least, "node").select(
        F.inline(
            F.array(
                F.struct(F.col("parent").alias("node"), F.col("least").alias("parent")),
                F.struct(F.col("node"), F.col("least").alias("parent")),
            )
        )
    )
    return moved.distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(20,0)"))).first()
    return tuple(row)
