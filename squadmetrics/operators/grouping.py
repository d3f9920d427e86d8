"""Helpers shared by the aggregate operators.

Every aggregate takes ``by``: the grouping columns that come first in its
output (``("team_id",)`` serves a whole organisation in one job; ``()`` gives a
single answer). Aggregates are written so that Spark can combine partially on
the map side: counts, sums, minima and maxima of structs, never a collected
list of a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadmetrics.functions import pct

By = Sequence[str]
TEAM = ("team_id",)


def as_by(by: By | str | None) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def grouped_agg(df: DataFrame, by: By, *aggs: Column) -> DataFrame:
    """``groupBy(*by).agg(...)``; with no grouping columns, empty input gives no row."""
    keys = as_by(by)
    if keys:
        return df.groupBy(*keys).agg(*aggs)
    # A global aggregate returns one row even for empty input: tag it so it can go.
    out = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    return out.where(F.col("__rows") > 0).drop("__rows")


def rows() -> Column:
    return F.count(F.lit(1))


def count_true(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.count_if(F.coalesce(col, F.lit(False)))


def sum_or_zero(c: str | Column) -> Column:
    """Sum skipping nulls; 0 when no value is known."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def share(df: DataFrame, by: By, column: str) -> DataFrame:
    """Count and percentage of rows per value of ``column`` within each group.

    The denominator is every row of the group, null values included; null
    values form no output row.
    """
    keys = as_by(by)
    counted = df.groupBy(*keys, column).agg(rows().alias("n"))
    # The window runs over already aggregated rows: one per group and value.
    group_total = F.sum("n").over(Window.partitionBy(*keys)) if keys else F.sum("n").over(Window.partitionBy())
    return (
        counted.withColumn("pct", pct(F.col("n"), group_total))
        .where(F.col(column).isNotNull())
        .select(*keys, column, "n", "pct")
    )


def best_per_group(
    df: DataFrame, by: By, rank_keys: Sequence[Column], carry: Sequence[str]
) -> DataFrame:
    """The row with the smallest ``rank_keys`` (compared in order) per group.

    Expressed as ``min(struct(...))`` so it aggregates partially on the map
    side instead of sorting whole groups. Rows whose keys are null must be
    removed by the caller.
    """
    keys = as_by(by)
    packed = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(rank_keys)], *[F.col(c) for c in carry])
    best = grouped_agg(df, keys, F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry])


def top_k_per_group(df: DataFrame, by: By, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order`` with their 1-based rank.

    Meant for already aggregated rows; Spark applies the limit per partition
    before the window's shuffle.
    """
    keys = as_by(by)
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.partitionBy().orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def union_all(parts: list[DataFrame]) -> DataFrame:
    """All rows of several tables with the same columns."""
    return reduce(DataFrame.unionByName, parts)
