"""Month-by-month headline rates per group, for trend charts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.functions import pct
from squadmetrics.operators.grouping import TEAM, By, as_by
from squadmetrics.sources.schemas import BACKLOG_REVIEWS, DELIVERABLES, IMPROVEMENTS, MEETINGS, time_axis

# The flag each table's headline rate counts, in report order.
_RATE_FLAGS = {IMPROVEMENTS: "applied", MEETINGS: "attended", DELIVERABLES: "has_criteria"}


def monthly_team_trend(bundle: Mapping[str, DataFrame], by: By = TEAM) -> DataFrame:
    """Per group and calendar month: rows and headline rate of every table.

    ``month`` is the first day of the month of each table's own time axis.
    Rates are null for a month without rows in that table (or without
    stories). One union of narrow projections and one aggregation.
    """
    keys = as_by(by)
    parts = []
    for code, name in enumerate((IMPROVEMENTS, MEETINGS, DELIVERABLES, BACKLOG_REVIEWS)):
        if name not in bundle:
            continue
        df = bundle[name].where(F.col(time_axis(name)).isNotNull())
        hit = F.coalesce(F.col(_RATE_FLAGS[name]), F.lit(False)) if name in _RATE_FLAGS else F.lit(False)
        is_backlog = name == BACKLOG_REVIEWS
        parts.append(df.select(
            *keys,
            F.trunc(F.col(time_axis(name)), "month").alias("month"),
            F.lit(code).alias("_ds"),
            hit.alias("_hit"),
            (F.col("stories") if is_backlog else F.lit(None).cast("bigint")).alias("_stories"),
            (F.col("prioritized") if is_backlog else F.lit(None).cast("bigint")).alias("_prioritized"),
        ))
    if not parts:
        raise ValueError("monthly_team_trend needs at least one activity table")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)

    def of(code: int):
        return F.col("_ds") == F.lit(code)

    agg = union.groupBy(*keys, "month").agg(
        F.count_if(of(0)).alias("improvements"),
        F.count_if(of(0) & F.col("_hit")).alias("_applied"),
        F.count_if(of(1)).alias("meetings"),
        F.count_if(of(1) & F.col("_hit")).alias("_attended"),
        F.count_if(of(2)).alias("deliverables"),
        F.count_if(of(2) & F.col("_hit")).alias("_criteria"),
        F.coalesce(F.sum(F.when(of(3), F.col("_stories"))), F.lit(0)).cast("bigint").alias("stories"),
        F.coalesce(F.sum(F.when(of(3), F.col("_prioritized"))), F.lit(0)).cast("bigint").alias("_prioritized"),
    )
    return agg.select(
        *keys,
        "month",
        "improvements",
        pct("_applied", "improvements").alias("applied_pct"),
        "meetings",
        pct("_attended", "meetings").alias("attended_pct"),
        "deliverables",
        pct("_criteria", "deliverables").alias("criteria_pct"),
        "stories",
        pct("_prioritized", "stories").alias("prioritized_pct"),
    )
