"""Cross-table figures: earliest date, rows per table and the headline ratios' parts.

Each is one union of narrow projections followed by one aggregation, so every
table is scanned once and only partial aggregates cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.operators.grouping import TEAM, By, as_by, count_true, grouped_agg, union_all
from squadmetrics.sources.schemas import (
    ACTIVITY_DATASETS,
    ALL_ACTIVITY_DATASETS,
    DELIVERABLES,
    IMPROVEMENTS,
    MEETINGS,
    time_axis,
)


def earliest_record_date(bundle: Mapping[str, DataFrame], by: By = TEAM) -> DataFrame:
    """Earliest time-axis date over improvements, meetings and documents.

    Backlog reviews are ignored. Groups with rows but no parseable date get null.
    """
    keys = as_by(by)
    parts = [
        bundle[name].select(*keys, F.col(time_axis(name)).alias("day"))
        for name in ACTIVITY_DATASETS
        if name in bundle
    ]
    if not parts:
        raise ValueError("earliest_record_date needs at least one activity table")
    return grouped_agg(union_all(parts), keys, F.min("day").alias("earliest"))


def dataset_volumes(
    bundle: Mapping[str, DataFrame], by: By = TEAM, include_empty: bool = True
) -> DataFrame:
    """Rows per table for each group, and the group's total over the tables.

    With ``include_empty`` every group gets one row per table (0 when empty);
    otherwise tables without rows are left out. Tables come in report order.
    """
    keys = as_by(by)
    names = [n for n in ALL_ACTIVITY_DATASETS if n in bundle]
    if not names:
        raise ValueError("dataset_volumes needs at least one activity table")
    tagged = union_all([bundle[n].select(*keys, F.lit(i).alias("_ds")) for i, n in enumerate(names)])
    counts = grouped_agg(
        tagged, keys, *[F.count_if(F.col("_ds") == F.lit(i)).alias(n) for i, n in enumerate(names)]
    )
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    stacked = counts.select(
        *keys,
        total.alias("total"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("dataset_no"), F.lit(n).alias("dataset"), F.col(n).alias("n"))
                    for i, n in enumerate(names)
                ]
            )
        ),
    )
    if not include_empty:
        stacked = stacked.where(F.col("n") > 0)
    return stacked.select(*keys, "dataset", F.col("n").cast("bigint").alias("n"), F.col("total").cast("bigint").alias("total"), "dataset_no")


def key_metrics(bundle: Mapping[str, DataFrame], by: By = TEAM) -> DataFrame:
    """Applied, attended and with-criteria counts, each beside its table's total."""
    keys = as_by(by)
    columns = {
        IMPROVEMENTS: ("improvements_applied", "applied", "improvements_total"),
        MEETINGS: ("meetings_attended", "attended", "meetings_total"),
        DELIVERABLES: ("deliverables_with_criteria", "has_criteria", "deliverables_total"),
    }
    parts = []
    for i, name in enumerate((IMPROVEMENTS, MEETINGS, DELIVERABLES)):
        if name not in bundle:
            continue
        _, flag, _ = columns[name]
        parts.append(
            bundle[name].select(
                *keys, F.lit(i).alias("_ds"), F.coalesce(F.col(flag), F.lit(False)).alias("_hit")
            )
        )
    if not parts:
        raise ValueError("key_metrics needs at least one of improvements, meetings, deliverables")
    tagged = union_all(parts)
    aggs = []
    for i, name in enumerate((IMPROVEMENTS, MEETINGS, DELIVERABLES)):
        hit_name, _, total_name = columns[name]
        in_ds = F.col("_ds") == F.lit(i)
        aggs.append(F.count_if(in_ds & F.col("_hit")).alias(hit_name))
        aggs.append(F.count_if(in_ds).alias(total_name))
    out = grouped_agg(tagged, keys, *aggs)
    return out.select(*keys, *[F.col(a).cast("bigint").alias(a) for a in (
        "improvements_applied", "improvements_total", "meetings_attended", "meetings_total",
        "deliverables_with_criteria", "deliverables_total",
    )])


def ingested_counts(bundle: Mapping[str, DataFrame], by: By = TEAM) -> DataFrame:
    """Rows and dated rows per (dataset, group) of freshly typed tables."""
    keys = as_by(by)
    parts = [
        df.select(
            F.lit(name).alias("dataset"), *keys, F.col(time_axis(name)).isNotNull().alias("_dated")
        )
        for name, df in bundle.items()
    ]
    return union_all(parts).groupBy("dataset", *keys).agg(
        F.count(F.lit(1)).alias("rows"), count_true("_dated").alias("dated_rows")
    )
