"""The three dashboard pages, for every team at once.

A page is a set of lazily planned DataFrames over the rows that pass the
page's filters: headline figures per team, breakdowns per category and the
detail rows. Nothing runs until the caller reads one of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics import operators as ops
from squadmetrics.functions import hours, pct
from squadmetrics.operators.grouping import TEAM, By, as_by, count_true, grouped_agg, sum_or_zero


@dataclass(frozen=True)
class Page:
    """One dashboard page: headline per group, named breakdowns and detail rows."""

    headline: DataFrame
    breakdowns: dict[str, DataFrame] = field(default_factory=dict)
    rows: DataFrame | None = None


def select_improvements(
    improvements: DataFrame,
    period: tuple,
    statuses: Sequence[str] = (),
    impacts: Sequence[str] = (),
    applied: bool | None = None,
) -> DataFrame:
    """Rows that meet every set filter; empty lists and ``None`` are no filter."""
    rows = ops.filter_date_range(improvements, "proposed_on", *period)
    rows = ops.filter_in_list(rows, "status", statuses)
    rows = ops.filter_in_list(rows, "impact", impacts)
    return ops.filter_flag(rows, "applied", applied)


def select_meetings(
    meetings: DataFrame,
    period: tuple,
    meeting_types: Sequence[str] = (),
    attended: bool | None = None,
    name_pattern: str | None = None,
) -> DataFrame:
    rows = ops.filter_date_range(meetings, "held_on", *period)
    rows = ops.filter_in_list(rows, "meeting_type", meeting_types)
    rows = ops.filter_flag(rows, "attended", attended)
    return ops.filter_name_regex(rows, "name", name_pattern)


def select_deliverables(
    deliverables: DataFrame,
    period: tuple,
    doc_types: Sequence[str] = (),
    statuses: Sequence[str] = (),
) -> DataFrame:
    rows = ops.filter_date_range(deliverables, "delivered_on", *period)
    rows = ops.filter_in_list(rows, "doc_type", doc_types)
    return ops.filter_in_list(rows, "status", statuses)


def improvements_dashboard(
    improvements: DataFrame,
    period: tuple,
    statuses: Sequence[str] = (),
    impacts: Sequence[str] = (),
    applied: bool | None = None,
    by: By = TEAM,
) -> Page:
    rows = select_improvements(improvements, period, statuses, impacts, applied)
    return Page(headline=ops.improvement_kpis(rows, by), rows=rows)


def meetings_dashboard(
    meetings: DataFrame,
    period: tuple,
    meeting_types: Sequence[str] = (),
    attended: bool | None = None,
    name_pattern: str | None = None,
    by: By = TEAM,
) -> Page:
    keys = as_by(by)
    rows = select_meetings(meetings, period, meeting_types, attended, name_pattern)
    headline = ops.meeting_kpis(rows, keys).select(
        *keys, "total", "attended", "attended_pct", "minutes", "hours"
    )
    return Page(
        headline=headline,
        breakdowns={
            "type_counts": ops.meeting_type_share(rows, keys).select(*keys, "meeting_type", "n"),
            "type_minutes": ops.meeting_minutes_by_type(rows, keys),
        },
        rows=rows,
    )


def deliverables_dashboard(
    deliverables: DataFrame,
    period: tuple,
    doc_types: Sequence[str] = (),
    statuses: Sequence[str] = (),
    by: By = TEAM,
) -> Page:
    keys = as_by(by)
    rows = select_deliverables(deliverables, period, doc_types, statuses)
    # One aggregation gives both the quality figures and the daily load.
    agg = grouped_agg(
        rows,
        keys,
        F.count(F.lit(1)).alias("total"),
        count_true("has_criteria").alias("with_criteria"),
        count_true("uses_template").alias("with_template"),
        sum_or_zero("minutes").alias("minutes"),
        F.count_distinct("delivered_on").alias("active_days"),
    )
    headline = agg.select(
        *keys,
        "total",
        pct("with_criteria", "total").alias("criteria_pct"),
        pct("with_template", "total").alias("template_pct"),
        (F.col("minutes") / F.col("total")).alias("avg_minutes"),
        hours("minutes").alias("hours"),
        "active_days",
        F.try_divide(hours("minutes"), F.col("active_days").cast("double")).alias("hours_per_day"),
    )
    return Page(
        headline=headline,
        breakdowns={
            "type_counts": ops.deliverable_type_share(rows, keys).select(*keys, "doc_type", "n"),
            "type_avg_minutes": ops.deliverable_avg_minutes_by_type(rows, keys).select(
                *keys, "doc_type", "avg_minutes"
            ),
        },
        rows=rows,
    )


__all__ = [
    "Page",
    "select_improvements",
    "select_meetings",
    "select_deliverables",
    "improvements_dashboard",
    "meetings_dashboard",
    "deliverables_dashboard",
]
