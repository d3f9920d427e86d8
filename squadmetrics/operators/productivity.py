"""Daily series, peak days, most frequent categories and the most productive day.

Daily series are grouped on the time axis; days without rows are absent.
Peak and top-1 choices use ``min(struct(...))`` over aggregated rows, which
combines partially per partition, so one very busy team never lands whole in
a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.functions import hours
from squadmetrics.operators.grouping import (
    TEAM,
    By,
    as_by,
    best_per_group,
    rows,
    sum_or_zero,
    top_k_per_group,
)
from squadmetrics.operators.aggregates import (
    deliverable_type_share,
    improvement_status_share,
    meeting_type_share,
)

# Weights of each table's vote for the most productive day, in tie-break order.
PRODUCTIVE_DAY_WEIGHTS = (("meetings", 1), ("deliverables", 2), ("improvements", 1))


def daily_meetings(meetings: DataFrame, by: By = TEAM) -> DataFrame:
    keys = as_by(by)
    dated = meetings.where(F.col("held_on").isNotNull())
    return dated.groupBy(*keys, F.col("held_on").alias("day")).agg(
        rows().alias("n"), sum_or_zero("minutes").alias("minutes")
    )


def daily_deliverables(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    """Documents, minutes and documents per hour per day.

    docs_per_hour counts rows with a name ('' counts) and is null when the
    day's minutes are 0.
    """
    keys = as_by(by)
    dated = deliverables.where(F.col("delivered_on").isNotNull())
    daily = dated.groupBy(*keys, F.col("delivered_on").alias("day")).agg(
        rows().alias("n"), sum_or_zero("minutes").alias("minutes"), F.count("name").alias("named")
    )
    return daily.select(
        *keys,
        "day",
        "n",
        "minutes",
        F.try_divide(F.col("named").cast("double"), hours("minutes")).alias("docs_per_hour"),
    )


def daily_improvements(improvements: DataFrame, by: By = TEAM) -> DataFrame:
    keys = as_by(by)
    dated = improvements.where(F.col("proposed_on").isNotNull())
    return dated.groupBy(*keys, F.col("proposed_on").alias("day")).agg(rows().alias("n"))


def peak_day(daily: DataFrame, by: By, measure: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The day with the largest ``measure`` per group; the earliest among ties.

    Days whose measure is null never win.
    """
    keys = as_by(by)
    ranked = daily.where(F.col(measure).isNotNull())
    return best_per_group(ranked, keys, [-F.col(measure), F.col("day")], ["day", measure, *carry])


def peak_meeting_count_day(meetings: DataFrame, by: By = TEAM) -> DataFrame:
    return peak_day(daily_meetings(meetings, by), by, "n")


def peak_meeting_minutes_day(meetings: DataFrame, by: By = TEAM) -> DataFrame:
    peak = peak_day(daily_meetings(meetings, by), by, "minutes")
    return peak.withColumn("hours", hours("minutes"))


def peak_deliverable_count_day(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    return peak_day(daily_deliverables(deliverables, by), by, "n")


def peak_deliverable_minutes_day(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    peak = peak_day(daily_deliverables(deliverables, by), by, "minutes")
    return peak.withColumn("hours", hours("minutes"))


def peak_efficiency_day(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    return peak_day(daily_deliverables(deliverables, by), by, "docs_per_hour")


def peak_improvement_day(improvements: DataFrame, by: By = TEAM) -> DataFrame:
    return peak_day(daily_improvements(improvements, by), by, "n")


def _top_label(shares: DataFrame, by: By, label: str) -> DataFrame:
    # Largest count first, then the label in code-point (binary) order.
    return best_per_group(shares, by, [-F.col("n"), F.col(label)], [label, "n"])


def top_meeting_type(meetings: DataFrame, by: By = TEAM) -> DataFrame:
    return _top_label(meeting_type_share(meetings, by), by, "meeting_type")


def top_deliverable_type(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    return _top_label(deliverable_type_share(deliverables, by), by, "doc_type")


def top_improvement_statuses(improvements: DataFrame, by: By = TEAM, k: int = 3) -> DataFrame:
    """The ``k`` most frequent statuses per group, ties by status text."""
    keys = as_by(by)
    shares = improvement_status_share(improvements, keys)
    top = top_k_per_group(shares, keys, [F.col("n").desc(), F.col("status").asc()], k)
    return top.select(*keys, F.col("rank").cast("int").alias("rank"), "status", "n")


def most_productive_day(
    meetings: DataFrame | None,
    deliverables: DataFrame | None,
    improvements: DataFrame | None,
    by: By = TEAM,
) -> DataFrame:
    """Each table votes only for its own peak day with ``n * weight``.

    Votes for the same day add up; the highest total wins, and a tie goes to
    the day voted for by the earlier table (meetings, documents,
    improvements). Days that are no table's peak are never scored.
    """
    keys = as_by(by)
    peaks = {
        "meetings": peak_meeting_count_day(meetings, keys) if meetings is not None else None,
        "deliverables": peak_deliverable_count_day(deliverables, keys) if deliverables is not None else None,
        "improvements": peak_improvement_day(improvements, keys) if improvements is not None else None,
    }
    votes = None
    for order, (name, weight) in enumerate(PRODUCTIVE_DAY_WEIGHTS):
        peak = peaks[name]
        if peak is None:
            continue
        vote = peak.select(
            *keys, "day", (F.col("n") * F.lit(weight)).alias("score"), F.lit(order).alias("source_order")
        )
        votes = vote if votes is None else votes.unionByName(vote)
    if votes is None:
        raise ValueError("most_productive_day needs at least one table")
    by_day = votes.groupBy(*keys, "day").agg(
        F.sum("score").cast("bigint").alias("score"), F.min("source_order").alias("source_order")
    )
    return best_per_group(
        by_day, keys, [-F.col("score"), F.col("source_order")], ["day", "score"]
    )
