"""Headline figures per group: improvements, meetings, documents and backlog.

Inputs are typed tables already restricted to the period (see
``operators.filters``); every counted row counts, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.functions import half_even_1dp, hours, pct
from squadmetrics.operators.grouping import (
    TEAM,
    By,
    as_by,
    count_true,
    grouped_agg,
    rows,
    share,
    sum_or_zero,
)

# --- improvements -----------------------------------------------------------


def improvement_kpis(improvements: DataFrame, by: By = TEAM) -> DataFrame:
    """total, applied, pending (total - applied, so null flags are pending), applied_pct."""
    keys = as_by(by)
    agg = grouped_agg(improvements, keys, rows().alias("total"), count_true("applied").alias("applied"))
    return agg.select(
        *keys,
        "total",
        "applied",
        (F.col("total") - F.col("applied")).alias("pending"),
        pct("applied", "total").alias("applied_pct"),
    )


def improvement_status_share(improvements: DataFrame, by: By = TEAM) -> DataFrame:
    return share(improvements, by, "status")


def improvement_impact_share(improvements: DataFrame, by: By = TEAM) -> DataFrame:
    return share(improvements, by, "impact")


def improvement_lead_time(improvements: DataFrame, by: By = TEAM) -> DataFrame:
    """Mean whole days from proposal to application over rows with both dates.

    The applied flag is ignored and negative gaps are kept.
    """
    keys = as_by(by)
    both = improvements.where(F.col("proposed_on").isNotNull() & F.col("applied_on").isNotNull())
    return grouped_agg(
        both,
        keys,
        rows().alias("n"),
        F.avg(F.datediff("applied_on", "proposed_on")).cast("double").alias("avg_days"),
    )


# --- meetings ---------------------------------------------------------------


def meeting_kpis(meetings: DataFrame, by: By = TEAM) -> DataFrame:
    """Attendance and time; time includes meetings not attended.

    avg_minutes is minutes / total, so rows without a duration lower the mean.
    """
    keys = as_by(by)
    agg = grouped_agg(
        meetings,
        keys,
        rows().alias("total"),
        count_true("attended").alias("attended"),
        sum_or_zero("minutes").alias("minutes"),
    )
    return agg.select(
        *keys,
        "total",
        "attended",
        pct("attended", "total").alias("attended_pct"),
        "minutes",
        hours("minutes").alias("hours"),
        (F.col("minutes") / F.col("total")).alias("avg_minutes"),
    )


def meeting_type_share(meetings: DataFrame, by: By = TEAM) -> DataFrame:
    return share(meetings, by, "meeting_type")


def meeting_minutes_by_type(meetings: DataFrame, by: By = TEAM) -> DataFrame:
    keys = as_by(by)
    typed = meetings.where(F.col("meeting_type").isNotNull())
    return typed.groupBy(*keys, "meeting_type").agg(sum_or_zero("minutes").alias("minutes"))


def _avg_minutes_by(df: DataFrame, by: By, label: str) -> DataFrame:
    keys = as_by(by)
    labelled = df.where(F.col(label).isNotNull())
    avg = labelled.groupBy(*keys, label).agg(F.avg("minutes").cast("double").alias("avg_minutes"))
    return avg.withColumn("avg_minutes_1dp", half_even_1dp("avg_minutes"))


def meeting_avg_minutes_by_type(meetings: DataFrame, by: By = TEAM) -> DataFrame:
    """Mean of the known durations per type; null when none is known."""
    return _avg_minutes_by(meetings, by, "meeting_type")


def meeting_outcome_coverage(meetings: DataFrame, by: By = TEAM) -> DataFrame:
    """Meetings whose outcome is neither null nor ''; white space counts as filled."""
    keys = as_by(by)
    filled = F.col("outcome").isNotNull() & (F.col("outcome") != F.lit(""))
    return grouped_agg(meetings, keys, F.count_if(filled).alias("with_outcome"), rows().alias("total"))


# --- delivered documents ----------------------------------------------------


def deliverable_kpis(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    """Counts and rates of acceptance criteria and templates, total and mean times.

    avg_minutes is minutes / total; avg_recorded_minutes skips unknown durations.
    """
    keys = as_by(by)
    agg = grouped_agg(
        deliverables,
        keys,
        rows().alias("total"),
        count_true("has_criteria").alias("with_criteria"),
        count_true("uses_template").alias("with_template"),
        sum_or_zero("minutes").alias("minutes"),
        F.avg("minutes").cast("double").alias("avg_recorded_minutes"),
    )
    return agg.select(
        *keys,
        "total",
        "with_criteria",
        "with_template",
        pct("with_criteria", "total").alias("criteria_pct"),
        pct("with_template", "total").alias("template_pct"),
        "minutes",
        (F.col("minutes") / F.col("total")).alias("avg_minutes"),
        "avg_recorded_minutes",
    )


def deliverable_type_share(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    return share(deliverables, by, "doc_type")


def deliverable_status_share(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    return share(deliverables, by, "status")


def deliverable_avg_minutes_by_type(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    return _avg_minutes_by(deliverables, by, "doc_type")


def deliverable_daily_load(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    """Documentation hours, distinct active days and hours per active day."""
    keys = as_by(by)
    agg = grouped_agg(
        deliverables,
        keys,
        sum_or_zero("minutes").alias("minutes"),
        F.count_distinct("delivered_on").alias("active_days"),
    )
    return agg.select(
        *keys,
        hours("minutes").alias("hours"),
        "active_days",
        F.try_divide(hours("minutes"), F.col("active_days").cast("double")).alias("hours_per_day"),
    )


def approx_deliverable_daily_load(deliverables: DataFrame, by: By = TEAM, precision: int = 14) -> DataFrame:
    """As ``deliverable_daily_load`` with a HyperLogLog estimate of the active days.

    The sketch counts few days exactly and never grows beyond 2 to the power
    ``precision`` registers, however long the history is.
    """
    keys = as_by(by)
    agg = grouped_agg(
        deliverables,
        keys,
        sum_or_zero("minutes").alias("minutes"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date("delivered_on"), precision)), F.lit(0))
        .cast("bigint")
        .alias("active_days_est"),
    )
    return agg.select(
        *keys,
        hours("minutes").alias("hours"),
        "active_days_est",
        F.try_divide(hours("minutes"), F.col("active_days_est").cast("double")).alias("hours_per_day"),
    )


def deliverable_velocity(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    """Documents per hour of documentation time; 0.0 unless minutes are positive."""
    keys = as_by(by)
    agg = grouped_agg(deliverables, keys, rows().alias("total"), sum_or_zero("minutes").alias("minutes"))
    rate = F.when(
        F.col("minutes") > 0, F.col("total").cast("double") / (F.col("minutes").cast("double") / F.lit(60.0))
    ).otherwise(F.lit(0.0))
    return agg.select(*keys, rate.alias("docs_per_hour"))


def deliverable_quality_by_type(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    """Per type: documents with a name ('' counts) and rows with criteria and template."""
    keys = as_by(by)
    typed = deliverables.where(F.col("doc_type").isNotNull())
    return typed.groupBy(*keys, "doc_type").agg(
        F.count("name").alias("total"),
        count_true("has_criteria").alias("with_criteria"),
        count_true("uses_template").alias("with_template"),
    )


# --- backlog reviews --------------------------------------------------------


def backlog_readiness(reviews: DataFrame, by: By = TEAM) -> DataFrame:
    """Story totals and rates as ratios of sums; rates are null without stories."""
    keys = as_by(by)
    agg = grouped_agg(
        reviews,
        keys,
        rows().alias("reviews"),
        sum_or_zero("stories").alias("stories"),
        sum_or_zero("prioritized").alias("prioritized"),
        sum_or_zero("with_criteria").alias("with_criteria"),
    )
    return agg.select(
        *keys,
        "reviews",
        "stories",
        "prioritized",
        "with_criteria",
        pct("prioritized", "stories").alias("prioritized_pct"),
        pct("with_criteria", "stories").alias("criteria_pct"),
    )


def backlog_priority_trend(reviews: DataFrame, by: By = TEAM) -> DataFrame:
    """Prioritisation rate of the latest review minus the earliest, in points.

    Reviews are ordered by (reviewed_on, row_id); groups need two usable rows.
    The raw reviews are first reduced per group and day with ``min_by`` /
    ``max_by`` on ``row_id`` (a hash aggregate); only those daily rows are
    then ordered to find the first and last day.
    """
    keys = as_by(by)
    usable = reviews.where(
        F.col("reviewed_on").isNotNull() & F.col("stories").isNotNull() & F.col("prioritized").isNotNull()
    )
    per_day = usable.groupBy(*keys, "reviewed_on").agg(
        rows().alias("n"),
        F.min_by("prioritized", "row_id").alias("first_prioritized"),
        F.min_by("stories", "row_id").alias("first_stories"),
        F.max_by("prioritized", "row_id").alias("last_prioritized"),
        F.max_by("stories", "row_id").alias("last_stories"),
    )
    first = F.struct("reviewed_on", F.col("first_prioritized").alias("prioritized"),
                     F.col("first_stories").alias("stories"))
    last = F.struct("reviewed_on", F.col("last_prioritized").alias("prioritized"),
                    F.col("last_stories").alias("stories"))
    agg = grouped_agg(
        per_day, keys, F.sum("n").alias("n"), F.min(first).alias("first"), F.max(last).alias("last")
    ).where(F.col("n") >= 2)
    first_pct = pct("first.prioritized", "first.stories")
    last_pct = pct("last.prioritized", "last.stories")
    return agg.select(
        *keys,
        first_pct.alias("first_pct"),
        last_pct.alias("last_pct"),
        (last_pct - first_pct).alias("delta_pp"),
    )


# --- further breakdowns -------------------------------------------------------


def meeting_attendance_by_name(meetings: DataFrame, by: By = TEAM) -> DataFrame:
    """Attendance per meeting name, names compared case-folded and without padding.

    ``Daily``, ``daily`` and `` DAILY `` count as one ceremony; blank and null
    names are left out.
    """
    keys = as_by(by)
    key = F.lower(F.trim(F.col("name")))
    named = meetings.where(key != F.lit("")).withColumn("name_key", key)
    agg = named.groupBy(*keys, "name_key").agg(rows().alias("meetings"), count_true("attended").alias("attended"))
    return agg.select(*keys, "name_key", "meetings", "attended", pct("attended", "meetings").alias("attended_pct"))


def deliverable_rework_rate(deliverables: DataFrame, by: By = TEAM) -> DataFrame:
    """How many distinct document names were delivered more than once.

    Names are compared exactly; blank and null names are left out. Counting
    goes per (group, name) first, so every name's rows are combined before the
    group's shuffle.
    """
    keys = as_by(by)
    named = deliverables.where(F.col("name").isNotNull() & (F.trim(F.col("name")) != F.lit("")))
    per_name = named.groupBy(*keys, "name").agg(rows().alias("n"))
    agg = grouped_agg(
        per_name,
        keys,
        F.sum("n").cast("bigint").alias("named_documents"),
        rows().alias("distinct_names"),
        F.count_if(F.col("n") > 1).alias("repeated_names"),
    )
    return agg.select(*keys, "named_documents", "distinct_names", "repeated_names",
                      pct("repeated_names", "distinct_names").alias("rework_pct"))
