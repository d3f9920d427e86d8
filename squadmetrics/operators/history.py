"""Figures that depend on when rows landed, what came before and after a day, and exact medians."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadmetrics.functions import has_visible_text, pct
from squadmetrics.operators.grouping import union_all
from squadmetrics.sources.schemas import BACKLOG_REVIEWS, DELIVERABLES, IMPROVEMENTS, MEETINGS, time_axis

# Numerator and denominator of each table's headline rate, per row.
_RATES = {
    IMPROVEMENTS: ("int(applied)", "1"),
    MEETINGS: ("int(attended)", "1"),
    DELIVERABLES: ("int(has_criteria)", "1"),
    BACKLOG_REVIEWS: ("prioritized", "stories"),
}
_QUESTION_FIGURES = {
    IMPROVEMENTS: {"improvements_total": "1", "improvements_applied": "int(applied)"},
    MEETINGS: {"meetings_total": "1", "meetings_attended": "int(attended)", "meeting_minutes": "minutes"},
    DELIVERABLES: {"deliverables_total": "1", "deliverables_with_criteria": "int(has_criteria)", "deliverable_minutes": "minutes"},
}


def restated_months(bundle: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and headline rate of every table, team and month, as known when the month closed and now.

    A month closes at midnight UTC after its last day. Both valuations come from
    one pass over the rows.
    """
    parts = []
    for name, df in bundle.items():
        part, whole = (F.coalesce(F.expr(e).cast("bigint"), F.lit(0)) for e in _RATES[name])
        month = F.trunc(time_axis(name), "month")
        closes = F.unix_date(F.add_months(month, 1)).cast("bigint") * 86_400_000_000
        known = F.coalesce(F.unix_micros("loaded_at") < closes, F.lit(False))
        dated = df.where(F.col(time_axis(name)).isNotNull())
        parts.append(dated.select(F.lit(name).alias("dataset"), "team_id", month.alias("month"), known.alias("known"), part.alias("part"), whole.alias("whole")))
    sums = union_all(parts).groupBy("dataset", "team_id", "month").agg(
        F.count_if("known").alias("rows_at_close"),
        F.count("*").alias("rows_now"),
        pct(F.sum(F.when(F.col("known"), F.col("part"))), F.sum(F.when(F.col("known"), F.col("whole")))).alias("pct_at_close"),
        pct(F.sum("part"), F.sum("whole")).alias("pct_now"),
    )
    return sums


def question_period_figures(questions: DataFrame, bundle: Mapping[str, DataFrame], days_back: int = 30) -> DataFrame:
    """For every question that is not blank: its team's figures as they stood when it was asked.

    The period ends on the UTC day of the question and starts ``days_back`` days
    earlier. Each question is put on every day of its period, beside the rows of
    that day, and reads off running sums in landing order. So a team with many
    rows and many questions never multiplies the two.
    """
    names = [c for part in _QUESTION_FIGURES.values() for c in part]
    landed = []
    for name, figures in _QUESTION_FIGURES.items():
        values = [F.coalesce(F.expr(figures.get(c, "0")).cast("bigint"), F.lit(0)).alias(c) for c in names]
        df = bundle[name].where(F.col(time_axis(name)).isNotNull() & F.col("loaded_at").isNotNull())
        landed.append(df.select("team_id", F.col(time_axis(name)).alias("day"), F.col("loaded_at").alias("instant"), *values))
    # One row per instant, as exports land many rows at once.
    rows = union_all(landed).groupBy("team_id", "day", "instant").agg(*[F.sum(c).alias(c) for c in names])

    asked = questions.where(has_visible_text("question"))
    end = F.date_from_unix_date(F.floor(F.unix_micros("asked_at") / 86_400_000_000).cast("int"))
    asked = asked.select("question_id", "team_id", F.date_sub(end, days_back).alias("period_start"), end.alias("period_end"), "asked_at")
    days = asked.withColumn("day", F.explode(F.sequence("period_start", "period_end"))).withColumnRenamed("asked_at", "instant")

    empty = days.select("*", *[F.lit(0).cast("bigint").alias(c) for c in names])
    both = rows.unionByName(empty, allowMissingColumns=True)
    # Rows that land in the instant of the question count: the window takes in all of its peers.
    order = Window.partitionBy("team_id", "day").orderBy("instant").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = both.select("question_id", "team_id", "period_start", "period_end", *[F.sum(c).over(order).alias(c) for c in names])
    found = running.where("question_id is not null").groupBy("question_id", "team_id", "period_start", "period_end")
    return found.agg(*[F.sum(c).cast("bigint").alias(c) for c in names])


def improvement_effect(improvements: DataFrame, deliverables: DataFrame, days: int = 30) -> DataFrame:
    """Documents, quality and time in the ``days`` before and after each day on which a team applied improvements.

    Only daily sums are repeated for the days around them.
    """
    applied = improvements.where("applied and applied_on is not null").groupBy("team_id", "applied_on").agg(F.count("*").alias("improvements"))
    daily = deliverables.where("delivered_on is not null").groupBy("team_id", F.col("delivered_on").alias("day")).agg(
        F.count("*").alias("n"), F.count_if("has_criteria").alias("good"), F.sum("minutes").alias("minutes"), F.count("minutes").alias("timed")
    )
    offsets = F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("offset")
    around = applied.select("team_id", "applied_on", "improvements", offsets).withColumn("day", F.expr("date_add(applied_on, offset)"))
    sums = around.join(daily, ["team_id", "day"], "left").groupBy("team_id", "applied_on", "improvements")
    sides = {"before": F.col("offset") < 0, "after": F.col("offset") > 0}
    sums = sums.agg(*[F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(f"{c}_{name}") for name, side in sides.items() for c in ("n", "good", "minutes", "timed")])
    return sums.select(
        "team_id",
        "applied_on",
        "improvements",
        *[F.col(f"n_{s}").alias(f"documents_{s}") for s in sides],
        *[pct(f"good_{s}", f"n_{s}").alias(f"criteria_pct_{s}") for s in sides],
        *[F.try_divide(F.col(f"minutes_{s}").cast("double"), F.col(f"timed_{s}")).alias(f"avg_minutes_{s}") for s in sides],
    )


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, n, median`` of the non-null values, from counts per value with running sums.

    No group is gathered or sorted row by row: a window sees each different value once.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy(value))
    ranked = counts.select(*keys, value, "_n", upto.alias("_upto"), F.sum("_n").over(group).alias("n"))

    def at(place: str):
        return F.min(F.when(F.col("_upto") >= F.expr(place), F.col(value))).cast("double")

    median = ((at("(n + 1) div 2") + at("n div 2 + 1")) / 2).alias("median")
    return ranked.groupBy(*keys, "n").agg(median)


def time_quality_relation(deliverables: DataFrame) -> DataFrame:
    """Typical minutes per team, document type and number of quality marks (criteria, template)."""
    marks = (F.coalesce(F.col("has_criteria").cast("int"), F.lit(0)) + F.coalesce(F.col("uses_template").cast("int"), F.lit(0))).alias("quality_marks")
    known = deliverables.where("delivered_on is not null and doc_type is not null").select("team_id", "doc_type", marks, "minutes")
    found = exact_medians(known, ["team_id", "doc_type", "quality_marks"], "minutes")
    return found.select("team_id", "doc_type", "quality_marks", F.col("n").alias("documents"), F.col("median").alias("median_minutes"))


def overlong_entries(meetings: DataFrame, deliverables: DataFrame, times: int = 10) -> DataFrame:
    """Meetings and documents that took more than ``times`` the typical minutes of their kind, over all teams."""

    def entries(df: DataFrame, name: str, label: str) -> DataFrame:
        kind = F.regexp_replace(F.lower(F.coalesce(label, F.lit(""))), r"(?U)^\s+|\s+$", "").alias("kind")
        return df.select(F.lit(name).alias("dataset"), "team_id", F.col(time_axis(name)).alias("day"), kind, "minutes")

    rows = entries(meetings, MEETINGS, "name").unionByName(entries(deliverables, DELIVERABLES, "doc_type"))
    typical = exact_medians(rows.where("minutes >= 1"), ["dataset", "kind"], "minutes").select(
        "dataset", "kind", F.col("median").alias("typical_minutes")
    )
    # No typical time is below 1 minute, so most rows are ruled out before the join.
    return rows.where(F.col("minutes") > times).join(typical, ["dataset", "kind"]).where(F.col("minutes") > times * F.col("typical_minutes")).select(
        "dataset", "team_id", "day", "kind", "minutes", "typical_minutes"
    )
