"""Daily summaries of the activity tables, and what can be told from them alone.

A summary has one row per team and day with counts and sums, so summaries of
different batches add up, and a period of any length needs no raw rows. What
counts a row several times (periods that overlap, moving periods) repeats these
few rows instead of the raw ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadmetrics.functions import hours, pct
from squadmetrics.operators.filters import in_period
from squadmetrics.operators.grouping import union_all
from squadmetrics.sources.schemas import DELIVERABLES, IMPROVEMENTS, MEETINGS, time_axis

# For each table the summary columns that its rows add to.
_PARTS: dict[str, dict[str, str]] = {
    IMPROVEMENTS: {"improvements": "1", "applied": "int(applied)"},
    MEETINGS: {"meetings": "1", "attended": "int(attended)", "meeting_minutes": "minutes"},
    DELIVERABLES: {
        "documents": "1",
        "with_criteria": "int(has_criteria)",
        "with_template": "int(uses_template)",
        "document_minutes": "minutes",
    },
}
FIGURES = [name for part in _PARTS.values() for name in part]


def _summed(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in FIGURES])


def daily_summary(bundle: Mapping[str, DataFrame]) -> DataFrame:
    """``team_id, day`` and ``FIGURES`` from typed tables; rows without a date count nowhere."""
    parts = []
    for name, df in bundle.items():
        own = _PARTS[name]
        values = [F.coalesce(F.expr(own.get(c, "0")).cast("bigint"), F.lit(0)).alias(c) for c in FIGURES]
        parts.append(df.where(F.col(time_axis(name)).isNotNull()).select("team_id", F.col(time_axis(name)).alias("day"), *values))
    return _summed(union_all(parts), "team_id", "day")


def merged_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """One summary for the rows behind several, in any order."""
    return _summed(union_all(list(summaries)), "team_id", "day")


def in_periods(days: DataFrame, periods: Mapping[str, tuple[dt.date, dt.date]], day: str = "day") -> DataFrame:
    """``days`` with ``preset, start, end``, once for every named period that holds the day."""
    tags = [
        F.when(in_period(day, start, end), F.struct(F.lit(name).alias("preset"), F.lit(start).alias("start"), F.lit(end).alias("end")))
        for name, (start, end) in periods.items()
    ]
    return days.withColumn("_period", F.explode(F.array_compact(F.array(*tags)))).select("_period.*", "*").drop("_period")


def team_pages(summary: DataFrame, periods: Mapping[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """The headline figures of the three dashboard pages, per named period and team.

    Rates and means of a table without rows in the period are null; counts and
    hours are 0.
    """
    active = F.count_if(F.col("documents") > 0).alias("active_days")
    sums = in_periods(summary, periods).groupBy("preset", "start", "end", "team_id")
    sums = sums.agg(*[F.sum(c).cast("bigint").alias(c) for c in FIGURES], active)
    return sums.select(
        "preset",
        "start",
        "end",
        "team_id",
        "improvements",
        "applied",
        pct("applied", "improvements").alias("applied_pct"),
        "meetings",
        "attended",
        pct("attended", "meetings").alias("attended_pct"),
        hours("meeting_minutes").alias("meeting_hours"),
        "documents",
        pct("with_criteria", "documents").alias("criteria_pct"),
        pct("with_template", "documents").alias("template_pct"),
        F.try_divide(F.col("document_minutes").cast("double"), F.col("documents")).alias("avg_minutes"),
        hours("document_minutes").alias("document_hours"),
        "active_days",
        F.try_divide(hours("document_minutes"), F.col("active_days")).alias("hours_per_day"),
    )


def page_types(bundle: Mapping[str, DataFrame], periods: Mapping[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """Count and minutes of meetings and documents per named period, team and type; rows without a type are left out."""
    parts = [
        bundle[name].select(F.lit(name).alias("dataset"), "team_id", F.col(kind).alias("type"), F.col(time_axis(name)).alias("day"), "minutes")
        for name, kind in ((MEETINGS, "meeting_type"), (DELIVERABLES, "doc_type"))
    ]
    daily = union_all(parts).where("type is not null and day is not null").groupBy("dataset", "team_id", "type", "day")
    daily = daily.agg(F.count("*").alias("n"), F.coalesce(F.sum("minutes"), F.lit(0)).alias("minutes"))
    return in_periods(daily, periods).groupBy("preset", "start", "end", "team_id", "dataset", "type").agg(
        F.sum("n").alias("n"), F.sum("minutes").alias("minutes")
    )


def moving_figures(summary: DataFrame, first: dt.date, last: dt.date, days_back: int = 30) -> DataFrame:
    """For every day from ``first`` to ``last``: each team's figures from ``days_back`` days before to that day.

    Days on which a team has no row in its period are absent. Every day is made
    once, and its period is read off the team's days in order, so the memory of a
    task does not depend on the number of teams.
    """
    near = summary.where(in_period("day", first - dt.timedelta(days=days_back), last))
    team = Window.partitionBy("team_id")
    following = F.lead("day", 1, last + dt.timedelta(days=1)).over(team.orderBy("day"))
    until = F.least(F.date_add("day", days_back), F.date_sub(following, 1), F.lit(last))
    days = near.withColumn("_until", until).withColumn("as_of", F.explode(F.sequence("day", "_until")))
    own = F.col("as_of") == F.col("day")
    days = days.select("team_id", "as_of", *[F.when(own, F.col(c)).otherwise(0).alias(c) for c in FIGURES if c != "with_template"])
    period = team.orderBy(F.unix_date("as_of")).rangeBetween(-days_back, 0)
    active = F.count_if(F.col("documents") > 0).over(period).alias("active_days")
    sums = days.select("team_id", "as_of", *[F.sum(c).over(period).cast("bigint").alias(c) for c in FIGURES if c != "with_template"], active)
    return sums.where(F.col("as_of") >= F.lit(first)).withColumn("hours_per_day", F.try_divide(hours("document_minutes"), F.col("active_days")))


def weekly_rhythm(summary: DataFrame) -> DataFrame:
    """Meetings, documents and improvements per team and ISO week, which starts on a Monday."""
    weeks = summary.groupBy("team_id", F.trunc("day", "week").alias("week_start"))
    weeks = weeks.agg(*[F.sum(c).alias(c) for c in ("meetings", "documents", "improvements")])
    # The Thursday decides to which year a week belongs.
    year, week = F.year(F.date_add("week_start", 3)), F.weekofyear("week_start")
    return weeks.select("team_id", "week_start", year.alias("iso_year"), week.alias("iso_week"), "meetings", "documents", "improvements")


def weekday_productivity(summary: DataFrame, document_weight: int = 2) -> DataFrame:
    """Activity per team and weekday (1 is Monday), ranked by a score in which a document counts ``document_weight`` times."""
    columns = ("meetings", "documents", "improvements", "document_minutes")
    days = summary.groupBy("team_id", (F.weekday("day") + 1).alias("weekday")).agg(*[F.sum(c).alias(c) for c in columns])
    score = (F.col("meetings") + document_weight * F.col("documents") + F.col("improvements")).alias("score")
    order = Window.partitionBy("team_id").orderBy(F.desc("score"), "weekday")
    return days.select("*", score).withColumn("rank", F.row_number().over(order))
