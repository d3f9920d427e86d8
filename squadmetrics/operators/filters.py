"""Row filters: periods, category lists, flags and name search.

Every filter is a plain ``where`` so Catalyst fuses them into one predicate
and, on typed Parquet tables, pushes date bounds to the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadmetrics.functions import regex_search
from squadmetrics.sources.schemas import DATASETS, time_axis

DateLike = dt.date | str

# Typed date columns that a stored table's ``month`` partition is derived from.
TIME_AXES = frozenset(d.time_axis for d in DATASETS.values() if d.time_axis)

# Named reporting periods, in the order the sidebar offers them.
PERIOD_PRESETS = ("last_7_days", "last_30_days", "month_to_date", "previous_month", "quarter_to_date")


def _as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_period(c: Column | str, start: DateLike, end: DateLike) -> Column:
    """``start <= c <= end`` on whole days; null never qualifies."""
    col = F.col(c) if isinstance(c, str) else c
    return (col >= F.lit(_as_date(start))) & (col <= F.lit(_as_date(end)))


def drop_invalid_dates(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Drop rows where any of the named date columns is null."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return df.dropna(subset=cols)


def filter_date_range(df: DataFrame, column: str, start: DateLike, end: DateLike) -> DataFrame:
    """Keep rows dated from ``start`` to ``end``, both inclusive.

    A start after the end keeps nothing; null dates never qualify. On stored
    typed tables, which carry a ``month`` partition column derived from the
    time axis, the same bounds are put on ``month`` so that Spark skips the
    partitions outside the period.
    """
    cond = in_period(column, start, end)
    if "month" in df.columns and column in TIME_AXES:
        first, last = _as_date(start), _as_date(end)
        cond = cond & (F.col("month") >= F.lit(first.strftime("%Y-%m"))) & (
            F.col("month") <= F.lit(last.strftime("%Y-%m"))
        )
    return df.where(cond)


def resolve_period(preset: str, as_of: DateLike) -> tuple[dt.date, dt.date]:
    """The inclusive (start, end) of a named period relative to ``as_of``.

    ``last_7_days`` and ``last_30_days`` reach back 7 and 30 days and include
    ``as_of`` (8 and 31 dates).
    """
    day = _as_date(as_of)
    if preset == "last_7_days":
        return day - dt.timedelta(days=7), day
    if preset == "last_30_days":
        return day - dt.timedelta(days=30), day
    if preset == "month_to_date":
        return day.replace(day=1), day
    if preset == "previous_month":
        first = day.replace(day=1)
        last_prev = first - dt.timedelta(days=1)
        return last_prev.replace(day=1), last_prev
    if preset == "quarter_to_date":
        q_month = 3 * ((day.month - 1) // 3) + 1
        return day.replace(month=q_month, day=1), day
    raise ValueError(f"unknown period preset {preset!r}; expected one of {PERIOD_PRESETS}")


def filter_period_preset(df: DataFrame, column: str, preset: str, as_of: DateLike) -> DataFrame:
    start, end = resolve_period(preset, as_of)
    return filter_date_range(df, column, start, end)


def filter_in_list(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    """Exact membership; an empty or missing list is no filter. Null never matches."""
    vals = list(values or [])
    if not vals:
        return df
    return df.where(F.col(column).isin(vals))


def filter_flag(df: DataFrame, column: str, value: bool | None) -> DataFrame:
    """All rows (``None``), only true or only false rows; null flags match neither."""
    if value is None:
        return df
    return df.where(F.col(column) == F.lit(bool(value)))


def filter_name_regex(df: DataFrame, column: str, pattern: str | None) -> DataFrame:
    """Case-insensitive regex search anywhere in ``column``; an empty pattern is no filter."""
    if not pattern:
        return df
    return df.where(regex_search(column, pattern))


def scope_dataset(df: DataFrame, name: str, start: DateLike, end: DateLike) -> DataFrame:
    """Restrict one activity table to a period on its own time axis."""
    return filter_date_range(df, time_axis(name), start, end)


def scope_datasets(
    bundle: Mapping[str, DataFrame], start: DateLike, end: DateLike
) -> dict[str, DataFrame]:
    """Apply one period to every table of a bundle, each on its own time axis."""
    return {name: scope_dataset(df, name, start, end) for name, df in bundle.items()}


def scoped_daily_counts(bundle: Mapping[str, DataFrame], start: DateLike, end: DateLike) -> DataFrame:
    """Rows left per (dataset, team_id, day) after scoping every table to the period."""
    parts = [
        scope_dataset(df, name, start, end).select(
            F.lit(name).alias("dataset"), "team_id", F.col(time_axis(name)).alias("day")
        )
        for name, df in bundle.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("dataset", "team_id", "day").agg(F.count(F.lit(1)).alias("n"))
