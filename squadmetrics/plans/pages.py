"""Dashboard pages of all teams, published as tables.

The pages of several periods come from one pass over the rows: they are summed
per team and day first, and only those sums are counted once for every period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from squadmetrics.operators.filters import PERIOD_PRESETS, resolve_period
from squadmetrics.operators.summaries import daily_summary, page_types, team_pages
from squadmetrics.plans.dashboards import select_deliverables, select_improvements, select_meetings
from squadmetrics.sources.schemas import DELIVERABLES, IMPROVEMENTS, MEETINGS

Periods = Mapping[str, tuple[dt.date, dt.date]]


@dataclass(frozen=True)
class PageFilters:
    """The filters set on each page, as keyword arguments of the ``select_`` functions in ``plans.dashboards``."""

    improvements: dict[str, Any] = field(default_factory=dict)
    meetings: dict[str, Any] = field(default_factory=dict)
    deliverables: dict[str, Any] = field(default_factory=dict)


def preset_periods(as_of: dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    """The quick periods that the pages offer on day ``as_of``."""
    return {preset: resolve_period(preset, as_of) for preset in PERIOD_PRESETS}


def build_pages(bundle: Mapping[str, DataFrame], periods: Periods, filters: PageFilters = PageFilters()) -> dict[str, DataFrame]:
    """``team_pages`` with the headline figures and ``team_page_types`` with counts and minutes per type."""
    whole = min(start for start, _ in periods.values()), max(end for _, end in periods.values())
    rows = {
        IMPROVEMENTS: select_improvements(bundle[IMPROVEMENTS], whole, **filters.improvements),
        MEETINGS: select_meetings(bundle[MEETINGS], whole, **filters.meetings),
        DELIVERABLES: select_deliverables(bundle[DELIVERABLES], whole, **filters.deliverables),
    }
    return {"team_pages": team_pages(daily_summary(rows), periods), "team_page_types": page_types(rows, periods)}
