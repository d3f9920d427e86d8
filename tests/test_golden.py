"""Hand-checked answers on small sheets for March 2024, as one group (by=())."""

from __future__ import annotations

import datetime as dt

import pytest

from sheets import DELIVERABLE_ROWS, IMPROVEMENT_ROWS, MEETING_ROWS, REVIEW_ROWS, raw_frame
from squadmetrics import operators as ops
from squadmetrics.sources.schemas import BACKLOG_REVIEWS, DELIVERABLES, IMPROVEMENTS, MEETINGS
from squadmetrics.sources.typing import type_records

MARCH = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
D = dt.date


@pytest.fixture(scope="module")
def typed(spark):
    raw = {
        IMPROVEMENTS: IMPROVEMENT_ROWS,
        MEETINGS: MEETING_ROWS,
        DELIVERABLES: DELIVERABLE_ROWS,
        BACKLOG_REVIEWS: REVIEW_ROWS,
    }
    return {n: type_records(n, raw_frame(spark, n, rows)).cache() for n, rows in raw.items()}


@pytest.fixture(scope="module")
def march(typed):
    return ops.scope_datasets(typed, *MARCH)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_improvement_kpis_drop_impossible_date(march):
    r = one(ops.improvement_kpis(march[IMPROVEMENTS], by=()))
    assert (r.total, r.applied, r.pending) == (5, 2, 3)
    assert r.applied_pct == pytest.approx(40.0)


def test_no_filter_leaves_out_null_flags(march):
    ids = sorted(r.improvement_id for r in ops.filter_flag(march[IMPROVEMENTS], "applied", False).collect())
    assert ids == ["MEL-3", "MEL-4"]
    yes = ops.filter_flag(march[IMPROVEMENTS], "applied", True).count()
    assert yes + len(ids) == march[IMPROVEMENTS].count() - 1


def test_lead_time_parses_day_first(march):
    r = one(ops.improvement_lead_time(march[IMPROVEMENTS], by=()))
    assert (r.n, r.avg_days) == (2, pytest.approx(7.5))


def test_top_statuses_break_ties_by_label(march):
    rows = ops.top_improvement_statuses(march[IMPROVEMENTS], by=()).orderBy("rank").collect()
    assert [(r.rank, r.status, r.n) for r in rows] == [(1, "Implementada", 2), (2, "Aprovada", 1), (3, "Em análise", 1)]


def test_name_regex_ignores_case_and_anchors(march):
    assert ops.filter_name_regex(march[MEETINGS], "name", "reunião").count() == 1
    assert ops.filter_name_regex(march[MEETINGS], "name", "^daily").count() == 2
    assert ops.filter_name_regex(march[MEETINGS], "name", "").count() == 5


def test_meeting_kpis_count_missed_time(march):
    r = one(ops.meeting_kpis(march[MEETINGS], by=()))
    assert (r.total, r.attended, r.minutes) == (5, 4, 223)
    assert r.attended_pct == pytest.approx(80.0)
    assert r.avg_minutes == pytest.approx(44.6)


def test_meeting_minutes_and_means_by_type(march):
    mins = {r.meeting_type: r.minutes for r in ops.meeting_minutes_by_type(march[MEETINGS], by=()).collect()}
    assert mins == {"Cerimônia": 193, "Reunião": 30}
    avgs = {r.meeting_type: (r.avg_minutes, r.avg_minutes_1dp) for r in
            ops.meeting_avg_minutes_by_type(march[MEETINGS], by=()).collect()}
    assert avgs["Cerimônia"] == (pytest.approx(48.25), pytest.approx(48.2))
    assert avgs["Reunião"] == (pytest.approx(30.0), pytest.approx(30.0))


def test_outcome_coverage(march):
    r = one(ops.meeting_outcome_coverage(march[MEETINGS], by=()))
    assert (r.with_outcome, r.total) == (3, 5)


def test_deliverable_figures(march):
    k = one(ops.deliverable_kpis(march[DELIVERABLES], by=()))
    assert (k.total, k.minutes) == (4, 260)
    assert (k.criteria_pct, k.template_pct, k.avg_minutes) == (
        pytest.approx(75.0), pytest.approx(50.0), pytest.approx(65.0))
    load = one(ops.deliverable_daily_load(march[DELIVERABLES], by=()))
    assert load.active_days == 3 and load.hours_per_day == pytest.approx(13 / 9)
    v = one(ops.deliverable_velocity(march[DELIVERABLES], by=()))
    assert v.docs_per_hour == pytest.approx(12 / 13)


def test_quality_by_type_counts_blank_names(march):
    got = {r.doc_type: (r.total, r.with_criteria, r.with_template) for r in
           ops.deliverable_quality_by_type(march[DELIVERABLES], by=()).collect()}
    assert got == {"Especificação": (1, 0, 1), "Layout": (1, 1, 0), "User Story": (2, 2, 1)}


def test_backlog_ratios_of_sums_and_trend_by_date(march):
    r = one(ops.backlog_readiness(march[BACKLOG_REVIEWS], by=()))
    assert (r.reviews, r.stories) == (3, 40)
    assert r.prioritized_pct == pytest.approx(72.5) and r.criteria_pct == pytest.approx(55.0)
    t = one(ops.backlog_priority_trend(march[BACKLOG_REVIEWS], by=()))
    assert (t.first_pct, t.last_pct, t.delta_pp) == (pytest.approx(50.0), pytest.approx(90.0), pytest.approx(40.0))


def test_peak_days_take_the_earliest_tie(march):
    assert tuple(one(ops.peak_meeting_count_day(march[MEETINGS], by=()))) == (D(2024, 3, 4), 2)
    r = one(ops.peak_meeting_minutes_day(march[MEETINGS], by=()))
    assert (r.day, r.minutes) == (D(2024, 3, 5), 135)
    assert tuple(one(ops.peak_deliverable_count_day(march[DELIVERABLES], by=()))) == (D(2024, 3, 7), 2)
    r = one(ops.peak_deliverable_minutes_day(march[DELIVERABLES], by=()))
    assert (r.day, r.minutes) == (D(2024, 3, 7), 180)
    r = one(ops.peak_efficiency_day(march[DELIVERABLES], by=()))
    assert (r.day, r.docs_per_hour) == (D(2024, 3, 8), pytest.approx(3.0))
    assert tuple(one(ops.peak_improvement_day(march[IMPROVEMENTS], by=()))) == (D(2024, 3, 6), 2)


def test_most_productive_day_votes_only_for_peaks(march):
    r = one(ops.most_productive_day(march[MEETINGS], march[DELIVERABLES], march[IMPROVEMENTS], by=()))
    # Weighting every day would pick 2024-03-05 with score 5.
    assert (r.day, r.score) == (D(2024, 3, 7), 4)


def test_earliest_date_and_volumes(typed, march):
    assert one(ops.earliest_record_date(typed, by=())).earliest == D(2024, 3, 1)
    vols = {r.dataset: (r.n, r.total) for r in ops.dataset_volumes(march, by=()).collect()}
    assert vols == {"improvements": (5, 17), "meetings": (5, 17), "deliverables": (4, 17), "backlog_reviews": (3, 17)}


def test_both_alerts_fire(march):
    assert one(ops.alert_low_application(march[IMPROVEMENTS], by=())).applied == 2
    assert one(ops.alert_low_prioritization(march[BACKLOG_REVIEWS], by=())).prioritized_pct == pytest.approx(72.5)


def test_deliverables_page_breakdowns_and_rows(typed):
    from squadmetrics.plans.dashboards import deliverables_dashboard

    page = deliverables_dashboard(typed[DELIVERABLES], MARCH, doc_types=(), statuses=["Entregue", "Aprovado"], by=())
    head = one(page.headline)
    assert (head.total, head.active_days) == (3, 3)
    assert head.hours == pytest.approx(110 / 60)
    counts = {r.doc_type: r.n for r in page.breakdowns["type_counts"].collect()}
    assert counts == {"User Story": 2, "Layout": 1}
    means = {r.doc_type: r.avg_minutes for r in page.breakdowns["type_avg_minutes"].collect()}
    assert means == {"User Story": pytest.approx(45.0), "Layout": pytest.approx(20.0)}
    assert sorted(r.name for r in page.rows.collect()) == ["L-1", "US-1", "US-2"]


def test_meetings_page_filters_combine(typed):
    from squadmetrics.plans.dashboards import meetings_dashboard

    page = meetings_dashboard(typed[MEETINGS], MARCH, meeting_types=["Cerimônia"], attended=True, name_pattern="daily")
    assert sorted(r.name for r in page.rows.collect()) == ["Daily", "daily extra"]
    head = one(page.headline)
    assert (head.total, head.attended, head.minutes) == (2, 2, 30)
    assert {r.meeting_type: r.minutes for r in page.breakdowns["type_minutes"].collect()} == {"Cerimônia": 30}


def test_improvements_page_lists_what_it_counts(typed):
    from squadmetrics.plans.dashboards import improvements_dashboard

    page = improvements_dashboard(typed[IMPROVEMENTS], MARCH, statuses=["Proposta", "Implementada"])
    head = one(page.headline)
    assert (head.team_id, head.total, head.applied, head.pending) == (1, 3, 2, 1)
    assert page.rows.count() == head.total
