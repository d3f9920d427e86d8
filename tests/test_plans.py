"""Plan checks and properties: pruning, pushdown, no Python, grouping and partitioning."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from squadmetrics import operators as ops
from squadmetrics.jobs import activity, deliverables, improvements, meetings
from squadmetrics.jobs.common import scoped
from squadmetrics.operators.summaries import FIGURES, moving_figures
from squadmetrics.sources.schemas import DELIVERABLES, MEETINGS
from squadmetrics.sources.store import land_exports, read_store
from squadmetrics.sources.readers import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(deliverables.kpis(spark, small))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "tempo_minutos" in schema and "criterios_aceite" in schema
    assert "observacoes" not in schema and "nome_documento" not in schema and "status" not in schema


@pytest.mark.parametrize("job", [deliverables.peak_count_day, deliverables.peak_efficiency, meetings.peak_minutes_day,
                                 improvements.peak_day, deliverables.top_type, activity.productive_day])
def test_peaks_do_not_sort_whole_groups(spark, small, job):
    assert "Window" not in plan_of(job(spark, small))


def test_date_filters_reach_the_typed_store_scan(spark, small, tmp_path):
    store = str(tmp_path)
    land_exports(spark, {MEETINGS: read_raw(spark, small, MEETINGS)}, store, "b1")
    stored = read_store(spark, store, MEETINGS, keep_month=True)
    plan = plan_of(ops.filter_date_range(stored, "held_on", "2025-03-01", "2025-03-31"))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "held_on" in pushed
    assert "PartitionFilters" in plan


def test_grouped_result_equals_each_group_alone(spark, data_root):
    docs = scoped(spark, str(data_root / "odd"), DELIVERABLES).cache()
    grouped = {r.team_id: r for r in ops.deliverable_kpis(docs).collect()}
    for team in sorted(grouped)[:4]:
        alone = ops.deliverable_kpis(docs.where(f"team_id = {team}"), by=()).collect()
        assert len(alone) == 1
        assert tuple(alone[0]) == pytest.approx(tuple(grouped[team])[1:], nan_ok=True)


@pytest.mark.parametrize("operator", [ops.deliverable_daily_load, ops.peak_deliverable_minutes_day,
                                      ops.deliverable_type_share, ops.deliverable_quality_by_type])
def test_results_do_not_depend_on_partitioning(spark, data_root, operator):
    docs = scoped(spark, str(data_root / "odd"), DELIVERABLES)
    one = Counter(rows_of_spark(operator(docs.repartition(1))))
    many = Counter(rows_of_spark(operator(docs.repartition(13, "delivered_on"))))
    assert one == many


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_day_estimate_within_five_percent(spark, data_root, folder):
    docs = scoped(spark, str(data_root / folder), DELIVERABLES)
    exact = {r.team_id: r.active_days for r in ops.deliverable_daily_load(docs).collect()}
    estimate = {r.team_id: r.active_days_est for r in ops.approx_deliverable_daily_load(docs).collect()}
    assert set(exact) == set(estimate)
    for team, days in exact.items():
        assert abs(estimate[team] - days) <= 0.05 * days


def test_shares_sum_to_the_non_null_part(spark, data_root):
    docs = scoped(spark, str(data_root / "odd"), DELIVERABLES).cache()
    shares = {}
    for r in ops.deliverable_type_share(docs).collect():
        shares[r.team_id] = shares.get(r.team_id, 0.0) + r.pct
    totals = {r.team_id: (r.total, r.known) for r in docs.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("total"), F.count("doc_type").alias("known")).collect()}
    for team, total_pct in shares.items():
        total, known = totals[team]
        assert total_pct == pytest.approx(100.0 * known / total)


def test_applied_plus_pending_is_total(spark, data_root):
    from squadmetrics.sources.schemas import IMPROVEMENTS

    rows = ops.improvement_kpis(scoped(spark, str(data_root / "odd"), IMPROVEMENTS)).collect()
    assert rows and all(r.applied + r.pending == r.total for r in rows)


def test_moving_figures_make_every_day_once(spark):
    """Repeated days of all teams would pile up in the memory of an aggregate."""
    first, last = dt.date(2024, 3, 1), dt.date(2024, 4, 30)
    rows = [(team, dt.date(2024, 1, 20) + dt.timedelta(days=d), *[d + k for k in range(len(FIGURES))]) for team in (1, None) for d in (0, 11, 12, 50, 81, 100, 120)]
    summary = spark.createDataFrame(rows, "team_id long, day date, " + ", ".join(f"{c} long" for c in FIGURES))
    found = moving_figures(summary, first, last)
    assert "Aggregate" not in plan_of(found)
    at = FIGURES.index("document_minutes") + 2
    expected = {}
    for n in range((last - first).days + 1):
        as_of = first + dt.timedelta(days=n)
        for team in (1, None):
            if near := [r[at] for r in rows if r[0] == team and 0 <= (as_of - r[1]).days <= 30]:
                expected[team, as_of] = (sum(near), len(near))
    got = found.collect()
    assert len(got) == len(expected)
    assert {(r.team_id, r.as_of): (r.document_minutes, r.active_days) for r in got} == expected
