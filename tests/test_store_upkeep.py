"""Repair, compaction, published results and daily summaries of a store: nothing lost, nothing doubled."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from compare import rows_of_spark
from sheets import DELIVERABLE_ROWS, LOADED, MEETING_ROWS, raw_frame
from squadmetrics.jobs import storage
from squadmetrics.operators.summaries import daily_summary, team_pages
from squadmetrics.plans.pages import PageFilters
from squadmetrics.sources import store as stored
from squadmetrics.sources.readers import load_records, read_raw
from squadmetrics.sources.schemas import ACTIVITY_DATASETS, ALL_ACTIVITY_DATASETS, DELIVERABLES, IMPROVEMENTS, MEETINGS
from squadmetrics.sources.store import Store, read_quarantine, read_result, read_store
from squadmetrics.sources.typing import type_records

FINE = dict(melhoria_id="M-1", data_proposta="01/03/2024", melhoria_proposta="a", melhoria_aplicada="SIM", data_aplicacao="", status="Em análise", impacto="Alto")


def _improvements(spark, *changes):
    return type_records(IMPROVEMENTS, raw_frame(spark, IMPROVEMENTS, [FINE | c for c in changes]), keep_cells=True)


def _record(spark, store_dir, batch, *changes):
    stored.append_records(spark, {IMPROVEMENTS: _improvements(spark, *changes)}, store_dir, batch)


def _counts(df):
    return [tuple(r)[2:] for r in df.collect()]


def test_only_spelling_and_date_layout_are_repaired(spark, scratch):
    # Made-up typing mistakes; the second list cannot be repaired.
    spelling = [
        dict(melhoria_aplicada=" sim "),
        dict(melhoria_aplicada="NÃO"),
        dict(status="EM ANALISE"),
        dict(impacto="médio\t"),
        dict(data_proposta=" 2024-03-05 ", data_aplicacao="2024-03-09"),
    ]
    other = [
        dict(melhoria_aplicada="S"),
        dict(melhoria_aplicada=None),
        dict(status=""),
        dict(impacto="Altos"),
        dict(data_proposta="2024-02-31"),
        dict(data_proposta="05/03/24"),
        dict(data_proposta="2024-3-5"),
        dict(melhoria_aplicada="nao", data_aplicacao="2024-03-09"),
        dict(melhoria_id="", status="aprovada"),
    ]
    _record(spark, scratch, "one", {}, *spelling, *other)
    assert _counts(stored.repair_rejected(spark, scratch)) == [(14, 5, 9)]
    rows = read_store(spark, scratch, IMPROVEMENTS).collect()
    assert len(rows) == 6
    assert Counter((r.status, r.impact, r.applied) for r in rows) == {("Em análise", "Alto", True): 4, ("Em análise", "Alto", False): 1, ("Em análise", "Médio", True): 1}
    assert {(r.proposed_on, r.applied_on) for r in rows} == {(dt.date(2024, 3, 1), None), (dt.date(2024, 3, 5), dt.date(2024, 3, 9))}
    left = read_quarantine(spark, scratch, IMPROVEMENTS)
    assert Counter(r.violations for r in left.collect())["date_without_application"] == 1
    assert left.count() == 9


def test_a_second_repair_repairs_nothing_and_a_stopped_one_moves_nothing(spark, scratch, monkeypatch):
    _record(spark, scratch, "one", {}, dict(status="aprovada"), dict(status="?"))
    publish = stored._publish
    monkeypatch.setattr(stored, "_publish", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stored.repair_rejected(spark, scratch)
    assert (read_store(spark, scratch, IMPROVEMENTS).count(), read_quarantine(spark, scratch, IMPROVEMENTS).count()) == (1, 2)
    monkeypatch.setattr(stored, "_publish", publish)
    assert _counts(stored.repair_rejected(spark, scratch)) == [(2, 1, 1)]
    assert _counts(stored.repair_rejected(spark, scratch)) == [(1, 0, 1)]
    assert (read_store(spark, scratch, IMPROVEMENTS).count(), read_quarantine(spark, scratch, IMPROVEMENTS).count()) == (2, 1)
    # A batch that is sent again takes its repaired rows with it.
    _record(spark, scratch, "one", {})
    assert (read_store(spark, scratch, IMPROVEMENTS).count(), read_quarantine(spark, scratch, IMPROVEMENTS).count()) == (1, 0)


def test_rows_without_their_cells_stay_in_quarantine(spark, scratch):
    typed = _improvements(spark, dict(status="aprovada"), {}).drop("cells")
    stored.append_records(spark, {IMPROVEMENTS: typed}, scratch, "one")
    assert _counts(stored.repair_rejected(spark, scratch)) == [(1, 0, 1)]
    assert read_quarantine(spark, scratch, IMPROVEMENTS).count() == 1


def test_compaction_changes_no_row(spark, scratch):
    for i in range(4):
        _record(spark, scratch, f"b{i}", *[dict(data_proposta=f"{d}/0{1 + d % 3}/2024", melhoria_proposta=f"{i}-{d}") for d in range(1, 7)], dict(status="?"), dict(status="aprovada"))
    stored.repair_rejected(spark, scratch)
    before = rows_of_spark(read_store(spark, scratch, IMPROVEMENTS)), rows_of_spark(read_quarantine(spark, scratch, IMPROVEMENTS).drop("batch"))
    old_reader = read_store(spark, scratch, IMPROVEMENTS)
    assert stored.stored_months(spark, scratch).agg({"files": "max"}).first()[0] >= 4
    stored.compact(spark, scratch)
    after = rows_of_spark(read_store(spark, scratch, IMPROVEMENTS)), rows_of_spark(read_quarantine(spark, scratch, IMPROVEMENTS).drop("batch"))
    assert list(map(Counter, after)) == list(map(Counter, before))
    assert Counter(rows_of_spark(old_reader)) == Counter(before[0])
    assert {r.files for r in stored.stored_months(spark, scratch).collect()} == {1}

    # Later batches are kept, and a batch that is sent again replaces its own rows.
    _record(spark, scratch, "late", {})
    _record(spark, scratch, "b3", dict(melhoria_proposta="new"))
    rows = read_store(spark, scratch, IMPROVEMENTS)
    assert rows.count() == len(before[0]) + 1 - 7 + 1
    assert rows.where("title like '3-%'").count() == 0
    assert read_quarantine(spark, scratch, IMPROVEMENTS).count() == 3
    assert read_store(spark, scratch, IMPROVEMENTS, "b2").count() == 7
    stored.compact(spark, scratch)
    assert read_store(spark, scratch, IMPROVEMENTS).count() == len(before[0]) - 5
    assert {r.files for r in stored.stored_months(spark, scratch).collect()} == {1}


def test_a_stopped_compaction_changes_nothing(spark, scratch, monkeypatch):
    for batch in "ab":
        _record(spark, scratch, batch, {}, {})
    monkeypatch.setattr(stored, "_publish", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stored.compact(spark, scratch)
    assert read_store(spark, scratch, IMPROVEMENTS).count() == 4


def test_large_months_keep_several_files(spark, scratch):
    for batch in ("a", "b"):
        _record(spark, scratch, batch, *[dict(descricao_detalhada=str(random.Random(i).random()) * 20) for i in range(400)])
    # Small partitions would be merged again, up to the size that the session advises.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored.compact(spark, scratch, file_bytes=4000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = stored.stored_months(spark, scratch).first()
    assert files.files > 1 and files.rows == 800


def test_compacted_job_counts_every_row(spark, data_root):
    folder = str(data_root / "odd")
    found = storage.compacted(spark, folder).collect()
    for name in ALL_ACTIVITY_DATASETS:
        assert sum(r.rows for r in found if r.dataset == name) == load_records(spark, folder, name).count()
    assert all(r.files_after == 1 <= r.files_before for r in found)
    assert max(r.files_before for r in found) > 1
    assert any(r.month == "undated" for r in found)


def test_pages_agree_for_store_and_exports_and_are_replaced(spark, data_root, scratch):
    folder = str(data_root / "odd")
    storage.ingest(spark, folder, scratch, "one")
    periods = {"spring": (dt.date(2025, 3, 1), dt.date(2025, 5, 31))}
    for kw in (dict(as_of=dt.date(2024, 11, 30)), dict(periods=periods, filters=PageFilters(improvements=dict(applied=True), meetings=dict(name_pattern="daily"), deliverables=dict(doc_types=["Layout"])))):
        from_store = rows_of_spark(storage.publish_pages(spark, Store(scratch), **kw))
        assert from_store and Counter(from_store) == Counter(rows_of_spark(storage.publish_pages(spark, folder, **kw)))
        assert Counter(rows_of_spark(read_result(spark, scratch, "team_pages"))) == Counter(from_store)
    types = read_result(spark, scratch, "team_page_types")
    assert {r.type for r in types.where("dataset = 'deliverables'").collect()} == {"Layout"}
    docs = read_store(spark, scratch, DELIVERABLES).where("doc_type = 'Layout' and delivered_on between '2025-03-01' and '2025-05-31'")
    assert tuple(types.where("dataset = 'deliverables'").selectExpr("sum(n)", "sum(minutes)").first()) == tuple(docs.selectExpr("count(*)", "sum(minutes)").first())


def test_figures_of_any_period_come_from_summaries(spark, data_root, scratch):
    folder = str(data_root / "odd")
    raw = {n: read_raw(spark, folder, n) for n in ACTIVITY_DATASETS}
    early = {n: df.where("loaded_at < '2025-01-01'") for n, df in raw.items()}
    late = {n: type_records(n, df.where("loaded_at >= '2025-01-01' or loaded_at is null")) for n, df in raw.items()}
    stored.land_exports(spark, early, scratch, "early")
    storage.summarise(spark, scratch)
    summary = storage.summarise(spark, scratch, late)
    rng = random.Random(1)
    typed = {n: type_records(n, df) for n, df in raw.items()}
    periods = {}
    for i in range(6):
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(700))
        periods[f"p{i}"] = start, start + dt.timedelta(days=rng.choice([0, 6, 45, 400]))
    assert Counter(rows_of_spark(team_pages(summary, periods))) == Counter(rows_of_spark(team_pages(daily_summary(typed), periods)))


def test_no_results_and_empty_stores(spark, scratch):
    with pytest.raises(ValueError, match="no result table"):
        read_result(spark, scratch, "team_pages")
    assert stored.repair_rejected(spark, scratch).count() == 0
    stored.compact(spark, scratch)
    assert stored.stored_months(spark, scratch).count() == 0
    rows = {n: raw_frame(spark, n, r) for n, r in ((MEETINGS, MEETING_ROWS), (DELIVERABLES, DELIVERABLE_ROWS))}
    stored.land_history(rows, scratch)
    stored.land_history(rows, scratch)
    assert read_store(spark, scratch, MEETINGS, f"landed-{LOADED:%Y-%m}").count() == len(MEETING_ROWS)
    assert read_store(spark, scratch, DELIVERABLES).count() == len(DELIVERABLE_ROWS)
