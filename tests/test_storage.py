"""Landing, recording and exporting: exactly-once reruns and lossless round trips."""

from __future__ import annotations

from collections import Counter

from compare import rows_of_spark
from sheets import raw_frame
from squadmetrics.sources.schemas import DELIVERABLES, IMPROVEMENTS, MEETINGS
from squadmetrics.sources.store import append_records, export_csv, land_exports, read_quarantine, read_store
from squadmetrics.sources.typing import type_records


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


# Made-up free text with quotes, commas, line breaks and padding to stress the CSV layout.
ODD_TEXT = ['aspas "duplas", vírgula', "linha 1\nlinha 2", "  espaços  ", "", None, "\r\nCRLF", "ñ ã ç"]


def _improvements(spark):
    rows = [
        dict(melhoria_id=f"MEL-{i}", data_proposta=f"{i % 28 + 1}/03/2024", melhoria_proposta=t,
             descricao_detalhada=t, beneficio_esperado=t, melhoria_aplicada=["SIM", "NÃO", None][i % 3],
             data_aplicacao="10/03/2024" if i % 3 == 0 else "", status="Proposta", impacto="Alto")
        for i, t in enumerate(ODD_TEXT)
    ]
    return type_records(IMPROVEMENTS, raw_frame(spark, IMPROVEMENTS, rows))


def test_csv_export_reads_back_unchanged(spark, scratch):
    typed = _improvements(spark)
    back = export_csv(spark, IMPROVEMENTS, typed, f"{scratch}/csv")
    from squadmetrics.sources.encoding import encode_improvements

    assert _multiset(back) == _multiset(encode_improvements(typed))
    # Typing the export again gives the input wherever flags and text were not null.
    from pyspark.sql import functions as F

    retyped = type_records(IMPROVEMENTS, back.withColumn("loaded_at", F.lit(None).cast("timestamp")))
    complete = typed.where("applied is not null and title is not null").drop("loaded_at")
    assert set(_multiset(complete)) <= set(_multiset(retyped.drop("loaded_at")))
    assert complete.count() == 4


def test_landing_twice_stores_each_row_once(spark, scratch):
    raw = raw_frame(spark, MEETINGS, [dict(data="01/03/2024"), dict(data="01/03/2024"), dict(data="x")])
    for _ in range(2):
        report = land_exports(spark, {MEETINGS: raw}, scratch, "b1")
    assert [(r.rows, r.dated_rows) for r in report.collect()] == [(3, 2)]
    assert read_store(spark, scratch, MEETINGS).count() == 3


def test_recording_a_batch_again_appends_once(spark, scratch):
    docs = type_records(DELIVERABLES, raw_frame(spark, DELIVERABLES, [
        dict(data="01/03/2024", tipo_documento="Layout", tempo_minutos="10", criterios_aceite="SIM",
             template_padronizado="NÃO", status="Entregue"),
        dict(data="01/03/2024", tipo_documento="Layout", tempo_minutos="10", criterios_aceite="SIM",
             template_padronizado="NÃO", status="Entregue"),
        dict(data="", tipo_documento="Ata", tempo_minutos="0", criterios_aceite="S",
             template_padronizado="NÃO", status="Entregue"),
    ]))
    for _ in range(2):
        counts = append_records(spark, {DELIVERABLES: docs}, scratch, "entry-1")
    assert [(r.appended, r.rejected) for r in counts.collect()] == [(2, 1)]
    append_records(spark, {DELIVERABLES: docs}, scratch, "entry-2")
    assert read_store(spark, scratch, DELIVERABLES).count() == 4
    bad = read_quarantine(spark, scratch, DELIVERABLES).select("violations").distinct().collect()
    assert [r.violations for r in bad] == ["missing_date,bad_doc_type,bad_minutes,bad_flag"]


def test_period_filter_prunes_month_partitions(spark, scratch):
    raw = raw_frame(spark, MEETINGS, [dict(data=f"01/{m:02d}/2024") for m in range(1, 13)])
    land_exports(spark, {MEETINGS: raw}, scratch, "b1")
    from squadmetrics.operators import filter_date_range

    stored = read_store(spark, scratch, MEETINGS, keep_month=True)
    picked = filter_date_range(stored, "held_on", "2024-03-01", "2024-04-30")
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    assert picked.count() == 2


def test_csv_exports_type_like_parquet_exports(spark, data_root, scratch):
    """Raw sheets exported as CSV give the same typed rows as the Parquet exports."""
    from squadmetrics.sources.readers import load_records, read_raw
    from squadmetrics.sources.store import write_sheet_csv

    src = str(data_root / "odd")
    for name in (IMPROVEMENTS, MEETINGS, DELIVERABLES):
        from squadmetrics.sources.schemas import dataset

        write_sheet_csv(read_raw(spark, src, name), f"{scratch}/{dataset(name).sheet}")
        from_csv = load_records(spark, scratch, name, fmt="csv")
        from_parquet = load_records(spark, src, name)
        assert Counter(rows_of_spark(from_csv)) == Counter(rows_of_spark(from_parquet)), name


def test_job_output_folders_are_fresh_and_shared(spark):
    from squadmetrics.jobs.common import shared_work_dir
    from squadmetrics.session import checkpoint_dir, recommended_conf

    base = checkpoint_dir(spark)
    first, second = shared_work_dir(spark, "export"), shared_work_dir(spark, "export")
    assert first != second
    assert first.startswith(base.rstrip("/")) and second.startswith(base.rstrip("/"))
    assert recommended_conf()["spark.sql.adaptive.skewJoin.enabled"] == "true"


def _deliverables(spark, *rows):
    fine = dict(tipo_documento="Layout", tempo_minutos="10", criterios_aceite="SIM", template_padronizado="NÃO", status="Entregue")
    return type_records(DELIVERABLES, raw_frame(spark, DELIVERABLES, [fine | r for r in rows]))


def test_batches_with_only_valid_rejected_or_no_rows(spark, scratch):
    good, bad = _deliverables(spark, dict(data="01/03/2024")), _deliverables(spark, dict(data="x"), dict(data="y"))
    for batch, rows, expected in (("a", good, [(1, 0)]), ("b", bad, [(0, 2)]), ("c", good.limit(0), [])):
        counts = append_records(spark, {DELIVERABLES: rows}, scratch, batch)
        assert [(r.appended, r.rejected) for r in counts.collect()] == expected
    assert read_store(spark, scratch, DELIVERABLES).count() == 1
    assert read_quarantine(spark, scratch, DELIVERABLES).count() == 2


def test_a_corrected_rerun_replaces_its_batch(spark, scratch):
    for day in ("01/03/2024", "02/04/2024"):
        append_records(spark, {DELIVERABLES: _deliverables(spark, dict(data=day))}, scratch, "entry")
    assert [str(r.delivered_on) for r in read_store(spark, scratch, DELIVERABLES).collect()] == ["2024-04-02"]


def test_an_unpublished_attempt_is_not_read(spark, scratch):
    from squadmetrics.sources.store import write_batch

    rows = _deliverables(spark, dict(data="01/03/2024"))
    write_batch({DELIVERABLES: rows}, scratch, "entry")
    left = f"{scratch}/{DELIVERABLES}/batch=entry/attempt=stopped/validity=valid/month=2024-03"
    rows.selectExpr("*", "'' violations").write.parquet(left)
    assert read_store(spark, scratch, DELIVERABLES).count() == 1


def test_months_are_few_files(spark, scratch):
    from pathlib import Path

    from squadmetrics.sources.store import write_batch

    days = [dict(data=f"{d:02d}/{m:02d}/2024") for m in range(1, 13) for d in range(1, 29)]
    write_batch({DELIVERABLES: _deliverables(spark, *days).repartition(16)}, scratch, "many")
    assert len(list(Path(scratch, DELIVERABLES).rglob("part-*.parquet"))) <= 16


def test_landing_shuffles_only_what_rows_bring(spark, scratch, monkeypatch):
    from squadmetrics.sources import store

    plans, placed = [], store._placed

    def seen(*args):
        df = placed(*args)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(store, "_placed", seen)
    # Made-up entries: repeated, undated and without a status.
    rows = _deliverables(spark, dict(data="01/03/2024"), dict(data="01/03/2024"), dict(data="x"), dict(data=None), dict(data="31/03/2024", status=None))
    store.write_batch({DELIVERABLES: rows}, scratch, "typed")
    above, below = plans[0].split("Exchange", 1)
    assert all(c in above and c not in below for c in (" AS violations", " AS cells", " AS origin", " AS validity", "date_format"))
    assert Counter(rows_of_spark(read_store(spark, scratch, DELIVERABLES))) == Counter(rows_of_spark(rows))
    months = store.stored_months(spark, scratch, [DELIVERABLES]).collect()
    assert {(r.month, r.rows, r.files) for r in months} == {("2024-03", 3, 1), ("undated", 2, 1)}


def test_a_landing_task_with_many_months_keeps_every_row(spark, scratch):
    from squadmetrics.sources import store

    before = spark.conf.get(store._OPEN_FILES)
    rows = _deliverables(spark, *[dict(data=f"0{d}/{m:02d}/{y}") for d in (1, 2) for y in (2023, 2024) for m in range(1, 13)])
    store.write_batch({DELIVERABLES: rows}, scratch, "many")
    assert spark.conf.get(store._OPEN_FILES) == before
    assert Counter(rows_of_spark(read_store(spark, scratch, DELIVERABLES))) == Counter(rows_of_spark(rows))
    months = store.stored_months(spark, scratch, [DELIVERABLES]).collect()
    assert len(months) == 24 and {(r.rows, r.files) for r in months} == {(2, 1)}


def test_jobs_write_batches_side_by_side_and_read_the_store(spark, data_root, scratch):
    import datetime as dt

    import pytest

    from squadmetrics.jobs import deliverables, storage
    from squadmetrics.sources.store import Store

    src = str(data_root / "odd")
    with pytest.raises(ValueError, match="name the batch"):
        storage.ingest(spark, src, scratch)
    counts = [storage.ingest(spark, src, scratch, batch).agg({"rows": "sum"}).first()[0] for batch in ("one", "two")]
    stored = sum(read_store(spark, scratch, n).count() for n in ("improvements", "meetings", "deliverables", "backlog_reviews"))
    assert stored == sum(counts)
    fresh = f"{scratch}/fresh"
    storage.ingest(spark, src, fresh, "one")
    period = (dt.date(2025, 1, 1), dt.date(2025, 2, 28))
    from_store = rows_of_spark(deliverables.kpis(spark, Store(fresh), period))
    assert Counter(from_store) == Counter(rows_of_spark(deliverables.kpis(spark, src, period)))
    assert Counter(from_store) != Counter(rows_of_spark(deliverables.kpis(spark, src)))


def test_exports_of_two_sheet_versions_keep_every_column(spark, scratch):
    from squadmetrics.sources.readers import load_records
    from squadmetrics.sources.schemas import dataset

    raw = raw_frame(spark, MEETINGS, [dict(data="01/03/2024", resultado="ok")]).coalesce(1)
    for order in ("ab", "ba"):
        path = f"{scratch}/{order}/{dataset(MEETINGS).sheet}.parquet"
        for version in order:
            (raw.drop("resultado") if version == "a" else raw).write.mode("append").parquet(path)
        assert sorted(r.outcome or "" for r in load_records(spark, f"{scratch}/{order}", MEETINGS).collect()) == ["", "ok"]


def test_estimated_active_days_stay_within_five_percent(spark):
    from squadmetrics.operators import approx_deliverable_daily_load

    # Made-up deliveries: 5,000 teams with 5 to 30 active days each.
    rows = spark.range(5000).selectExpr("id team_id", "explode(sequence(0, 4 + int(id % 26))) n")
    rows = rows.selectExpr("team_id", "date_add(date'2024-01-01', int(pmod(xxhash64(team_id), 300) + n * 13 % 401)) delivered_on", "30L minutes")
    found = approx_deliverable_daily_load(rows).selectExpr("max(abs(active_days_est / (5 + team_id % 26) - 1)) error").first()
    assert found.error <= 0.05
