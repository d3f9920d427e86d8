"""Streams give the batch answer however the input is cut into files and restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq

from compare import rows_of_spark
from squadmetrics import operators as ops
from squadmetrics.sources.readers import load_records
from squadmetrics.sources.schemas import DELIVERABLES
from squadmetrics.sources.store import read_store, write_batch
from squadmetrics.streaming import activity as streams

PERIOD = (dt.date(2024, 1, 1), dt.date(2025, 12, 31))


def _parts(source: str, sheets, parts: int) -> list[list[tuple[str, object]]]:
    """Cut each sheet into ``parts`` Arrow tables in landing order: [(file name, table)] per part."""
    out: list[list[tuple[str, object]]] = [[] for _ in range(parts)]
    for sheet in sheets:
        table = pq.read_table(f"{source}/{sheet}.parquet")
        step = -(-table.num_rows // parts)
        for i in range(parts):
            out[i].append((f"{sheet}-{i:03d}.parquet", table.slice(i * step, step)))
    return out


def _land(folder, parts):
    """Write parts to the landing folder, as new exports arriving."""
    for part in parts:
        for name, table in part:
            pq.write_table(table, f"{folder}/{name}")


def test_daily_deliverables_survive_restart(spark, data_root, tmp_path):
    src = str(data_root / "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = _parts(src, ["documentos_criterios"], 3)
    _land(str(landing), parts[:1])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    streams.start_daily_deliverables(spark, str(landing), out, ck, max_files_per_trigger=1).awaitTermination()
    _land(str(landing), parts[1:])
    for _ in range(2):  # the second run finds nothing new and must not count again
        streams.start_daily_deliverables(spark, str(landing), out, ck, max_files_per_trigger=1).awaitTermination()
    result = (["team_id", "day"], streams.DAILY_DELIVERABLES_SCHEMA)
    got = streams.read_latest(spark, out, *result)
    expected = ops.daily_deliverables(load_records(spark, src, DELIVERABLES)).select("team_id", "day", "n", "minutes")
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(expected))
    streams.fold_changelog(spark, out, *result)
    _land(str(landing), [[(name.replace(".parquet", "-again.parquet"), table)] for part in parts[:1] for name, table in part])
    streams.start_daily_deliverables(spark, str(landing), out, ck).awaitTermination()
    folded = streams.read_latest(spark, out, *result)
    assert folded.agg({"n": "sum"}).first()[0] > got.agg({"n": "sum"}).first()[0]
    before = Counter(rows_of_spark(folded))
    # A snapshot that no file names, as after a stop halfway, is not read.
    expected.limit(1).write.parquet(f"{out}/_snapshots/unfinished")
    assert Counter(rows_of_spark(streams.read_latest(spark, out, *result))) == before
    streams.fold_changelog(spark, out, *result)
    assert Counter(rows_of_spark(streams.read_latest(spark, out, *result))) == before


def test_nothing_published_is_an_empty_result(spark, scratch):
    assert streams.read_latest(spark, f"{scratch}/none", ["team_id"], streams.TEAM_KPIS_SCHEMA).count() == 0


def test_ingest_stream_writes_each_row_once(spark, data_root, tmp_path):
    src = str(data_root / "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = _parts(src, ["documentos_criterios"], 2)
    _land(str(landing), parts[:1])
    store, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    whole = load_records(spark, src, DELIVERABLES)
    write_batch({DELIVERABLES: whole.limit(7)}, store, "by-hand")
    streams.start_ingest(spark, str(landing), store, ck, "exports").awaitTermination()
    # The second part lands as a folder of part files.
    (landing / "documentos_criterios-001.parquet").mkdir()
    pq.write_table(parts[1][0][1], str(landing / "documentos_criterios-001.parquet" / "part-0.parquet"))
    for _ in range(2):
        streams.start_ingest(spark, str(landing), store, ck, "exports").awaitTermination()
    got = read_store(spark, store, DELIVERABLES)
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(whole)) + Counter(rows_of_spark(whole.limit(7)))


def test_alerts_track_the_whole_input(spark, data_root, tmp_path):
    src = str(data_root / "sf0.01")
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = _parts(src, ["melhorias", "demandas"], 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _land(str(landing), parts[:1])
    streams.start_alerts(spark, str(landing), out, ck, PERIOD, max_files_per_trigger=1).awaitTermination()
    _land(str(landing), parts[1:])
    streams.start_alerts(spark, str(landing), out, ck, PERIOD, max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_firing_alerts(spark, out).collect())
    imp = ops.scope_datasets({"improvements": load_records(spark, src, "improvements")}, *PERIOD)["improvements"]
    rev = ops.scope_datasets({"backlog_reviews": load_records(spark, src, "backlog_reviews")}, *PERIOD)[
        "backlog_reviews"
    ]
    expected = sorted(
        [(r.team_id, "low_application") for r in ops.alert_low_application(imp).collect()]
        + [(r.team_id, "low_prioritization") for r in ops.alert_low_prioritization(rev).collect()]
    )
    assert got == expected


def test_team_kpis_survive_restart(spark, data_root, tmp_path):
    src = str(data_root / "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = _parts(src, ["melhorias", "cerimonias_reunioes", "documentos_criterios"], 2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _land(str(landing), parts[:1])
    streams.start_team_kpis(spark, str(landing), out, ck, PERIOD).awaitTermination()
    _land(str(landing), parts[1:])
    for _ in range(2):
        streams.start_team_kpis(spark, str(landing), out, ck, PERIOD).awaitTermination()
    got = {r.team_id: r for r in streams.read_latest(spark, out, ["team_id"], streams.TEAM_KPIS_SCHEMA).collect()}
    scoped = ops.scope_datasets(
        {n: load_records(spark, src, n) for n in ("improvements", "meetings", "deliverables")}, *PERIOD
    )
    for r in ops.deliverable_kpis(scoped["deliverables"]).collect():
        assert (got[r.team_id].deliverables_total, got[r.team_id].deliverable_minutes) == (r.total, r.minutes)
    for r in ops.meeting_kpis(scoped["meetings"]).collect():
        assert (got[r.team_id].meetings_total, got[r.team_id].meetings_attended) == (r.total, r.attended)
    for r in ops.improvement_kpis(scoped["improvements"]).collect():
        assert (got[r.team_id].improvements_total, got[r.team_id].improvements_applied) == (r.total, r.applied)
