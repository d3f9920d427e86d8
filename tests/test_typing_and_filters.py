"""Cell typing, period presets and the edge cases of the filters and aggregates."""

from __future__ import annotations

import datetime as dt

import pytest

from sheets import raw_frame
from squadmetrics import operators as ops
from squadmetrics.functions import day_first_date, sheet_flag, whole_number
from squadmetrics.sources.schemas import BACKLOG_REVIEWS, IMPROVEMENTS, MEETINGS
from squadmetrics.sources.typing import type_records

D = dt.date


def column_values(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr("c")).collect()]


def test_day_first_dates(spark):
    cells = [" 01/01/2024 ", "1/2/2024", "31/02/2025", "12/13/2024", "12/01/24", "2024-01-09", "abc", "", None,
             "\t01/01/2024", "29/02/2024", "01/01/20245"]
    assert column_values(spark, day_first_date, cells) == [
        D(2024, 1, 1), D(2024, 2, 1), None, None, None, None, None, None, None, None, D(2024, 2, 29), None,
    ]


def test_sheet_flags(spark):
    # "NÃO" below is the decomposed spelling (N, A, combining tilde, O) and must not count.
    cells = ["SIM", "NÃO", "NÃO", "Sim", " SIM", "NAO", "não", "S", "", None]
    assert column_values(spark, sheet_flag, cells) == [True, False] + [None] * 8


def test_whole_numbers(spark):
    cells = ["30", " 30 ", "-15", "0", "45.0", "1,5", "1h30", "", None, "9999999", "99999999999999999999"]
    assert column_values(spark, whole_number, cells) == [30, 30, -15, 0, None, None, None, None, None, 9999999, None]


@pytest.mark.parametrize(
    "preset, as_of, expected",
    [
        ("last_7_days", "2024-02-14", (D(2024, 2, 7), D(2024, 2, 14))),
        ("last_30_days", "2024-02-14", (D(2024, 1, 15), D(2024, 2, 14))),
        ("month_to_date", "2024-02-14", (D(2024, 2, 1), D(2024, 2, 14))),
        ("previous_month", "2024-02-14", (D(2024, 1, 1), D(2024, 1, 31))),
        ("previous_month", "2024-01-10", (D(2023, 12, 1), D(2023, 12, 31))),
        ("quarter_to_date", "2024-02-14", (D(2024, 1, 1), D(2024, 2, 14))),
        ("quarter_to_date", "2024-12-31", (D(2024, 10, 1), D(2024, 12, 31))),
    ],
)
def test_period_presets(preset, as_of, expected):
    assert ops.resolve_period(preset, as_of) == expected


def test_unknown_preset_raises():
    with pytest.raises(ValueError):
        ops.resolve_period("last_year", "2024-01-01")


def meetings(spark, rows):
    return type_records(MEETINGS, raw_frame(spark, MEETINGS, rows))


def test_date_range_bounds_and_inverted_range(spark):
    df = meetings(spark, [dict(data=d) for d in ["01/03/2024", "31/03/2024", "29/02/2024", "01/04/2024", ""]])
    assert ops.filter_date_range(df, "held_on", "2024-03-01", "2024-03-31").count() == 2
    assert ops.filter_date_range(df, "held_on", "2024-03-31", "2024-03-01").count() == 0


def test_in_list_is_exact_and_empty_means_all(spark):
    df = meetings(spark, [dict(tipo=t) for t in ["Reunião", "reunião", "Reuniao", None, "Cerimônia"]])
    assert ops.filter_in_list(df, "meeting_type", ["Reunião"]).count() == 1
    assert ops.filter_in_list(df, "meeting_type", []).count() == 5


def test_empty_input_gives_no_rows_for_a_single_group(spark):
    df = meetings(spark, [dict(data="")])
    scoped = ops.filter_date_range(df, "held_on", "2024-01-01", "2024-12-31")
    assert ops.meeting_kpis(scoped, by=()).count() == 0
    assert ops.meeting_kpis(scoped).count() == 0


def test_exact_thresholds_do_not_fire(spark):
    imp = type_records(IMPROVEMENTS, raw_frame(spark, IMPROVEMENTS, [
        dict(data_proposta="01/03/2024", melhoria_aplicada="SIM"),
        dict(data_proposta="02/03/2024", melhoria_aplicada="NÃO"),
    ]))
    assert ops.alert_low_application(imp).count() == 0
    rev = type_records(BACKLOG_REVIEWS, raw_frame(spark, BACKLOG_REVIEWS, [
        dict(data_avaliacao="01/03/2024", total_historias="10", historias_prioridade_definida="8"),
        dict(data_avaliacao="02/03/2024", total_historias="0", historias_prioridade_definida="0", team_id=2),
    ]))
    assert ops.alert_low_prioritization(rev).count() == 0
    readiness = {r.team_id: r.prioritized_pct for r in ops.backlog_readiness(rev).collect()}
    assert readiness == {1: pytest.approx(80.0), 2: None}


def test_trend_needs_two_rows_and_breaks_same_date_ties_by_row_id(spark):
    rev = type_records(BACKLOG_REVIEWS, raw_frame(spark, BACKLOG_REVIEWS, [
        dict(data_avaliacao="01/03/2024", total_historias="10", historias_prioridade_definida="2"),
        dict(data_avaliacao="01/03/2024", total_historias="10", historias_prioridade_definida="6"),
        dict(data_avaliacao="05/03/2024", total_historias="0", historias_prioridade_definida="0"),
        dict(data_avaliacao="09/03/2024", total_historias="10", historias_prioridade_definida="9", team_id=2),
    ]))
    rows = {r.team_id: r for r in ops.backlog_priority_trend(rev).collect()}
    assert set(rows) == {1}
    assert rows[1].first_pct == pytest.approx(20.0) and rows[1].last_pct is None and rows[1].delta_pp is None


def test_zero_minute_day_never_wins_efficiency(spark):
    from squadmetrics.sources.schemas import DELIVERABLES

    docs = type_records(DELIVERABLES, raw_frame(spark, DELIVERABLES, [
        dict(data="01/03/2024", nome_documento="a", tempo_minutos="0"),
        dict(data="02/03/2024", nome_documento="b", tempo_minutos="60"),
    ]))
    best = ops.peak_efficiency_day(docs).collect()
    assert [(r.day, r.docs_per_hour) for r in best] == [(D(2024, 3, 2), pytest.approx(1.0))]


def test_equal_scores_go_to_the_earlier_table(spark):
    from squadmetrics.sources.schemas import DELIVERABLES

    mtg = meetings(spark, [dict(data="01/03/2024"), dict(data="01/03/2024")])
    docs = type_records(DELIVERABLES, raw_frame(spark, DELIVERABLES, [dict(data="02/03/2024")]))
    imp = type_records(IMPROVEMENTS, raw_frame(spark, IMPROVEMENTS, [dict(data_proposta="03/03/2024")] * 2))
    r = ops.most_productive_day(mtg, docs, imp).collect()
    assert [(x.day, x.score) for x in r] == [(D(2024, 3, 1), 2)]


def test_missing_optional_column_reads_as_null(spark, tmp_path):
    from squadmetrics.sources.readers import load_records

    raw = raw_frame(spark, MEETINGS, [dict(data="01/03/2024", resultado="ok"), dict(data="02/03/2024")])
    raw.drop("resultado", "objetivo").write.parquet(str(tmp_path / "cerimonias_reunioes.parquet"))
    typed = load_records(spark, str(tmp_path), MEETINGS)
    assert typed.columns[-2:] == ["outcome", "loaded_at"]
    assert [(r.held_on, r.outcome, r.goal) for r in typed.orderBy("held_on").collect()] == [
        (D(2024, 3, 1), None, None), (D(2024, 3, 2), None, None)]


def test_missing_key_column_raises(spark, tmp_path):
    from squadmetrics.sources.readers import load_records

    raw_frame(spark, MEETINGS, [dict(data="01/03/2024")]).drop("team_id").write.parquet(
        str(tmp_path / "cerimonias_reunioes.parquet"))
    with pytest.raises(ValueError):
        load_records(spark, str(tmp_path), MEETINGS)


def test_period_preset_filter_keeps_the_resolved_days(spark):
    df = meetings(spark, [dict(data=d) for d in ["31/12/2024", "01/01/2025", "31/01/2025", "01/02/2025"]])
    kept = ops.filter_period_preset(df, "held_on", "previous_month", "2025-02-14")
    assert sorted(r.held_on for r in kept.collect()) == [D(2025, 1, 1), D(2025, 1, 31)]


def test_checkpoint_folder_is_required():
    from squadmetrics.session import checkpoint_dir

    class Context:
        master = "spark://cluster:7077"

        def __init__(self):
            self.applied = None

        def getCheckpointDir(self):
            return self.applied

        def setCheckpointDir(self, folder):
            self.applied = folder

    class Conf:
        def __init__(self, value):
            self.value = value

        def get(self, key, default=None):
            return self.value if key == "spark.checkpoint.dir" else default

    class Session:
        def __init__(self, value):
            self.sparkContext = Context()
            self.conf = Conf(value)

    with pytest.raises(ValueError):
        checkpoint_dir(Session(None))
    session = Session("hdfs://shared/checkpoints")
    assert checkpoint_dir(session) == "hdfs://shared/checkpoints"
    assert session.sparkContext.getCheckpointDir() == "hdfs://shared/checkpoints"
