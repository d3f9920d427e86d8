"""Raw sheet rows to typed rows.

Typing never rejects a row: cells that do not fit become null. Free text is
copied unchanged (no trimming, case kept) so that encode -> type round trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from squadmetrics.functions import day_first_date, sheet_flag, whole_number
from squadmetrics.sources.schemas import (
    BACKLOG_REVIEWS,
    DELIVERABLES,
    IMPROVEMENTS,
    MEETINGS,
    QUESTIONS,
    TEAMS,
    dataset,
)


def type_improvements(raw: DataFrame, *more: Column) -> DataFrame:
    return raw.select(
        F.col("team_id").cast("bigint").alias("team_id"),
        F.col("melhoria_id").alias("improvement_id"),
        day_first_date("data_proposta").alias("proposed_on"),
        F.col("melhoria_proposta").alias("title"),
        F.col("descricao_detalhada").alias("description"),
        F.col("beneficio_esperado").alias("expected_benefit"),
        sheet_flag("melhoria_aplicada").alias("applied"),
        day_first_date("data_aplicacao").alias("applied_on"),
        F.col("status"),
        F.col("impacto").alias("impact"),
        F.col("loaded_at"),
        *more,
    )


def type_meetings(raw: DataFrame, *more: Column) -> DataFrame:
    return raw.select(
        F.col("team_id").cast("bigint").alias("team_id"),
        day_first_date("data").alias("held_on"),
        F.col("tipo").alias("meeting_type"),
        F.col("nome").alias("name"),
        sheet_flag("presente").alias("attended"),
        whole_number("duracao_minutos").alias("minutes"),
        F.col("participantes").alias("participants"),
        F.col("objetivo").alias("goal"),
        F.col("decisoes_acoes").alias("decisions"),
        F.col("resultado").alias("outcome"),
        F.col("loaded_at"),
        *more,
    )


def type_deliverables(raw: DataFrame, *more: Column) -> DataFrame:
    return raw.select(
        F.col("team_id").cast("bigint").alias("team_id"),
        day_first_date("data").alias("delivered_on"),
        F.col("tipo_documento").alias("doc_type"),
        F.col("nome_documento").alias("name"),
        whole_number("tempo_minutos").alias("minutes"),
        sheet_flag("criterios_aceite").alias("has_criteria"),
        sheet_flag("template_padronizado").alias("uses_template"),
        F.col("status"),
        F.col("observacoes").alias("notes"),
        F.col("loaded_at"),
        *more,
    )


def type_backlog_reviews(raw: DataFrame, *more: Column) -> DataFrame:
    return raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("team_id").cast("bigint").alias("team_id"),
        day_first_date("data_avaliacao").alias("reviewed_on"),
        F.col("periodo").alias("period"),
        whole_number("total_historias").alias("stories"),
        whole_number("historias_prioridade_definida").alias("prioritized"),
        whole_number("historias_criterio_aceite").alias("with_criteria"),
        F.col("status"),
        F.col("observacoes").alias("notes"),
        F.col("loaded_at"),
        *more,
    )


def type_questions(raw: DataFrame, *more: Column) -> DataFrame:
    return raw.select(
        F.col("question_id").cast("bigint").alias("question_id"),
        F.col("team_id").cast("bigint").alias("team_id"),
        F.col("pergunta").alias("question"),
        F.col("asked_at"),
        *more,
    )


def type_teams(raw: DataFrame, *more: Column) -> DataFrame:
    return raw.select(F.col("team_id").cast("bigint").alias("team_id"), "nome_equipe", "area", *more)


TYPERS = {
    IMPROVEMENTS: type_improvements,
    MEETINGS: type_meetings,
    DELIVERABLES: type_deliverables,
    BACKLOG_REVIEWS: type_backlog_reviews,
    QUESTIONS: type_questions,
    TEAMS: type_teams,
}


def type_records(name: str, raw: DataFrame, keep_cells: bool = False) -> DataFrame:
    """Type the raw rows of dataset ``name``; ``keep_cells`` adds ``cells``, a map from sheet header to the text as typed."""
    sheet = [f.name for f in dataset(name).raw_struct.fields if f.dataType == StringType()]
    cells = F.map_from_arrays(F.array(*map(F.lit, sheet)), F.array(*map(F.col, sheet))).alias("cells")
    return TYPERS[name](raw, *([cells] if keep_cells else []))
