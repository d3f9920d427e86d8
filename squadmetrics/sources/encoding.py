"""Typed rows back to the stored sheet layout (what the entry forms append).

Dates become zero-padded dd/mm/yyyy, flags SIM/NÃO (null is written NÃO),
numbers decimal text, and null text ''. ``team_id`` stays first so that one
export can hold every team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.functions import date_text, flag_text, number_text, text_or_empty
from squadmetrics.sources.schemas import DELIVERABLES, IMPROVEMENTS, MEETINGS, dataset


def encode_improvements(typed: DataFrame) -> DataFrame:
    return typed.select(
        F.col("team_id"),
        text_or_empty("improvement_id").alias("melhoria_id"),
        date_text("proposed_on").alias("data_proposta"),
        text_or_empty("title").alias("melhoria_proposta"),
        text_or_empty("description").alias("descricao_detalhada"),
        text_or_empty("expected_benefit").alias("beneficio_esperado"),
        flag_text("applied").alias("melhoria_aplicada"),
        date_text("applied_on").alias("data_aplicacao"),
        text_or_empty("status").alias("status"),
        text_or_empty("impact").alias("impacto"),
    )


def encode_meetings(typed: DataFrame) -> DataFrame:
    return typed.select(
        F.col("team_id"),
        date_text("held_on").alias("data"),
        text_or_empty("meeting_type").alias("tipo"),
        text_or_empty("name").alias("nome"),
        flag_text("attended").alias("presente"),
        number_text("minutes").alias("duracao_minutos"),
        text_or_empty("participants").alias("participantes"),
        text_or_empty("goal").alias("objetivo"),
        text_or_empty("decisions").alias("decisoes_acoes"),
        text_or_empty("outcome").alias("resultado"),
    )


def encode_deliverables(typed: DataFrame) -> DataFrame:
    return typed.select(
        F.col("team_id"),
        date_text("delivered_on").alias("data"),
        text_or_empty("doc_type").alias("tipo_documento"),
        text_or_empty("name").alias("nome_documento"),
        number_text("minutes").alias("tempo_minutos"),
        flag_text("has_criteria").alias("criterios_aceite"),
        flag_text("uses_template").alias("template_padronizado"),
        text_or_empty("status").alias("status"),
        text_or_empty("notes").alias("observacoes"),
    )


_ENCODERS = {
    IMPROVEMENTS: encode_improvements,
    MEETINGS: encode_meetings,
    DELIVERABLES: encode_deliverables,
}


def encode_records(name: str, typed: DataFrame) -> DataFrame:
    dataset(name)
    if name not in _ENCODERS:
        raise ValueError(f"dataset {name!r} has no entry form to encode for")
    return _ENCODERS[name](typed)
