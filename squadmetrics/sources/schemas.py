"""The four activity sheets, the team directory and the question log.

Each dataset has a *raw* layout (the sheet's Portuguese headers, every cell as
text, plus landing metadata) and a *typed* layout (English names, real types).
The ``time_axis`` is the typed date column that periods and daily series use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

IMPROVEMENTS = "improvements"
MEETINGS = "meetings"
DELIVERABLES = "deliverables"
BACKLOG_REVIEWS = "backlog_reviews"
QUESTIONS = "questions"
TEAMS = "teams"

# Allowed values of the entry forms, exactly as the forms write them.
IMPROVEMENT_STATUSES = ("Proposta", "Em análise", "Aprovada", "Implementada")
IMPROVEMENT_IMPACTS = ("Alto", "Médio", "Baixo")
MEETING_TYPES = ("Cerimônia", "Reunião")
DELIVERABLE_TYPES = (
    "User Story",
    "Especificação",
    "Layout",
    "Processo",
    "Relatório",
    "Critérios de Aceite",
)
DELIVERABLE_STATUSES = ("Rascunho", "Revisão", "Aprovado", "Entregue")


@dataclass(frozen=True)
class Dataset:
    """One activity table: where it lands, how it is laid out and typed."""

    name: str
    sheet: str
    raw_schema: str
    typed_schema: str
    time_axis: str | None

    @property
    def raw_struct(self) -> StructType:
        return StructType.fromDDL(self.raw_schema)

    @property
    def typed_struct(self) -> StructType:
        return StructType.fromDDL(self.typed_schema)

    @property
    def typed_columns(self) -> list[str]:
        return [f.name for f in self.typed_struct.fields]


DATASETS: dict[str, Dataset] = {
    IMPROVEMENTS: Dataset(
        name=IMPROVEMENTS,
        sheet="melhorias",
        raw_schema=(
            "team_id bigint, melhoria_id string, data_proposta string, melhoria_proposta string, "
            "descricao_detalhada string, beneficio_esperado string, melhoria_aplicada string, "
            "data_aplicacao string, status string, impacto string, loaded_at timestamp"
        ),
        typed_schema=(
            "team_id bigint, improvement_id string, proposed_on date, title string, "
            "description string, expected_benefit string, applied boolean, applied_on date, "
            "status string, impact string, loaded_at timestamp"
        ),
        time_axis="proposed_on",
    ),
    MEETINGS: Dataset(
        name=MEETINGS,
        sheet="cerimonias_reunioes",
        raw_schema=(
            "team_id bigint, data string, tipo string, nome string, presente string, "
            "duracao_minutos string, participantes string, objetivo string, "
            "decisoes_acoes string, resultado string, loaded_at timestamp"
        ),
        typed_schema=(
            "team_id bigint, held_on date, meeting_type string, name string, attended boolean, "
            "minutes bigint, participants string, goal string, decisions string, "
            "outcome string, loaded_at timestamp"
        ),
        time_axis="held_on",
    ),
    DELIVERABLES: Dataset(
        name=DELIVERABLES,
        sheet="documentos_criterios",
        raw_schema=(
            "team_id bigint, data string, tipo_documento string, nome_documento string, "
            "tempo_minutos string, criterios_aceite string, template_padronizado string, "
            "status string, observacoes string, loaded_at timestamp"
        ),
        typed_schema=(
            "team_id bigint, delivered_on date, doc_type string, name string, minutes bigint, "
            "has_criteria boolean, uses_template boolean, status string, notes string, "
            "loaded_at timestamp"
        ),
        time_axis="delivered_on",
    ),
    BACKLOG_REVIEWS: Dataset(
        name=BACKLOG_REVIEWS,
        sheet="demandas",
        raw_schema=(
            "row_id bigint, team_id bigint, data_avaliacao string, periodo string, "
            "total_historias string, historias_prioridade_definida string, "
            "historias_criterio_aceite string, status string, observacoes string, "
            "loaded_at timestamp"
        ),
        typed_schema=(
            "row_id bigint, team_id bigint, reviewed_on date, period string, stories bigint, "
            "prioritized bigint, with_criteria bigint, status string, notes string, "
            "loaded_at timestamp"
        ),
        time_axis="reviewed_on",
    ),
    QUESTIONS: Dataset(
        name=QUESTIONS,
        sheet="perguntas",
        raw_schema="question_id bigint, team_id bigint, pergunta string, asked_at timestamp",
        typed_schema="question_id bigint, team_id bigint, question string, asked_at timestamp",
        time_axis=None,
    ),
    TEAMS: Dataset(
        name=TEAMS,
        sheet="equipes",
        raw_schema="team_id bigint, nome_equipe string, area string",
        typed_schema="team_id bigint, nome_equipe string, area string",
        time_axis=None,
    ),
}

# The three tables the dashboards and the earliest-date lookup use, in report order.
ACTIVITY_DATASETS = (IMPROVEMENTS, MEETINGS, DELIVERABLES)
# All four activity tables, in report order.
ALL_ACTIVITY_DATASETS = (IMPROVEMENTS, MEETINGS, DELIVERABLES, BACKLOG_REVIEWS)


def dataset(name: str) -> Dataset:
    try:
        return DATASETS[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; expected one of {sorted(DATASETS)}") from None


def time_axis(name: str) -> str:
    axis = dataset(name).time_axis
    if axis is None:
        raise ValueError(f"dataset {name!r} has no time axis")
    return axis
