"""Small hand-written sheets in the raw export layout, for unit tests."""

from __future__ import annotations

import datetime as dt

from squadmetrics.sources.schemas import dataset

LOADED = dt.datetime(2024, 4, 1, 12, 0, 0)


def raw_frame(spark, name: str, rows: list[dict]):
    """A raw DataFrame of dataset ``name``; missing cells are null, team 1 by default."""
    ds = dataset(name)
    fields = [f.name for f in ds.raw_struct.fields]
    full = []
    for i, r in enumerate(rows):
        base = {"team_id": 1, "loaded_at": LOADED}
        if "row_id" in fields:
            base["row_id"] = i + 1
        base.update(r)
        full.append(tuple(base.get(f) for f in fields))
    return spark.createDataFrame(full, ds.raw_schema)


IMPROVEMENT_ROWS = [
    dict(melhoria_id="MEL-1", data_proposta="01/03/2024", melhoria_proposta="a", melhoria_aplicada="SIM",
         data_aplicacao="05/03/2024", status="Implementada", impacto="Alto"),
    dict(melhoria_id="MEL-2", data_proposta="04/03/2024", melhoria_proposta="b", melhoria_aplicada="SIM",
         data_aplicacao="15/03/2024", status="Implementada", impacto="Médio"),
    dict(melhoria_id="MEL-3", data_proposta="06/03/2024", melhoria_proposta="c", melhoria_aplicada="NÃO",
         data_aplicacao="", status="Proposta", impacto="Alto"),
    dict(melhoria_id="MEL-4", data_proposta="06/03/2024", melhoria_proposta="d", melhoria_aplicada="NÃO",
         data_aplicacao="", status="Aprovada", impacto="Baixo"),
    dict(melhoria_id="MEL-5", data_proposta="05/03/2024", melhoria_proposta="e", melhoria_aplicada="",
         data_aplicacao="", status="Em análise", impacto="Alto"),
    dict(melhoria_id="MEL-6", data_proposta="31/02/2024", melhoria_proposta="f", melhoria_aplicada="NÃO",
         data_aplicacao="", status="Proposta", impacto="Baixo"),
]

MEETING_ROWS = [
    dict(data="04/03/2024", tipo="Cerimônia", nome="Daily", presente="SIM", duracao_minutos="15", resultado="ok"),
    dict(data="04/03/2024", tipo="Reunião", nome="REUNIÃO de escopo", presente="NÃO", duracao_minutos="30",
         resultado=""),
    dict(data="05/03/2024", tipo="Cerimônia", nome="Planning", presente="SIM", duracao_minutos="120",
         resultado="meta definida"),
    dict(data="05/03/2024", tipo="Cerimônia", nome="daily extra", presente="SIM", duracao_minutos="15",
         resultado=None),
    dict(data="07/03/2024", tipo="Cerimônia", nome="Review", presente="SIM", duracao_minutos="43",
         resultado="aceito"),
]

DELIVERABLE_ROWS = [
    dict(data="05/03/2024", tipo_documento="User Story", nome_documento="US-1", tempo_minutos="60",
         criterios_aceite="SIM", template_padronizado="SIM", status="Entregue"),
    dict(data="07/03/2024", tipo_documento="User Story", nome_documento="US-2", tempo_minutos="30",
         criterios_aceite="SIM", template_padronizado="NÃO", status="Aprovado"),
    dict(data="07/03/2024", tipo_documento="Especificação", nome_documento="", tempo_minutos="150",
         criterios_aceite="NÃO", template_padronizado="SIM", status="Rascunho"),
    dict(data="08/03/2024", tipo_documento="Layout", nome_documento="L-1", tempo_minutos="20",
         criterios_aceite="SIM", template_padronizado="NÃO", status="Entregue"),
]

REVIEW_ROWS = [
    dict(data_avaliacao="15/03/2024", total_historias="20", historias_prioridade_definida="15",
         historias_criterio_aceite="10"),
    dict(data_avaliacao="01/03/2024", total_historias="10", historias_prioridade_definida="5",
         historias_criterio_aceite="4"),
    dict(data_avaliacao="29/03/2024", total_historias="10", historias_prioridade_definida="9",
         historias_criterio_aceite="8"),
]

# Made-up assistant questions covering every topic combination and a blank one.
QUESTION_TEXTS = [
    "Qual foi o melhor DIA?",
    "Usamos template?",
    "Como vai a PRIORIZAÇÃO?",
    "Qualidade média das histórias",
    "Falta criterio?",
    "  ",
    "Resumo geral",
]
