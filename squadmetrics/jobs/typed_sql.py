"""Reference SQL (DuckDB dialect) that types the raw sheet tables.

The tests run each job's reference SQL over the raw tables registered as views
under their sheet names and compare the rows with the Spark job. These
fragments state the typing rules independently of the Spark expressions.
"""

from __future__ import annotations


def _date(cell: str) -> str:
    t = f"trim({cell}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END"
    )


def _int(cell: str) -> str:
    t = f"trim({cell}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _flag(cell: str) -> str:
    return f"CASE WHEN {cell} = 'SIM' THEN true WHEN {cell} = 'NÃO' THEN false END"


TYPED_IMPROVEMENTS_SQL = f"""
SELECT team_id, melhoria_id AS improvement_id, {_date('data_proposta')} AS proposed_on,
       melhoria_proposta AS title, descricao_detalhada AS description,
       beneficio_esperado AS expected_benefit, {_flag('melhoria_aplicada')} AS applied,
       {_date('data_aplicacao')} AS applied_on, status, impacto AS impact, loaded_at
FROM melhorias
"""

TYPED_MEETINGS_SQL = f"""
SELECT team_id, {_date('data')} AS held_on, tipo AS meeting_type, nome AS name,
       {_flag('presente')} AS attended, {_int('duracao_minutos')} AS minutes,
       participantes AS participants, objetivo AS goal, decisoes_acoes AS decisions,
       resultado AS outcome, loaded_at
FROM cerimonias_reunioes
"""

TYPED_DELIVERABLES_SQL = f"""
SELECT team_id, {_date('data')} AS delivered_on, tipo_documento AS doc_type,
       nome_documento AS name, {_int('tempo_minutos')} AS minutes,
       {_flag('criterios_aceite')} AS has_criteria, {_flag('template_padronizado')} AS uses_template,
       status, observacoes AS notes, loaded_at
FROM documentos_criterios
"""

TYPED_BACKLOG_REVIEWS_SQL = f"""
SELECT row_id, team_id, {_date('data_avaliacao')} AS reviewed_on, periodo AS period,
       {_int('total_historias')} AS stories, {_int('historias_prioridade_definida')} AS prioritized,
       {_int('historias_criterio_aceite')} AS with_criteria, status, observacoes AS notes, loaded_at
FROM demandas
"""

# The reporting period every headline job uses unless told otherwise.
PERIOD_SQL = "BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'"

# The four typed tables restricted to the reporting period, as CTEs.
SCOPED_CTES_SQL = f"""
imp AS (SELECT * FROM ({TYPED_IMPROVEMENTS_SQL}) WHERE proposed_on {PERIOD_SQL}),
mtg AS (SELECT * FROM ({TYPED_MEETINGS_SQL}) WHERE held_on {PERIOD_SQL}),
dlv AS (SELECT * FROM ({TYPED_DELIVERABLES_SQL}) WHERE delivered_on {PERIOD_SQL}),
blg AS (SELECT * FROM ({TYPED_BACKLOG_REVIEWS_SQL}) WHERE reviewed_on {PERIOD_SQL})
"""
