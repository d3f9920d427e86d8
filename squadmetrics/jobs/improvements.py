"""Ready-made jobs over the improvement proposals export (``melhorias``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadmetrics import operators as ops
from squadmetrics.jobs.common import REPORTING_PERIOD, Period, scoped, typed
from squadmetrics.jobs.typed_sql import SCOPED_CTES_SQL, TYPED_IMPROVEMENTS_SQL
from squadmetrics.plans.dashboards import improvements_dashboard, select_improvements
from squadmetrics.sources.encoding import encode_improvements
from squadmetrics.sources.schemas import IMPROVEMENTS
from squadmetrics.sources.validation import validate_records

# Parameters of the standard listing (also what the CSV export selects) and dashboard.
LISTING_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 6, 30))
LISTING_STATUSES = ("Aprovada", "Implementada")
LISTING_IMPACTS: tuple[str, ...] = ()
LISTING_APPLIED = True
DASHBOARD_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))
DASHBOARD_STATUSES = ("Proposta", "Implementada")


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed improvements: day-first dates, SIM/NÃO flag, text kept as is."""
    return typed(spark, data_dir, IMPROVEMENTS)


def not_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose applied flag is exactly no."""
    return ops.filter_flag(load(spark, data_dir), "applied", False)


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_improvements(
        load(spark, data_dir), LISTING_PERIOD, LISTING_STATUSES, LISTING_IMPACTS, LISTING_APPLIED
    )


def kpis(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.improvement_kpis(scoped(spark, data_dir, IMPROVEMENTS, period))


def status_share(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.improvement_status_share(scoped(spark, data_dir, IMPROVEMENTS, period))


def impact_share(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.improvement_impact_share(scoped(spark, data_dir, IMPROVEMENTS, period))


def lead_time(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.improvement_lead_time(scoped(spark, data_dir, IMPROVEMENTS, period))


def lead_time_by_impact(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Mean days from proposal to application per team and impact level."""
    out = ops.improvement_lead_time(scoped(spark, data_dir, IMPROVEMENTS, period), by=("team_id", "impact"))
    return out.where(F.col("impact").isNotNull())


def daily(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.daily_improvements(scoped(spark, data_dir, IMPROVEMENTS, period))


def peak_day(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.peak_improvement_day(scoped(spark, data_dir, IMPROVEMENTS, period))


def top_statuses(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.top_improvement_statuses(scoped(spark, data_dir, IMPROVEMENTS, period))


def low_application_alerts(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.alert_low_application(scoped(spark, data_dir, IMPROVEMENTS, period))


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the improvements page for every team."""
    page = improvements_dashboard(
        load(spark, data_dir), DASHBOARD_PERIOD, statuses=DASHBOARD_STATUSES, impacts=(), applied=None
    )
    return page.headline


def encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_improvements(load(spark, data_dir))


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_records(IMPROVEMENTS, load(spark, data_dir))


LOAD_IMPROVEMENTS_SQL = TYPED_IMPROVEMENTS_SQL

NOT_APPLIED_IMPROVEMENTS_SQL = f"SELECT * FROM ({TYPED_IMPROVEMENTS_SQL}) WHERE applied = false"

IMPROVEMENTS_LISTING_SQL = f"""
SELECT * FROM ({TYPED_IMPROVEMENTS_SQL})
WHERE proposed_on BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  AND status IN ('Aprovada', 'Implementada') AND applied = true
"""

IMPROVEMENT_KPIS_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, count(*)::BIGINT AS total, (count(*) FILTER (WHERE applied))::BIGINT AS applied,
       (count(*) - count(*) FILTER (WHERE applied))::BIGINT AS pending,
       (count(*) FILTER (WHERE applied))::DOUBLE / count(*) * 100 AS applied_pct
FROM imp GROUP BY team_id
"""


def _share_sql(column: str) -> str:
    return f"""
WITH {SCOPED_CTES_SQL},
counted AS (SELECT team_id, {column}, count(*) AS n FROM imp GROUP BY team_id, {column}),
shared AS (SELECT team_id, {column}, n::BIGINT AS n,
                  n::DOUBLE / (sum(n) OVER (PARTITION BY team_id))::DOUBLE * 100 AS pct FROM counted)
SELECT * FROM shared WHERE {column} IS NOT NULL
"""


IMPROVEMENT_STATUS_SHARE_SQL = _share_sql("status")
IMPROVEMENT_IMPACT_SHARE_SQL = _share_sql("impact")

IMPROVEMENT_LEAD_TIME_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, count(*)::BIGINT AS n, avg(applied_on - proposed_on)::DOUBLE AS avg_days
FROM imp WHERE applied_on IS NOT NULL GROUP BY team_id
"""

IMPROVEMENT_LEAD_TIME_BY_IMPACT_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, impact, count(*)::BIGINT AS n, avg(applied_on - proposed_on)::DOUBLE AS avg_days
FROM imp WHERE applied_on IS NOT NULL AND impact IS NOT NULL GROUP BY team_id, impact
"""

DAILY_IMPROVEMENTS_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, proposed_on AS day, count(*)::BIGINT AS n FROM imp GROUP BY team_id, proposed_on
"""

PEAK_IMPROVEMENT_DAY_SQL = f"""
WITH daily AS ({DAILY_IMPROVEMENTS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY n DESC, day) AS rn FROM daily)
SELECT team_id, day, n FROM ranked WHERE rn = 1
"""

TOP_IMPROVEMENT_STATUSES_SQL = f"""
WITH {SCOPED_CTES_SQL},
counted AS (SELECT team_id, status, count(*)::BIGINT AS n FROM imp WHERE status IS NOT NULL
            GROUP BY team_id, status),
ranked AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY n DESC, status) AS rn FROM counted)
SELECT team_id, rn::INTEGER AS rank, status, n FROM ranked WHERE rn <= 3
"""

LOW_APPLICATION_ALERTS_SQL = f"""
WITH {SCOPED_CTES_SQL},
k AS (SELECT team_id, (count(*) FILTER (WHERE applied))::BIGINT AS applied, count(*)::BIGINT AS total
      FROM imp GROUP BY team_id)
SELECT team_id, applied, total FROM k WHERE applied < total * 0.5
"""

IMPROVEMENTS_DASHBOARD_SQL = f"""
WITH i AS (SELECT * FROM ({TYPED_IMPROVEMENTS_SQL})
           WHERE proposed_on BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
             AND status IN ('Proposta', 'Implementada'))
SELECT team_id, count(*)::BIGINT AS total, (count(*) FILTER (WHERE applied))::BIGINT AS applied,
       (count(*) - count(*) FILTER (WHERE applied))::BIGINT AS pending,
       (count(*) FILTER (WHERE applied))::DOUBLE / count(*) * 100 AS applied_pct
FROM i GROUP BY team_id
"""

ENCODED_IMPROVEMENTS_SQL = f"""
SELECT team_id, coalesce(improvement_id, '') AS melhoria_id,
       coalesce(strftime(proposed_on, '%d/%m/%Y'), '') AS data_proposta,
       coalesce(title, '') AS melhoria_proposta, coalesce(description, '') AS descricao_detalhada,
       coalesce(expected_benefit, '') AS beneficio_esperado,
       CASE WHEN applied THEN 'SIM' ELSE 'NÃO' END AS melhoria_aplicada,
       coalesce(strftime(applied_on, '%d/%m/%Y'), '') AS data_aplicacao,
       coalesce(status, '') AS status, coalesce(impact, '') AS impacto
FROM ({TYPED_IMPROVEMENTS_SQL})
"""

VALIDATED_IMPROVEMENTS_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN improvement_id IS NULL OR improvement_id = '' THEN 'missing_id' END,
    CASE WHEN title IS NULL OR title = '' THEN 'missing_title' END,
    CASE WHEN proposed_on IS NULL THEN 'missing_date' END,
    CASE WHEN status IS NULL OR status NOT IN ('Proposta', 'Em análise', 'Aprovada', 'Implementada')
         THEN 'bad_status' END,
    CASE WHEN impact IS NULL OR impact NOT IN ('Alto', 'Médio', 'Baixo') THEN 'bad_impact' END,
    CASE WHEN applied IS NULL THEN 'bad_flag' END,
    CASE WHEN applied_on IS NOT NULL AND applied IS DISTINCT FROM true THEN 'date_without_application' END
  ) AS violations
FROM ({TYPED_IMPROVEMENTS_SQL})
"""
