"""Ready-made jobs over the delivered-documents export (``documentos_criterios``).

Each job takes the folder holding the raw exports, types the table and runs
the operator with the standard parameters; the ``*_SQL`` constants state the
same results in DuckDB SQL for testing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadmetrics import operators as ops
from squadmetrics.jobs.common import REPORTING_PERIOD, Period, scoped, typed
from squadmetrics.jobs.typed_sql import SCOPED_CTES_SQL, TYPED_DELIVERABLES_SQL
from squadmetrics.plans.dashboards import deliverables_dashboard
from squadmetrics.sources.encoding import encode_deliverables
from squadmetrics.sources.schemas import DELIVERABLES
from squadmetrics.sources.validation import validate_records

# Parameters of the standard detail listing and dashboard.
LISTING_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))
LISTING_TYPES = ("User Story", "Critérios de Aceite")
LISTING_STATUSES = ("Entregue",)
DASHBOARD_PERIOD = (dt.date(2025, 4, 1), dt.date(2025, 6, 30))
DASHBOARD_STATUSES = ("Aprovado", "Entregue")
IN_LIST_TYPES = ("Layout", "Relatório")
PRESET_AS_OF = dt.date(2025, 2, 14)


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed delivered documents: day-first date, two flags, whole minutes."""
    return typed(spark, data_dir, DELIVERABLES)


def kpis(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.deliverable_kpis(scoped(spark, data_dir, DELIVERABLES, period))


def type_share(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.deliverable_type_share(scoped(spark, data_dir, DELIVERABLES, period))


def status_share(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.deliverable_status_share(scoped(spark, data_dir, DELIVERABLES, period))


def avg_minutes_by_type(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.deliverable_avg_minutes_by_type(scoped(spark, data_dir, DELIVERABLES, period))


def daily_load(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.deliverable_daily_load(scoped(spark, data_dir, DELIVERABLES, period))


def approx_daily_load(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.approx_deliverable_daily_load(scoped(spark, data_dir, DELIVERABLES, period))


def velocity(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.deliverable_velocity(scoped(spark, data_dir, DELIVERABLES, period))


def quality_by_type(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.deliverable_quality_by_type(scoped(spark, data_dir, DELIVERABLES, period))


def rework_rate(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Per team: distinct document names and how many were delivered more than once."""
    return ops.deliverable_rework_rate(scoped(spark, data_dir, DELIVERABLES, period))


def daily(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.daily_deliverables(scoped(spark, data_dir, DELIVERABLES, period))


def peak_count_day(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.peak_deliverable_count_day(scoped(spark, data_dir, DELIVERABLES, period))


def peak_minutes_day(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.peak_deliverable_minutes_day(scoped(spark, data_dir, DELIVERABLES, period))


def peak_efficiency(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.peak_efficiency_day(scoped(spark, data_dir, DELIVERABLES, period))


def top_type(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.top_deliverable_type(scoped(spark, data_dir, DELIVERABLES, period))


def dated_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows whose delivery date parses."""
    return ops.drop_invalid_dates(load(spark, data_dir), "delivered_on")


def of_listed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_in_list(load(spark, data_dir), "doc_type", IN_LIST_TYPES)


def period_preset_counts(spark: SparkSession, data_dir: str, as_of: dt.date = PRESET_AS_OF) -> DataFrame:
    """Documents per team in each named reporting period relative to ``as_of``.

    Rows outside every period are dropped first; the rest are counted per team
    and day, and only those daily counts are tagged with the periods they
    fall in (a day can be in several), so the fan-out happens on aggregates.
    """
    ranges = {p: ops.resolve_period(p, as_of) for p in ops.PERIOD_PRESETS}
    first = min(start for start, _ in ranges.values())
    last = max(end for _, end in ranges.values())
    docs = ops.filter_date_range(load(spark, data_dir), "delivered_on", first, last)
    daily = docs.groupBy("team_id", "delivered_on").agg(F.count(F.lit(1)).alias("n"))
    tags = [
        F.when(
            ops.in_period("delivered_on", start, end),
            F.struct(F.lit(preset).alias("preset"), F.lit(start).alias("start"), F.lit(end).alias("end")),
        )
        for preset, (start, end) in ranges.items()
    ]
    tagged = daily.select(
        "team_id", "n", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())).alias("p")
    )
    return tagged.groupBy("p.preset", "p.start", "p.end", "team_id").agg(F.sum("n").cast("bigint").alias("n"))


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows for the standard period, type list and status list."""
    docs = load(spark, data_dir)
    docs = ops.filter_date_range(docs, "delivered_on", *LISTING_PERIOD)
    docs = ops.filter_in_list(docs, "doc_type", LISTING_TYPES)
    return ops.filter_in_list(docs, "status", LISTING_STATUSES)


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the documents page for every team."""
    page = deliverables_dashboard(
        load(spark, data_dir), DASHBOARD_PERIOD, doc_types=(), statuses=DASHBOARD_STATUSES
    )
    return page.headline


def encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_deliverables(load(spark, data_dir))


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_records(DELIVERABLES, load(spark, data_dir))


LOAD_DELIVERABLES_SQL = TYPED_DELIVERABLES_SQL

DELIVERABLE_KPIS_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE has_criteria)::BIGINT AS with_criteria,
       count(*) FILTER (WHERE uses_template)::BIGINT AS with_template,
       count(*) FILTER (WHERE has_criteria)::DOUBLE / count(*) * 100 AS criteria_pct,
       count(*) FILTER (WHERE uses_template)::DOUBLE / count(*) * 100 AS template_pct,
       coalesce(sum(minutes), 0)::BIGINT AS minutes,
       coalesce(sum(minutes), 0)::DOUBLE / count(*) AS avg_minutes,
       avg(minutes)::DOUBLE AS avg_recorded_minutes
FROM dlv GROUP BY team_id
"""


def _share_sql(cte: str, column: str) -> str:
    return f"""
WITH {SCOPED_CTES_SQL},
counted AS (SELECT team_id, {column}, count(*) AS n FROM {cte} GROUP BY team_id, {column}),
shared AS (SELECT team_id, {column}, n::BIGINT AS n,
                  n::DOUBLE / (sum(n) OVER (PARTITION BY team_id))::DOUBLE * 100 AS pct FROM counted)
SELECT * FROM shared WHERE {column} IS NOT NULL
"""


DELIVERABLE_TYPE_SHARE_SQL = _share_sql("dlv", "doc_type")
DELIVERABLE_STATUS_SHARE_SQL = _share_sql("dlv", "status")

DELIVERABLE_AVG_MINUTES_BY_TYPE_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, doc_type, avg(minutes)::DOUBLE AS avg_minutes,
       round_even(avg(minutes)::DOUBLE * 10, 0) / 10 AS avg_minutes_1dp
FROM dlv WHERE doc_type IS NOT NULL GROUP BY team_id, doc_type
"""

DELIVERABLE_DAILY_LOAD_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, coalesce(sum(minutes), 0)::DOUBLE / 60 AS hours,
       count(DISTINCT delivered_on)::BIGINT AS active_days,
       coalesce(sum(minutes), 0)::DOUBLE / 60 / count(DISTINCT delivered_on) AS hours_per_day
FROM dlv GROUP BY team_id
"""

DELIVERABLE_VELOCITY_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, CASE WHEN coalesce(sum(minutes), 0) > 0
                     THEN count(*)::DOUBLE / (sum(minutes)::DOUBLE / 60) ELSE 0.0 END AS docs_per_hour
FROM dlv GROUP BY team_id
"""

DELIVERABLE_QUALITY_BY_TYPE_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, doc_type, count(name)::BIGINT AS total,
       count(*) FILTER (WHERE has_criteria)::BIGINT AS with_criteria, count(*) FILTER (WHERE uses_template)::BIGINT AS with_template
FROM dlv WHERE doc_type IS NOT NULL GROUP BY team_id, doc_type
"""

DELIVERABLE_REWORK_RATE_SQL = f"""
WITH {SCOPED_CTES_SQL},
per_name AS (SELECT team_id, name, count(*) AS n FROM dlv
             WHERE name IS NOT NULL AND trim(name, ' ') <> '' GROUP BY team_id, name)
SELECT team_id, sum(n)::BIGINT AS named_documents, count(*)::BIGINT AS distinct_names,
       (count(*) FILTER (WHERE n > 1))::BIGINT AS repeated_names,
       (count(*) FILTER (WHERE n > 1))::DOUBLE / count(*)::DOUBLE * 100 AS rework_pct
FROM per_name GROUP BY team_id
"""

DAILY_DELIVERABLES_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, delivered_on AS day, count(*)::BIGINT AS n, coalesce(sum(minutes), 0)::BIGINT AS minutes,
       count(name)::DOUBLE / NULLIF(coalesce(sum(minutes), 0)::DOUBLE / 60, 0) AS docs_per_hour
FROM dlv GROUP BY team_id, delivered_on
"""


def _peak_sql(measure: str, extra: str = "") -> str:
    return f"""
WITH daily AS ({DAILY_DELIVERABLES_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY {measure} DESC, day) AS rn
           FROM daily WHERE {measure} IS NOT NULL)
SELECT team_id, day, {measure}{extra} FROM ranked WHERE rn = 1
"""


PEAK_DELIVERABLE_COUNT_DAY_SQL = _peak_sql("n")
PEAK_DELIVERABLE_MINUTES_DAY_SQL = _peak_sql("minutes", ", minutes::DOUBLE / 60 AS hours")
PEAK_EFFICIENCY_DAY_SQL = _peak_sql("docs_per_hour")

TOP_DELIVERABLE_TYPE_SQL = f"""
WITH {SCOPED_CTES_SQL},
counted AS (SELECT team_id, doc_type, count(*)::BIGINT AS n FROM dlv WHERE doc_type IS NOT NULL
            GROUP BY team_id, doc_type),
ranked AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY n DESC, doc_type) AS rn FROM counted)
SELECT team_id, doc_type, n FROM ranked WHERE rn = 1
"""

DELIVERABLES_DASHBOARD_SQL = f"""
WITH d AS (SELECT * FROM ({TYPED_DELIVERABLES_SQL})
           WHERE delivered_on BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
             AND status IN ('Aprovado', 'Entregue'))
SELECT team_id, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE has_criteria)::DOUBLE / count(*) * 100 AS criteria_pct,
       count(*) FILTER (WHERE uses_template)::DOUBLE / count(*) * 100 AS template_pct,
       coalesce(sum(minutes), 0)::DOUBLE / count(*) AS avg_minutes,
       coalesce(sum(minutes), 0)::DOUBLE / 60 AS hours,
       count(DISTINCT delivered_on)::BIGINT AS active_days,
       coalesce(sum(minutes), 0)::DOUBLE / 60 / count(DISTINCT delivered_on) AS hours_per_day
FROM d GROUP BY team_id
"""

DELIVERABLES_WITH_VALID_DATES_SQL = f"SELECT * FROM ({TYPED_DELIVERABLES_SQL}) WHERE delivered_on IS NOT NULL"

DELIVERABLES_OF_LISTED_TYPES_SQL = (
    f"SELECT * FROM ({TYPED_DELIVERABLES_SQL}) WHERE doc_type IN ('Layout', 'Relatório')"
)

DELIVERABLES_PER_PERIOD_PRESET_SQL = f"""
WITH presets(preset, start, "end") AS (VALUES
  ('last_7_days', DATE '2025-02-07', DATE '2025-02-14'),
  ('last_30_days', DATE '2025-01-15', DATE '2025-02-14'),
  ('month_to_date', DATE '2025-02-01', DATE '2025-02-14'),
  ('previous_month', DATE '2025-01-01', DATE '2025-01-31'),
  ('quarter_to_date', DATE '2025-01-01', DATE '2025-02-14'))
SELECT p.preset, p.start, p."end", d.team_id, count(*)::BIGINT AS n
FROM ({TYPED_DELIVERABLES_SQL}) d JOIN presets p ON d.delivered_on BETWEEN p.start AND p."end"
GROUP BY p.preset, p.start, p."end", d.team_id
"""

DELIVERABLES_LISTING_SQL = f"""
SELECT * FROM ({TYPED_DELIVERABLES_SQL})
WHERE delivered_on BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND doc_type IN ('User Story', 'Critérios de Aceite') AND status IN ('Entregue')
"""

ENCODED_DELIVERABLES_SQL = f"""
SELECT team_id, coalesce(strftime(delivered_on, '%d/%m/%Y'), '') AS data,
       coalesce(doc_type, '') AS tipo_documento, coalesce(name, '') AS nome_documento,
       coalesce(CAST(minutes AS VARCHAR), '') AS tempo_minutos,
       CASE WHEN has_criteria THEN 'SIM' ELSE 'NÃO' END AS criterios_aceite,
       CASE WHEN uses_template THEN 'SIM' ELSE 'NÃO' END AS template_padronizado,
       coalesce(status, '') AS status, coalesce(notes, '') AS observacoes
FROM ({TYPED_DELIVERABLES_SQL})
"""

VALIDATED_DELIVERABLES_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN delivered_on IS NULL THEN 'missing_date' END,
    CASE WHEN doc_type IS NULL OR doc_type NOT IN ('User Story', 'Especificação', 'Layout', 'Processo',
                                                   'Relatório', 'Critérios de Aceite') THEN 'bad_doc_type' END,
    CASE WHEN minutes IS NULL OR minutes < 1 THEN 'bad_minutes' END,
    CASE WHEN status IS NULL OR status NOT IN ('Rascunho', 'Revisão', 'Aprovado', 'Entregue') THEN 'bad_status' END,
    CASE WHEN has_criteria IS NULL OR uses_template IS NULL THEN 'bad_flag' END) AS violations
FROM ({TYPED_DELIVERABLES_SQL})
"""
