"""Ready-made jobs over the ceremonies and meetings export (``cerimonias_reunioes``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from squadmetrics import operators as ops
from squadmetrics.jobs.common import REPORTING_PERIOD, Period, scoped, typed
from squadmetrics.jobs.typed_sql import SCOPED_CTES_SQL, TYPED_MEETINGS_SQL
from squadmetrics.plans.dashboards import meetings_dashboard
from squadmetrics.sources.encoding import encode_meetings
from squadmetrics.sources.schemas import MEETINGS
from squadmetrics.sources.validation import validate_records

# Parameters of the standard filters, listing and dashboard.
RANGE_PERIOD = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))
NAME_PATTERN = "reunião|^daily"
LISTING_PERIOD = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))
LISTING_TYPES = ("Cerimônia",)
LISTING_NAME_PATTERN = "daily"
DASHBOARD_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))
DASHBOARD_NAME_PATTERN = "planning|review"


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed meetings: day-first date, attendance flag, whole-minute duration."""
    return typed(spark, data_dir, MEETINGS)


def in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_date_range(load(spark, data_dir), "held_on", *RANGE_PERIOD)


def name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_name_regex(load(spark, data_dir), "name", NAME_PATTERN)


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ops.filter_date_range(load(spark, data_dir), "held_on", *LISTING_PERIOD)
    rows = ops.filter_in_list(rows, "meeting_type", LISTING_TYPES)
    return ops.filter_name_regex(rows, "name", LISTING_NAME_PATTERN)


def kpis(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.meeting_kpis(scoped(spark, data_dir, MEETINGS, period))


def type_share(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.meeting_type_share(scoped(spark, data_dir, MEETINGS, period))


def minutes_by_type(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.meeting_minutes_by_type(scoped(spark, data_dir, MEETINGS, period))


def avg_minutes_by_type(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.meeting_avg_minutes_by_type(scoped(spark, data_dir, MEETINGS, period))


def outcome_coverage(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.meeting_outcome_coverage(scoped(spark, data_dir, MEETINGS, period))


def attendance_by_name(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Attendance per team and case-folded meeting name over the reporting period."""
    return ops.meeting_attendance_by_name(scoped(spark, data_dir, MEETINGS, period))


def daily(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.daily_meetings(scoped(spark, data_dir, MEETINGS, period))


def peak_count_day(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.peak_meeting_count_day(scoped(spark, data_dir, MEETINGS, period))


def peak_minutes_day(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.peak_meeting_minutes_day(scoped(spark, data_dir, MEETINGS, period))


def top_type(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.top_meeting_type(scoped(spark, data_dir, MEETINGS, period))


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the meetings page for every team."""
    page = meetings_dashboard(
        load(spark, data_dir), DASHBOARD_PERIOD, meeting_types=(), attended=True,
        name_pattern=DASHBOARD_NAME_PATTERN,
    )
    return page.headline


def encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_meetings(load(spark, data_dir))


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_records(MEETINGS, load(spark, data_dir))


LOAD_MEETINGS_SQL = TYPED_MEETINGS_SQL

MEETINGS_IN_DATE_RANGE_SQL = (
    f"SELECT * FROM ({TYPED_MEETINGS_SQL}) WHERE held_on BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"
)

MEETINGS_MATCHING_NAME_SQL = (
    f"SELECT * FROM ({TYPED_MEETINGS_SQL}) WHERE regexp_matches(name, 'reunião|^daily', 'i')"
)

MEETINGS_LISTING_SQL = f"""
SELECT * FROM ({TYPED_MEETINGS_SQL})
WHERE held_on BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
  AND meeting_type IN ('Cerimônia') AND regexp_matches(name, 'daily', 'i')
"""

MEETING_KPIS_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, count(*)::BIGINT AS total, (count(*) FILTER (WHERE attended))::BIGINT AS attended,
       (count(*) FILTER (WHERE attended))::DOUBLE / count(*) * 100 AS attended_pct,
       coalesce(sum(minutes), 0)::BIGINT AS minutes, coalesce(sum(minutes), 0)::DOUBLE / 60 AS hours,
       coalesce(sum(minutes), 0)::DOUBLE / count(*) AS avg_minutes
FROM mtg GROUP BY team_id
"""

MEETING_TYPE_SHARE_SQL = f"""
WITH {SCOPED_CTES_SQL},
counted AS (SELECT team_id, meeting_type, count(*) AS n FROM mtg GROUP BY team_id, meeting_type),
shared AS (SELECT team_id, meeting_type, n::BIGINT AS n,
                  n::DOUBLE / (sum(n) OVER (PARTITION BY team_id))::DOUBLE * 100 AS pct FROM counted)
SELECT * FROM shared WHERE meeting_type IS NOT NULL
"""

MEETING_MINUTES_BY_TYPE_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, meeting_type, coalesce(sum(minutes), 0)::BIGINT AS minutes
FROM mtg WHERE meeting_type IS NOT NULL GROUP BY team_id, meeting_type
"""

MEETING_AVG_MINUTES_BY_TYPE_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, meeting_type, avg(minutes)::DOUBLE AS avg_minutes,
       round_even(avg(minutes)::DOUBLE * 10, 0) / 10 AS avg_minutes_1dp
FROM mtg WHERE meeting_type IS NOT NULL GROUP BY team_id, meeting_type
"""

MEETING_OUTCOME_COVERAGE_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, (count(*) FILTER (WHERE outcome IS NOT NULL AND outcome <> ''))::BIGINT AS with_outcome,
       count(*)::BIGINT AS total
FROM mtg GROUP BY team_id
"""

MEETING_ATTENDANCE_BY_NAME_SQL = f"""
WITH {SCOPED_CTES_SQL},
k AS (SELECT team_id, lower(trim(name, ' ')) AS name_key, attended FROM mtg WHERE name IS NOT NULL),
a AS (SELECT team_id, name_key, count(*) AS meetings, count(*) FILTER (WHERE attended) AS attended
      FROM k WHERE name_key <> '' GROUP BY team_id, name_key)
SELECT team_id, name_key, meetings::BIGINT AS meetings, attended::BIGINT AS attended,
       attended::DOUBLE / meetings::DOUBLE * 100 AS attended_pct
FROM a
"""

DAILY_MEETINGS_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, held_on AS day, count(*)::BIGINT AS n, coalesce(sum(minutes), 0)::BIGINT AS minutes
FROM mtg GROUP BY team_id, held_on
"""


def _peak_sql(measure: str, extra: str = "") -> str:
    return f"""
WITH daily AS ({DAILY_MEETINGS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY {measure} DESC, day) AS rn FROM daily)
SELECT team_id, day, {measure}{extra} FROM ranked WHERE rn = 1
"""


PEAK_MEETING_COUNT_DAY_SQL = _peak_sql("n")
PEAK_MEETING_MINUTES_DAY_SQL = _peak_sql("minutes", ", minutes::DOUBLE / 60 AS hours")

TOP_MEETING_TYPE_SQL = f"""
WITH {SCOPED_CTES_SQL},
counted AS (SELECT team_id, meeting_type, count(*)::BIGINT AS n FROM mtg WHERE meeting_type IS NOT NULL
            GROUP BY team_id, meeting_type),
ranked AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY n DESC, meeting_type) AS rn FROM counted)
SELECT team_id, meeting_type, n FROM ranked WHERE rn = 1
"""

MEETINGS_DASHBOARD_SQL = f"""
WITH m AS (SELECT * FROM ({TYPED_MEETINGS_SQL})
           WHERE held_on BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
             AND attended AND regexp_matches(name, 'planning|review', 'i'))
SELECT team_id, count(*)::BIGINT AS total, (count(*) FILTER (WHERE attended))::BIGINT AS attended,
       (count(*) FILTER (WHERE attended))::DOUBLE / count(*) * 100 AS attended_pct,
       coalesce(sum(minutes), 0)::BIGINT AS minutes, coalesce(sum(minutes), 0)::DOUBLE / 60 AS hours
FROM m GROUP BY team_id
"""

ENCODED_MEETINGS_SQL = f"""
SELECT team_id, coalesce(strftime(held_on, '%d/%m/%Y'), '') AS data, coalesce(meeting_type, '') AS tipo,
       coalesce(name, '') AS nome, CASE WHEN attended THEN 'SIM' ELSE 'NÃO' END AS presente,
       coalesce(CAST(minutes AS VARCHAR), '') AS duracao_minutos, coalesce(participants, '') AS participantes,
       coalesce(goal, '') AS objetivo, coalesce(decisions, '') AS decisoes_acoes,
       coalesce(outcome, '') AS resultado
FROM ({TYPED_MEETINGS_SQL})
"""

VALIDATED_MEETINGS_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN held_on IS NULL THEN 'missing_date' END,
    CASE WHEN meeting_type IS NULL OR meeting_type NOT IN ('Cerimônia', 'Reunião') THEN 'bad_type' END,
    CASE WHEN minutes IS NULL OR minutes < 1 THEN 'bad_minutes' END,
    CASE WHEN attended IS NULL THEN 'bad_flag' END) AS violations
FROM ({TYPED_MEETINGS_SQL})
"""
