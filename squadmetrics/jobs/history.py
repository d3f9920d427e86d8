"""Ready-made jobs over the whole history of the activity tables: rhythm, effects and restated figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squadmetrics.jobs.common import typed
from squadmetrics.jobs.typed_sql import (
    TYPED_BACKLOG_REVIEWS_SQL,
    TYPED_DELIVERABLES_SQL,
    TYPED_IMPROVEMENTS_SQL,
    TYPED_MEETINGS_SQL,
)
from squadmetrics.operators import history, summaries
from squadmetrics.sources.schemas import ACTIVITY_DATASETS, ALL_ACTIVITY_DATASETS, DELIVERABLES, IMPROVEMENTS, MEETINGS, QUESTIONS


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts and sums per team and day, from which the other jobs work."""
    return summaries.daily_summary({n: typed(spark, data_dir, n) for n in ACTIVITY_DATASETS})


def weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weekly_rhythm(daily(spark, data_dir))


def weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weekday_productivity(daily(spark, data_dir))


def restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """What back-dated entries changed in months that were already closed."""
    return history.restated_months({n: typed(spark, data_dir, n) for n in ALL_ACTIVITY_DATASETS})


def asked_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures that an answer could rest on when its question was asked."""
    return history.question_period_figures(typed(spark, data_dir, QUESTIONS), {n: typed(spark, data_dir, n) for n in ACTIVITY_DATASETS})


def time_against_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.time_quality_relation(typed(spark, data_dir, DELIVERABLES))


def effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether documentation got better or faster after improvements were applied."""
    return history.improvement_effect(typed(spark, data_dir, IMPROVEMENTS), typed(spark, data_dir, DELIVERABLES))


def overlong(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose minutes are probably typing errors."""
    return history.overlong_entries(typed(spark, data_dir, MEETINGS), typed(spark, data_dir, DELIVERABLES))


_U = f"""
u AS (
  SELECT team_id, proposed_on AS day, 1 AS i, 0 AS m, 0 AS d, coalesce(applied, false) AS ok, NULL::BIGINT AS minutes FROM ({TYPED_IMPROVEMENTS_SQL})
  UNION ALL SELECT team_id, held_on, 0, 1, 0, coalesce(attended, false), minutes FROM ({TYPED_MEETINGS_SQL})
  UNION ALL SELECT team_id, delivered_on, 0, 0, 1, coalesce(has_criteria, false), minutes FROM ({TYPED_DELIVERABLES_SQL}))
"""

WEEKLY_RHYTHM_SQL = f"""
WITH {_U}
SELECT team_id, date_trunc('week', day)::DATE AS week_start, isoyear(day)::INT AS iso_year, week(day)::INT AS iso_week,
       sum(m)::BIGINT AS meetings, sum(d)::BIGINT AS documents, sum(i)::BIGINT AS improvements
FROM u WHERE day IS NOT NULL GROUP BY ALL
"""

WEEKDAY_PRODUCTIVITY_SQL = f"""
WITH {_U}, s AS (
  SELECT team_id, isodow(day)::INT AS weekday, sum(m)::BIGINT AS meetings, sum(d)::BIGINT AS documents, sum(i)::BIGINT AS improvements,
         coalesce(sum(minutes) FILTER (WHERE d = 1), 0)::BIGINT AS document_minutes, sum(m + 2 * d + i)::BIGINT AS score
  FROM u WHERE day IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY score DESC, weekday)::INT AS rank FROM s
"""

RESTATED_MONTHS_SQL = f"""
WITH r AS (
  SELECT 'improvements' AS dataset, team_id, proposed_on AS day, loaded_at, (applied IS TRUE)::INT AS part, 1 AS whole FROM ({TYPED_IMPROVEMENTS_SQL})
  UNION ALL SELECT 'meetings', team_id, held_on, loaded_at, (attended IS TRUE)::INT, 1 FROM ({TYPED_MEETINGS_SQL})
  UNION ALL SELECT 'deliverables', team_id, delivered_on, loaded_at, (has_criteria IS TRUE)::INT, 1 FROM ({TYPED_DELIVERABLES_SQL})
  UNION ALL SELECT 'backlog_reviews', team_id, reviewed_on, loaded_at, coalesce(prioritized, 0), coalesce(stories, 0) FROM ({TYPED_BACKLOG_REVIEWS_SQL})),
k AS (SELECT *, date_trunc('month', day)::DATE AS month,
             loaded_at < (date_trunc('month', day) + INTERVAL 1 MONTH) AS known FROM r WHERE day IS NOT NULL)
SELECT dataset, team_id, month, (count(*) FILTER (WHERE known))::BIGINT AS rows_at_close, count(*)::BIGINT AS rows_now,
       sum(part) FILTER (WHERE known) * 100.0::DOUBLE / nullif(sum(whole) FILTER (WHERE known), 0) AS pct_at_close,
       sum(part) * 100.0::DOUBLE / nullif(sum(whole), 0) AS pct_now
FROM k GROUP BY dataset, team_id, month
"""

QUESTION_PERIOD_FIGURES_SQL = f"""
WITH q AS (SELECT question_id, team_id, asked_at, asked_at::DATE - 30 AS period_start, asked_at::DATE AS period_end FROM perguntas
           WHERE regexp_matches(pergunta, '[^\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]')),
u AS (
  SELECT team_id, proposed_on AS day, loaded_at, 'i' AS kind, applied AS ok, NULL::BIGINT AS minutes FROM ({TYPED_IMPROVEMENTS_SQL})
  UNION ALL SELECT team_id, held_on, loaded_at, 'm', attended, minutes FROM ({TYPED_MEETINGS_SQL})
  UNION ALL SELECT team_id, delivered_on, loaded_at, 'd', has_criteria, minutes FROM ({TYPED_DELIVERABLES_SQL}))
SELECT question_id, q.team_id, period_start, period_end,
       (count(*) FILTER (WHERE kind = 'i'))::BIGINT AS improvements_total, (count(*) FILTER (WHERE kind = 'i' AND ok))::BIGINT AS improvements_applied,
       (count(*) FILTER (WHERE kind = 'm'))::BIGINT AS meetings_total, (count(*) FILTER (WHERE kind = 'm' AND ok))::BIGINT AS meetings_attended,
       coalesce(sum(minutes) FILTER (WHERE kind = 'm'), 0)::BIGINT AS meeting_minutes,
       (count(*) FILTER (WHERE kind = 'd'))::BIGINT AS deliverables_total, (count(*) FILTER (WHERE kind = 'd' AND ok))::BIGINT AS deliverables_with_criteria,
       coalesce(sum(minutes) FILTER (WHERE kind = 'd'), 0)::BIGINT AS deliverable_minutes
FROM q LEFT JOIN u ON u.team_id = q.team_id AND day BETWEEN period_start AND period_end AND loaded_at <= asked_at
GROUP BY question_id, q.team_id, period_start, period_end
"""

TIME_QUALITY_RELATION_SQL = f"""
SELECT team_id, doc_type, ((has_criteria IS TRUE)::INT + (uses_template IS TRUE)::INT)::INT AS quality_marks, count(*)::BIGINT AS documents,
       median(minutes)::DOUBLE AS median_minutes
FROM ({TYPED_DELIVERABLES_SQL}) WHERE delivered_on IS NOT NULL AND doc_type IS NOT NULL AND minutes IS NOT NULL
GROUP BY ALL
"""

IMPROVEMENT_EFFECT_SQL = f"""
WITH a AS (SELECT team_id, applied_on, count(*)::BIGINT AS improvements FROM ({TYPED_IMPROVEMENTS_SQL})
           WHERE applied AND applied_on IS NOT NULL GROUP BY ALL),
d AS (SELECT * FROM ({TYPED_DELIVERABLES_SQL})),
j AS (SELECT a.*, d.delivered_on - applied_on AS gap, has_criteria IS TRUE AS good, minutes
      FROM a LEFT JOIN d ON d.team_id = a.team_id AND delivered_on BETWEEN applied_on - 30 AND applied_on + 30)
SELECT team_id, applied_on, improvements, (count(*) FILTER (WHERE gap < 0))::BIGINT AS documents_before, (count(*) FILTER (WHERE gap > 0))::BIGINT AS documents_after,
       (count(*) FILTER (WHERE gap < 0 AND good)) * 100.0::DOUBLE / nullif(count(*) FILTER (WHERE gap < 0), 0) AS criteria_pct_before,
       (count(*) FILTER (WHERE gap > 0 AND good)) * 100.0::DOUBLE / nullif(count(*) FILTER (WHERE gap > 0), 0) AS criteria_pct_after,
       avg(minutes) FILTER (WHERE gap < 0) AS avg_minutes_before, avg(minutes) FILTER (WHERE gap > 0) AS avg_minutes_after
FROM j GROUP BY team_id, applied_on, improvements
"""

OVERLONG_ENTRIES_SQL = f"""
WITH e AS (
  SELECT 'meetings' AS dataset, team_id, held_on AS day, name AS kind, minutes FROM ({TYPED_MEETINGS_SQL})
  UNION ALL SELECT 'deliverables', team_id, delivered_on, doc_type, minutes FROM ({TYPED_DELIVERABLES_SQL})),
k AS (SELECT * REPLACE (regexp_replace(lower(coalesce(kind, '')), '^[\\s\\x0B\\x{{85}}\\p{{Z}}]+|[\\s\\x0B\\x{{85}}\\p{{Z}}]+$', '', 'g') AS kind) FROM e),
t AS (SELECT dataset, kind, median(minutes)::DOUBLE AS typical_minutes FROM k WHERE minutes >= 1 GROUP BY ALL)
SELECT dataset, team_id, day, kind, minutes, typical_minutes FROM k JOIN t USING (dataset, kind) WHERE minutes > 10 * typical_minutes
"""
