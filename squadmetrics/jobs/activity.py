"""Ready-made jobs that read several activity exports at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from squadmetrics import operators as ops
from squadmetrics.jobs.common import REPORTING_PERIOD, Period, scoped_bundle, typed
from squadmetrics.jobs.typed_sql import (
    SCOPED_CTES_SQL,
    TYPED_BACKLOG_REVIEWS_SQL,
    TYPED_DELIVERABLES_SQL,
    TYPED_IMPROVEMENTS_SQL,
    TYPED_MEETINGS_SQL,
)
from squadmetrics.plans.scorecard import org_team_scorecard
from squadmetrics.sources.schemas import (
    ACTIVITY_DATASETS,
    ALL_ACTIVITY_DATASETS,
    DELIVERABLES,
    IMPROVEMENTS,
    MEETINGS,
    TEAMS,
)

# The period the scoping job applies to every table.
SCOPE_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 1, 31))


def scoped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left per dataset, team and day after scoping all four tables to one period."""
    bundle = {n: typed(spark, data_dir, n) for n in ALL_ACTIVITY_DATASETS}
    return ops.scoped_daily_counts(bundle, *SCOPE_PERIOD)


def earliest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = {n: typed(spark, data_dir, n) for n in ACTIVITY_DATASETS}
    return ops.earliest_record_date(bundle)


def volumes(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    out = ops.dataset_volumes(scoped_bundle(spark, data_dir, ALL_ACTIVITY_DATASETS, period))
    return out.select("team_id", "dataset", "n", "total")


def headline_parts(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.key_metrics(scoped_bundle(spark, data_dir, ACTIVITY_DATASETS, period))


def productive_day(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    b = scoped_bundle(spark, data_dir, ACTIVITY_DATASETS, period)
    return ops.most_productive_day(b[MEETINGS], b[DELIVERABLES], b[IMPROVEMENTS])


def monthly_trend(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Per team and month of the reporting period: rows and headline rate of every table."""
    return ops.monthly_team_trend(scoped_bundle(spark, data_dir, ALL_ACTIVITY_DATASETS, period))


def scorecard(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return org_team_scorecard(typed(spark, data_dir, TEAMS), scoped_bundle(spark, data_dir, ALL_ACTIVITY_DATASETS, period))


SCOPED_DAILY_COUNTS_SQL = f"""
WITH u AS (
  SELECT 'improvements' AS dataset, team_id, proposed_on AS day FROM ({TYPED_IMPROVEMENTS_SQL})
  UNION ALL SELECT 'meetings', team_id, held_on FROM ({TYPED_MEETINGS_SQL})
  UNION ALL SELECT 'deliverables', team_id, delivered_on FROM ({TYPED_DELIVERABLES_SQL})
  UNION ALL SELECT 'backlog_reviews', team_id, reviewed_on FROM ({TYPED_BACKLOG_REVIEWS_SQL}))
SELECT dataset, team_id, day, count(*)::BIGINT AS n FROM u
WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY dataset, team_id, day
"""

EARLIEST_RECORD_DATE_SQL = f"""
WITH u AS (
  SELECT team_id, proposed_on AS day FROM ({TYPED_IMPROVEMENTS_SQL})
  UNION ALL SELECT team_id, held_on FROM ({TYPED_MEETINGS_SQL})
  UNION ALL SELECT team_id, delivered_on FROM ({TYPED_DELIVERABLES_SQL}))
SELECT team_id, min(day) AS earliest FROM u GROUP BY team_id
"""

_COUNTS_CTE = f"""{SCOPED_CTES_SQL},
c AS (
  SELECT team_id, 'improvements' AS dataset, 1 AS k FROM imp
  UNION ALL SELECT team_id, 'meetings', 2 FROM mtg
  UNION ALL SELECT team_id, 'deliverables', 3 FROM dlv
  UNION ALL SELECT team_id, 'backlog_reviews', 4 FROM blg)"""

DATASET_VOLUMES_SQL = f"""
WITH {_COUNTS_CTE},
teams AS (SELECT DISTINCT team_id FROM c),
names(dataset) AS (VALUES ('improvements'), ('meetings'), ('deliverables'), ('backlog_reviews')),
grid AS (SELECT t.team_id, n.dataset FROM teams t, names n),
counted AS (SELECT team_id, dataset, count(*) AS n FROM c GROUP BY team_id, dataset),
filled AS (SELECT g.team_id, g.dataset, coalesce(counted.n, 0)::BIGINT AS n FROM grid g
           LEFT JOIN counted ON g.team_id = counted.team_id AND g.dataset = counted.dataset)
SELECT team_id, dataset, n, (sum(n) OVER (PARTITION BY team_id))::BIGINT AS total FROM filled
"""

KEY_METRICS_SQL = f"""
WITH {SCOPED_CTES_SQL},
u AS (SELECT team_id, 1 AS k, coalesce(applied, false) AS hit FROM imp
      UNION ALL SELECT team_id, 2, coalesce(attended, false) FROM mtg
      UNION ALL SELECT team_id, 3, coalesce(has_criteria, false) FROM dlv)
SELECT team_id,
       (count(*) FILTER (WHERE k = 1 AND hit))::BIGINT AS improvements_applied,
       (count(*) FILTER (WHERE k = 1))::BIGINT AS improvements_total,
       (count(*) FILTER (WHERE k = 2 AND hit))::BIGINT AS meetings_attended,
       (count(*) FILTER (WHERE k = 2))::BIGINT AS meetings_total,
       (count(*) FILTER (WHERE k = 3 AND hit))::BIGINT AS deliverables_with_criteria,
       (count(*) FILTER (WHERE k = 3))::BIGINT AS deliverables_total
FROM u GROUP BY team_id
"""

MOST_PRODUCTIVE_DAY_SQL = f"""
WITH {SCOPED_CTES_SQL},
dm AS (SELECT team_id, held_on AS day, count(*) AS n FROM mtg GROUP BY ALL),
dd AS (SELECT team_id, delivered_on AS day, count(*) AS n FROM dlv GROUP BY ALL),
di AS (SELECT team_id, proposed_on AS day, count(*) AS n FROM imp GROUP BY ALL),
pm AS (SELECT team_id, day, n FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY n DESC, day) rn FROM dm) WHERE rn = 1),
pd AS (SELECT team_id, day, n FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY n DESC, day) rn FROM dd) WHERE rn = 1),
pi AS (SELECT team_id, day, n FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY n DESC, day) rn FROM di) WHERE rn = 1),
votes AS (SELECT team_id, day, n * 1 AS score, 0 AS src FROM pm
          UNION ALL SELECT team_id, day, n * 2, 1 FROM pd
          UNION ALL SELECT team_id, day, n * 1, 2 FROM pi),
by_day AS (SELECT team_id, day, sum(score) AS score, min(src) AS src FROM votes GROUP BY team_id, day),
ranked AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY score DESC, src) AS rn FROM by_day)
SELECT team_id, day, score::BIGINT AS score FROM ranked WHERE rn = 1
"""

ORG_TEAM_SCORECARD_SQL = f"""
WITH {SCOPED_CTES_SQL},
i AS (SELECT team_id, count(*) AS n, count(*) FILTER (WHERE applied) AS hit FROM imp GROUP BY team_id),
m AS (SELECT team_id, count(*) AS n, count(*) FILTER (WHERE attended) AS hit FROM mtg GROUP BY team_id),
d AS (SELECT team_id, count(*) AS n, count(*) FILTER (WHERE has_criteria) AS hit FROM dlv GROUP BY team_id),
b AS (SELECT team_id, count(*) AS n, coalesce(sum(stories), 0) AS stories,
             coalesce(sum(prioritized), 0) AS prioritized FROM blg GROUP BY team_id)
SELECT e.team_id, e.nome_equipe, e.area,
       (coalesce(i.n, 0) + coalesce(m.n, 0) + coalesce(d.n, 0) + coalesce(b.n, 0))::BIGINT AS activity_rows,
       i.hit::DOUBLE / NULLIF(i.n, 0)::DOUBLE * 100 AS applied_pct,
       m.hit::DOUBLE / NULLIF(m.n, 0)::DOUBLE * 100 AS attended_pct,
       d.hit::DOUBLE / NULLIF(d.n, 0)::DOUBLE * 100 AS criteria_pct,
       b.prioritized::DOUBLE / NULLIF(b.stories, 0)::DOUBLE * 100 AS prioritized_pct
FROM equipes e LEFT JOIN i ON e.team_id = i.team_id LEFT JOIN m ON e.team_id = m.team_id
LEFT JOIN d ON e.team_id = d.team_id LEFT JOIN b ON e.team_id = b.team_id
"""

MONTHLY_TEAM_TREND_SQL = f"""
WITH {SCOPED_CTES_SQL},
u AS (SELECT team_id, date_trunc('month', proposed_on)::DATE AS month, 0 AS k, coalesce(applied, false) AS hit,
             NULL::BIGINT AS stories, NULL::BIGINT AS prioritized FROM imp
      UNION ALL SELECT team_id, date_trunc('month', held_on)::DATE, 1, coalesce(attended, false), NULL, NULL FROM mtg
      UNION ALL SELECT team_id, date_trunc('month', delivered_on)::DATE, 2, coalesce(has_criteria, false), NULL, NULL
                FROM dlv
      UNION ALL SELECT team_id, date_trunc('month', reviewed_on)::DATE, 3, false, stories, prioritized FROM blg),
a AS (SELECT team_id, month,
             count(*) FILTER (WHERE k = 0) AS improvements, count(*) FILTER (WHERE k = 0 AND hit) AS applied,
             count(*) FILTER (WHERE k = 1) AS meetings, count(*) FILTER (WHERE k = 1 AND hit) AS attended,
             count(*) FILTER (WHERE k = 2) AS deliverables, count(*) FILTER (WHERE k = 2 AND hit) AS criteria,
             coalesce(sum(stories) FILTER (WHERE k = 3), 0) AS stories,
             coalesce(sum(prioritized) FILTER (WHERE k = 3), 0) AS prioritized
      FROM u GROUP BY team_id, month)
SELECT team_id, month, improvements::BIGINT AS improvements,
       applied::DOUBLE / NULLIF(improvements, 0)::DOUBLE * 100 AS applied_pct,
       meetings::BIGINT AS meetings, attended::DOUBLE / NULLIF(meetings, 0)::DOUBLE * 100 AS attended_pct,
       deliverables::BIGINT AS deliverables,
       criteria::DOUBLE / NULLIF(deliverables, 0)::DOUBLE * 100 AS criteria_pct,
       stories::BIGINT AS stories, prioritized::DOUBLE / NULLIF(stories, 0)::DOUBLE * 100 AS prioritized_pct
FROM a
"""
