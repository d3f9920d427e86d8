"""Ready-made jobs over the backlog reviews export (``demandas``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squadmetrics import operators as ops
from squadmetrics.jobs.common import REPORTING_PERIOD, Period, scoped, typed
from squadmetrics.jobs.typed_sql import SCOPED_CTES_SQL, TYPED_BACKLOG_REVIEWS_SQL
from squadmetrics.sources.schemas import BACKLOG_REVIEWS


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed backlog reviews: day-first review date and three story counts."""
    return typed(spark, data_dir, BACKLOG_REVIEWS)


def readiness(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.backlog_readiness(scoped(spark, data_dir, BACKLOG_REVIEWS, period))


def priority_trend(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.backlog_priority_trend(scoped(spark, data_dir, BACKLOG_REVIEWS, period))


def low_prioritization_alerts(spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD) -> DataFrame:
    return ops.alert_low_prioritization(scoped(spark, data_dir, BACKLOG_REVIEWS, period))


LOAD_BACKLOG_REVIEWS_SQL = TYPED_BACKLOG_REVIEWS_SQL

BACKLOG_READINESS_SQL = f"""
WITH {SCOPED_CTES_SQL}
SELECT team_id, count(*)::BIGINT AS reviews, coalesce(sum(stories), 0)::BIGINT AS stories,
       coalesce(sum(prioritized), 0)::BIGINT AS prioritized,
       coalesce(sum(with_criteria), 0)::BIGINT AS with_criteria,
       coalesce(sum(prioritized), 0)::DOUBLE / NULLIF(coalesce(sum(stories), 0), 0)::DOUBLE * 100 AS prioritized_pct,
       coalesce(sum(with_criteria), 0)::DOUBLE / NULLIF(coalesce(sum(stories), 0), 0)::DOUBLE * 100 AS criteria_pct
FROM blg GROUP BY team_id
"""

BACKLOG_PRIORITY_TREND_SQL = f"""
WITH {SCOPED_CTES_SQL},
usable AS (SELECT *, prioritized::DOUBLE / NULLIF(stories, 0)::DOUBLE * 100 AS rate
           FROM blg WHERE stories IS NOT NULL AND prioritized IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY reviewed_on, row_id) AS r_first,
                  row_number() OVER (PARTITION BY team_id ORDER BY reviewed_on DESC, row_id DESC) AS r_last
           FROM usable),
ends AS (SELECT team_id, count(*) AS n, max(CASE WHEN r_first = 1 THEN rate END) AS first_pct,
                max(CASE WHEN r_last = 1 THEN rate END) AS last_pct
         FROM ranked GROUP BY team_id)
SELECT team_id, first_pct, last_pct, last_pct - first_pct AS delta_pp FROM ends WHERE n >= 2
"""

LOW_PRIORITIZATION_ALERTS_SQL = f"""
WITH r AS ({BACKLOG_READINESS_SQL})
SELECT team_id, prioritized_pct FROM r WHERE stories > 0 AND prioritized_pct < 80
"""
