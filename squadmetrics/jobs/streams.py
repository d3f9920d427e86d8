"""Ready-made streaming jobs run to completion over what has landed in a folder.

Each job starts its query with an ``availableNow`` trigger (process every
landed file, then stop), waits for it and returns the published result.
Checkpoints and outputs go to a fresh folder under the shared checkpoint
folder unless the caller names them; passing the same folders again resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squadmetrics.jobs.common import REPORTING_PERIOD, shared_work_dir
from squadmetrics.jobs.typed_sql import SCOPED_CTES_SQL, TYPED_DELIVERABLES_SQL
from squadmetrics.sources.schemas import DELIVERABLES
from squadmetrics.sources.store import read_store
from squadmetrics.streaming import activity as streams


def _dirs(spark: SparkSession, label: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or shared_work_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "stream-ingest", work_dir)
    streams.start_ingest(spark, data_dir, out, ck, stream="exports").awaitTermination()
    return read_store(spark, out, DELIVERABLES)


def daily_deliverables(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "stream-daily-deliverables", work_dir)
    streams.start_daily_deliverables(spark, data_dir, out, ck).awaitTermination()
    return streams.read_latest(spark, out, ["team_id", "day"], streams.DAILY_DELIVERABLES_SCHEMA)


def team_kpis(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "stream-team-kpis", work_dir)
    streams.start_team_kpis(spark, data_dir, out, ck, REPORTING_PERIOD).awaitTermination()
    return streams.read_latest(spark, out, ["team_id"], streams.TEAM_KPIS_SCHEMA)


def alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "stream-alerts", work_dir)
    streams.start_alerts(spark, data_dir, out, ck, REPORTING_PERIOD).awaitTermination()
    return streams.read_firing_alerts(spark, out)


STREAM_INGESTED_DELIVERABLES_SQL = TYPED_DELIVERABLES_SQL

STREAM_DAILY_DELIVERABLES_SQL = f"""
SELECT team_id, delivered_on AS day, count(*)::BIGINT AS n, coalesce(sum(minutes), 0)::BIGINT AS minutes
FROM ({TYPED_DELIVERABLES_SQL}) WHERE delivered_on IS NOT NULL GROUP BY team_id, delivered_on
"""

STREAM_TEAM_KPIS_SQL = f"""
WITH {SCOPED_CTES_SQL},
u AS (SELECT team_id, 0 AS k, coalesce(applied, false) AS hit, NULL::BIGINT AS minutes FROM imp
      UNION ALL SELECT team_id, 1, coalesce(attended, false), minutes FROM mtg
      UNION ALL SELECT team_id, 2, coalesce(has_criteria, false), minutes FROM dlv)
SELECT team_id,
       (count(*) FILTER (WHERE k = 0))::BIGINT AS improvements_total,
       (count(*) FILTER (WHERE k = 0 AND hit))::BIGINT AS improvements_applied,
       (count(*) FILTER (WHERE k = 1))::BIGINT AS meetings_total,
       (count(*) FILTER (WHERE k = 1 AND hit))::BIGINT AS meetings_attended,
       coalesce(sum(minutes) FILTER (WHERE k = 1), 0)::BIGINT AS meeting_minutes,
       (count(*) FILTER (WHERE k = 2))::BIGINT AS deliverables_total,
       (count(*) FILTER (WHERE k = 2 AND hit))::BIGINT AS deliverables_with_criteria,
       coalesce(sum(minutes) FILTER (WHERE k = 2), 0)::BIGINT AS deliverable_minutes
FROM u GROUP BY team_id
"""

STREAM_FIRING_ALERTS_SQL = f"""
WITH {SCOPED_CTES_SQL},
a AS (SELECT team_id, count(*) FILTER (WHERE applied) AS applied, count(*) AS total FROM imp GROUP BY team_id),
b AS (SELECT team_id, coalesce(sum(stories), 0) AS stories, coalesce(sum(prioritized), 0) AS prioritized
      FROM blg GROUP BY team_id)
SELECT team_id, 'low_application' AS alert FROM a WHERE applied < total * 0.5
UNION ALL
SELECT team_id, 'low_prioritization' FROM b
WHERE stories > 0 AND prioritized::DOUBLE / stories::DOUBLE * 100 < 80
"""
