"""Ready-made jobs that write: landing the exports, recording batches, CSV export.

Output goes to a fresh folder under the cluster's shared checkpoint folder
unless the caller names a store folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadmetrics.jobs.common import REPORTING_PERIOD, Period, shared_work_dir
from squadmetrics.jobs.deliverables import PRESET_AS_OF, VALIDATED_DELIVERABLES_SQL
from squadmetrics.jobs.improvements import ENCODED_IMPROVEMENTS_SQL, IMPROVEMENTS_LISTING_SQL, VALIDATED_IMPROVEMENTS_SQL
from squadmetrics.jobs.improvements import listing as improvements_listing
from squadmetrics.jobs.meetings import VALIDATED_MEETINGS_SQL
from squadmetrics.jobs.typed_sql import (
    TYPED_BACKLOG_REVIEWS_SQL,
    TYPED_DELIVERABLES_SQL,
    TYPED_IMPROVEMENTS_SQL,
    TYPED_MEETINGS_SQL,
)
from squadmetrics.operators.summaries import daily_summary, merged_summaries, moving_figures
from squadmetrics.plans.pages import PageFilters, Periods, build_pages, preset_periods
from squadmetrics.sources.readers import read_raw
from squadmetrics.sources.repair import ALLOWED, DATES
from squadmetrics.sources.schemas import ACTIVITY_DATASETS, ALL_ACTIVITY_DATASETS, IMPROVEMENTS, dataset
from squadmetrics.sources.store import (
    Store,
    append_records,
    compact,
    export_csv,
    land_exports,
    land_history,
    read_result,
    read_store_bundle,
    repair_rejected,
    stored_months,
    write_result,
)
from squadmetrics.sources.typing import type_records


def _batch(spark: SparkSession, store_dir: str | None, batch_id: str | None) -> tuple[str, str]:
    """The store and batch to write: a fresh store needs no id, but a batch of a named store must have its own."""
    if store_dir and not batch_id:
        raise ValueError("name the batch: writing a batch id again replaces that batch")
    return store_dir or shared_work_dir(spark, "activity-store"), batch_id or "first"


def ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Land the four raw exports as typed month-partitioned tables; report what landed."""
    store, batch = _batch(spark, store_dir, batch_id)
    return land_exports(spark, {n: read_raw(spark, data_dir, n) for n in ALL_ACTIVITY_DATASETS}, store, batch)


def record(spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Treat the three entry sheets as one batch: store valid rows, quarantine the rest."""
    store, batch = _batch(spark, store_dir, batch_id)
    rows = {n: type_records(n, read_raw(spark, data_dir, n), keep_cells=True) for n in ACTIVITY_DATASETS}
    return append_records(spark, rows, store, batch)


def repair(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Repair what the entry rules reject only for its spelling; count repaired and remaining rows per dataset and team.

    ``data_dir`` is a store with a quarantine, or a folder of raw exports that
    are recorded in a fresh store first.
    """
    if not isinstance(data_dir, Store):
        store_dir = shared_work_dir(spark, "activity-store")
        record(spark, data_dir, store_dir, "first")
        data_dir = Store(store_dir)
    return repair_rejected(spark, data_dir.path)


def compacted(spark: SparkSession, data_dir: str | Store) -> DataFrame:
    """Compact a store; rows and data files of every dataset and month before and after.

    Raw exports are landed in a fresh store first, one batch for each month in
    which rows arrived.
    """
    if not isinstance(data_dir, Store):
        store_dir = shared_work_dir(spark, "activity-store")
        land_history({n: read_raw(spark, data_dir, n) for n in ALL_ACTIVITY_DATASETS}, store_dir)
        data_dir = Store(store_dir)
    # Planned on the files of now; they stay readable.
    before = stored_months(spark, data_dir.path).select("dataset", "month", F.col("files").alias("files_before"))
    compact(spark, data_dir.path)
    after = stored_months(spark, data_dir.path).withColumnRenamed("files", "files_after")
    return after.join(before, ["dataset", "month"]).select("dataset", "month", "rows", "last_loaded_at", "files_before", "files_after")


def publish_pages(
    spark: SparkSession,
    data_dir: str | Store,
    as_of: dt.date = PRESET_AS_OF,
    periods: Periods | None = None,
    filters: PageFilters = PageFilters(),
) -> DataFrame:
    """Publish every team's dashboard pages for the quick periods of ``as_of``, or for ``periods``.

    Raw exports are landed in a fresh store first; a store is used as it is. The
    tables ``team_pages`` (returned) and ``team_page_types`` replace their last
    version as a whole and are read with ``sources.store.read_result``.
    """
    if not isinstance(data_dir, Store):
        store_dir = shared_work_dir(spark, "activity-store")
        land_exports(spark, {n: read_raw(spark, data_dir, n) for n in ACTIVITY_DATASETS}, store_dir, "first")
        data_dir = Store(store_dir)
    tables = read_store_bundle(spark, data_dir.path, ACTIVITY_DATASETS)
    for name, df in build_pages(tables, periods or preset_periods(as_of), filters).items():
        write_result(df, data_dir.path, name)
    return read_result(spark, data_dir.path, "team_pages")


SUMMARY = "daily_summary"


def summarise(spark: SparkSession, store_dir: str, landed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Store the daily summary of all stored rows, or add the typed rows that ``landed`` since to the stored one.

    Summaries add up, so back-dated rows change only their own days and old rows
    are not read again.
    """
    if landed is None:
        summary = daily_summary(read_store_bundle(spark, store_dir, ACTIVITY_DATASETS))
    else:
        summary = merged_summaries([read_result(spark, store_dir, SUMMARY), daily_summary(landed)])
    write_result(summary, store_dir, SUMMARY)
    return read_result(spark, store_dir, SUMMARY)


def moving_periods(spark: SparkSession, data_dir: str | Store, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Every team's figures of the last 30 days, as of each day of ``period``, from the stored daily summary.

    For a store, ``summarise`` must have run. Raw exports are landed in a fresh store first.
    """
    if not isinstance(data_dir, Store):
        store_dir = shared_work_dir(spark, "activity-store")
        land_exports(spark, {n: read_raw(spark, data_dir, n) for n in ACTIVITY_DATASETS}, store_dir, "first")
        data_dir = Store(store_dir)
        summarise(spark, store_dir)
    return moving_figures(read_result(spark, data_dir.path, SUMMARY), *period)


def export_improvements(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the standard improvement selection as CSV and read it back."""
    out = path or shared_work_dir(spark, "improvements-csv")
    return export_csv(spark, IMPROVEMENTS, improvements_listing(spark, data_dir), out)


INGESTED_COUNTS_SQL = f"""
WITH u AS (
  SELECT 'improvements' AS dataset, team_id, proposed_on IS NOT NULL AS dated FROM ({TYPED_IMPROVEMENTS_SQL})
  UNION ALL SELECT 'meetings', team_id, held_on IS NOT NULL FROM ({TYPED_MEETINGS_SQL})
  UNION ALL SELECT 'deliverables', team_id, delivered_on IS NOT NULL FROM ({TYPED_DELIVERABLES_SQL})
  UNION ALL SELECT 'backlog_reviews', team_id, reviewed_on IS NOT NULL FROM ({TYPED_BACKLOG_REVIEWS_SQL}))
SELECT dataset, team_id, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE dated))::BIGINT AS dated_rows
FROM u GROUP BY dataset, team_id
"""

RECORDED_BATCH_COUNTS_SQL = f"""
WITH u AS (
  SELECT 'improvements' AS dataset, team_id, violations = '' AS ok FROM ({VALIDATED_IMPROVEMENTS_SQL})
  UNION ALL SELECT 'meetings', team_id, violations = '' FROM ({VALIDATED_MEETINGS_SQL})
  UNION ALL SELECT 'deliverables', team_id, violations = '' FROM ({VALIDATED_DELIVERABLES_SQL}))
SELECT dataset, team_id, (count(*) FILTER (WHERE ok))::BIGINT AS appended,
       (count(*) FILTER (WHERE NOT ok))::BIGINT AS rejected
FROM u GROUP BY dataset, team_id
"""

# The export holds the encoded rows of the standard improvement selection.
EXPORTED_IMPROVEMENTS_SQL = ENCODED_IMPROVEMENTS_SQL.replace(
    "FROM (" + TYPED_IMPROVEMENTS_SQL + ")", "FROM (" + IMPROVEMENTS_LISTING_SQL + ")"
)


def _respelled_sql(name: str) -> str:
    """The sheet with repaired cells, in DuckDB's dialect."""

    def plain(text: str) -> str:
        return f"strip_accents(lower(regexp_replace({text}, '^[\\s\\x0B\\x{{85}}\\p{{Z}}]+|[\\s\\x0B\\x{{85}}\\p{{Z}}]+$', '', 'g')))"

    cells = []
    for column, values in ALLOWED[name].items():
        cases = " ".join(f"WHEN {plain(column)} = strip_accents(lower('{v}')) THEN '{v}'" for v in values)
        cells.append(f"CASE {cases} ELSE {column} END AS {column}")
    for column in DATES[name]:
        text = f"regexp_replace({column}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
        day = f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({text} AS DATE) END"
        cells.append(f"coalesce(strftime({day}, '%d/%m/%Y'), {column}) AS {column}")
    return f"(SELECT * REPLACE ({', '.join(cells)}) FROM {dataset(name).sheet})"


def _repaired_counts_sql() -> str:
    parts = []
    checks = (VALIDATED_IMPROVEMENTS_SQL, VALIDATED_MEETINGS_SQL, VALIDATED_DELIVERABLES_SQL)
    for name, checked in zip(ACTIVITY_DATASETS, checks):
        again = checked.replace(f"FROM {dataset(name).sheet}", f"FROM {_respelled_sql(name)}")
        # A repair never breaks a valid row, so the counts tell how many rejected rows it made valid.
        for state, sql in (("before", checked), ("after", again)):
            parts.append(f"SELECT '{name}' AS dataset, team_id, '{state}' AS state FROM ({sql}) WHERE violations != ''")
    return " UNION ALL ".join(parts)


REPAIRED_COUNTS_SQL = f"""
SELECT dataset, team_id, count(*) FILTER (WHERE state = 'before') AS rejected,
       count(*) FILTER (WHERE state = 'before') - count(*) FILTER (WHERE state = 'after') AS repaired,
       count(*) FILTER (WHERE state = 'after') AS remaining
FROM ({_repaired_counts_sql()}) GROUP BY dataset, team_id
"""

_FACTS_SQL = f"""
f AS (
  SELECT team_id, proposed_on AS day, 'i' AS kind, applied IS TRUE AS ok, false AS template, NULL::BIGINT AS minutes FROM ({TYPED_IMPROVEMENTS_SQL})
  UNION ALL SELECT team_id, held_on, 'm', attended IS TRUE, false, minutes FROM ({TYPED_MEETINGS_SQL})
  UNION ALL SELECT team_id, delivered_on, 'd', has_criteria IS TRUE, uses_template IS TRUE, minutes FROM ({TYPED_DELIVERABLES_SQL}))
"""

TEAM_PAGES_SQL = f"""
WITH {_FACTS_SQL}, p(preset, start, "end") AS (VALUES
  ('last_7_days', DATE '2025-02-07', DATE '2025-02-14'), ('last_30_days', DATE '2025-01-15', DATE '2025-02-14'),
  ('month_to_date', DATE '2025-02-01', DATE '2025-02-14'), ('previous_month', DATE '2025-01-01', DATE '2025-01-31'),
  ('quarter_to_date', DATE '2025-01-01', DATE '2025-02-14')),
s AS (SELECT preset, start, "end", team_id,
    count(*) FILTER (WHERE kind = 'i') AS i, count(*) FILTER (WHERE kind = 'i' AND ok) AS i_ok,
    count(*) FILTER (WHERE kind = 'm') AS m, count(*) FILTER (WHERE kind = 'm' AND ok) AS m_ok,
    coalesce(sum(minutes) FILTER (WHERE kind = 'm'), 0)::DOUBLE AS m_min,
    count(*) FILTER (WHERE kind = 'd') AS d, count(*) FILTER (WHERE kind = 'd' AND ok) AS d_ok,
    count(*) FILTER (WHERE kind = 'd' AND template) AS d_template,
    coalesce(sum(minutes) FILTER (WHERE kind = 'd'), 0)::DOUBLE AS d_min, count(DISTINCT day) FILTER (WHERE kind = 'd') AS days
  FROM f JOIN p ON day BETWEEN start AND "end" GROUP BY ALL)
SELECT preset, start, "end", team_id, i AS improvements, i_ok AS applied, i_ok * 100.0::DOUBLE / nullif(i, 0) AS applied_pct,
       m AS meetings, m_ok AS attended, m_ok * 100.0::DOUBLE / nullif(m, 0) AS attended_pct, m_min / 60 AS meeting_hours,
       d AS documents, d_ok * 100.0::DOUBLE / nullif(d, 0) AS criteria_pct, d_template * 100.0::DOUBLE / nullif(d, 0) AS template_pct,
       d_min / nullif(d, 0) AS avg_minutes, d_min / 60 AS document_hours, days AS active_days, d_min / 60 / nullif(days, 0) AS hours_per_day
FROM s
"""

MOVING_PERIODS_SQL = f"""
WITH {_FACTS_SQL}, a AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS as_of),
s AS (SELECT team_id, as_of,
    count(*) FILTER (WHERE kind = 'i') AS improvements, count(*) FILTER (WHERE kind = 'i' AND ok) AS applied,
    count(*) FILTER (WHERE kind = 'm') AS meetings, count(*) FILTER (WHERE kind = 'm' AND ok) AS attended,
    coalesce(sum(minutes) FILTER (WHERE kind = 'm'), 0)::BIGINT AS meeting_minutes,
    count(*) FILTER (WHERE kind = 'd') AS documents, count(*) FILTER (WHERE kind = 'd' AND ok) AS with_criteria,
    coalesce(sum(minutes) FILTER (WHERE kind = 'd'), 0)::BIGINT AS document_minutes, count(DISTINCT day) FILTER (WHERE kind = 'd') AS active_days
  FROM f JOIN a ON day BETWEEN as_of - 30 AND as_of GROUP BY ALL)
SELECT *, document_minutes::DOUBLE / 60 / nullif(active_days, 0) AS hours_per_day FROM s
"""
