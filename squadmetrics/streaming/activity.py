"""Incremental versions of the landing and headline jobs (Structured Streaming).

Sources are folders where sheet exports land as Parquet files, or folders of
part files, named after their sheet (``documentos_criterios*.parquet``); they
are taken in landing order. No watermark is used: rows may arrive months after their sheet date
and must still count, so aggregation state is kept per key (team, or team and
day), which is bounded by the number of teams and calendar days, not rows.

Results are published through idempotent sinks:

- typed rows go to the batch store, each micro-batch as a batch of its own
  that a replay replaces;
- aggregates run in update mode and every micro-batch adds the changed keys to
  ``<out>/epoch=<n>``; a replay adds the same rows again. The current result is
  the latest epoch's row of each key. ``fold_changelog`` sums up past epochs in
  a snapshot, so that readers scan only the snapshot and later epochs.

All progress lives in the checkpoint folder, so a stopped query restarts
where it left off without losing or double counting rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from squadmetrics.functions import pct
from squadmetrics.operators.alerts import LEAST_APPLIED, LEAST_PRIORITIZED_PCT, LOW_APPLICATION, LOW_PRIORITIZATION
from squadmetrics.operators.filters import in_period
from squadmetrics.operators.grouping import count_true, sum_or_zero
from squadmetrics.sources.schemas import (
    BACKLOG_REVIEWS,
    DELIVERABLES,
    IMPROVEMENTS,
    MEETINGS,
    dataset,
    time_axis,
)
from squadmetrics.sources.store import read_written, write_batch
from squadmetrics.sources.typing import type_records

Period = tuple[dt.date, dt.date]


def read_export_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw rows of dataset ``name`` as they land in ``folder``, with the fixed raw schema."""
    ds = dataset(name)
    reader = spark.readStream.schema(ds.raw_struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{ds.sheet}*.parquet")


def typed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return type_records(name, read_export_stream(spark, folder, name, max_files_per_trigger))


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --- typed landing ------------------------------------------------------------


def start_ingest(
    spark: SparkSession,
    folder: str,
    store_dir: str,
    checkpoint: str,
    stream: str,
    name: str = DELIVERABLES,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append typed rows of ``name`` to the store, beside what batch jobs have put there.

    Micro-batch n is the store's batch ``<stream>-<n>``, so a query with a new
    ``checkpoint`` needs a new ``stream`` name.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_batch({name: batch}, store_dir, f"{stream}-{epoch_id}")

    writer = typed_stream(spark, folder, name, max_files_per_trigger).writeStream.foreachBatch(write)
    return _start(writer, checkpoint, available_now, processing_time)


# --- changelog sink -----------------------------------------------------------


def _write_epoch(out_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint")).write.mode("append").partitionBy("epoch").parquet(out_dir)

    return write


def _latest(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row of every key, with its ``epoch``, from the last snapshot and what came after it."""
    fields = StructType.fromDDL(f"{schema}, epoch bigint")
    folded = read_written(spark, f"{out_dir}/_folded", "upto bigint, snapshot string")
    last = folded.orderBy(F.desc("upto"), "snapshot").first()
    log = read_written(spark, out_dir, fields)
    if last:
        snapshot = spark.read.schema(fields).parquet(f"{out_dir}/_snapshots/{last['snapshot']}")
        log = log.where(F.col("epoch") > last["upto"]).unionByName(snapshot)
    values = [f.name for f in fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_latest(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row of every key in a changelog written by the aggregate streams.

    ``schema`` is the result's DDL. Empty while nothing has been published.
    """
    return _latest(spark, out_dir, keys, schema).drop("epoch")


def fold_changelog(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> None:
    """Write the current result as a snapshot that readers start from.

    The snapshot counts once a small file names it, so stopping halfway changes
    nothing. Run it while the stream is stopped; nothing is removed.
    """
    upto = read_written(spark, out_dir, f"{schema}, epoch bigint").agg(F.max("epoch")).first()[0]
    if upto is not None:
        snapshot = uuid.uuid4().hex
        _latest(spark, out_dir, keys, schema).write.parquet(f"{out_dir}/_snapshots/{snapshot}")
        row = spark.createDataFrame([(upto, snapshot)], "upto bigint, snapshot string")
        row.coalesce(1).write.mode("append").parquet(f"{out_dir}/_folded")


# --- daily document counts ----------------------------------------------------

DAILY_DELIVERABLES_SCHEMA = "team_id bigint, day date, n bigint, minutes bigint"


def daily_deliverables_stream(deliverables: DataFrame) -> DataFrame:
    """Per team and day: documents and minutes; a late row updates its own day."""
    dated = deliverables.where(F.col("delivered_on").isNotNull())
    return dated.groupBy("team_id", F.col("delivered_on").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), sum_or_zero("minutes").alias("minutes")
    )


def start_daily_deliverables(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    agg = daily_deliverables_stream(typed_stream(spark, folder, DELIVERABLES, max_files_per_trigger))
    writer = agg.writeStream.outputMode("update").foreachBatch(_write_epoch(out_dir))
    return _start(writer, checkpoint, available_now, processing_time)


# --- team headline figures ----------------------------------------------------

TEAM_KPIS_SCHEMA = (
    "team_id bigint, improvements_total bigint, improvements_applied bigint, meetings_total bigint, "
    "meetings_attended bigint, meeting_minutes bigint, deliverables_total bigint, "
    "deliverables_with_criteria bigint, deliverable_minutes bigint"
)


def _tag(df: DataFrame, name: str, code: int, hit: str, minutes: str | None, period: Period) -> DataFrame:
    scoped = df.where(in_period(time_axis(name), *period))
    return scoped.select(
        "team_id",
        F.lit(code).alias("_ds"),
        F.coalesce(F.col(hit), F.lit(False)).alias("_hit"),
        (F.col(minutes) if minutes else F.lit(None).cast("bigint")).alias("_minutes"),
    )


def team_kpis_stream(
    improvements: DataFrame, meetings: DataFrame, deliverables: DataFrame, period: Period
) -> DataFrame:
    """One stateful aggregate over the union of three typed streams, keyed by team."""
    rows = (
        _tag(improvements, IMPROVEMENTS, 0, "applied", None, period)
        .unionByName(_tag(meetings, MEETINGS, 1, "attended", "minutes", period))
        .unionByName(_tag(deliverables, DELIVERABLES, 2, "has_criteria", "minutes", period))
    )

    def of(code: int):
        return F.col("_ds") == F.lit(code)

    return rows.groupBy("team_id").agg(
        F.count_if(of(0)).alias("improvements_total"),
        F.count_if(of(0) & F.col("_hit")).alias("improvements_applied"),
        F.count_if(of(1)).alias("meetings_total"),
        F.count_if(of(1) & F.col("_hit")).alias("meetings_attended"),
        sum_or_zero(F.when(of(1), F.col("_minutes"))).alias("meeting_minutes"),
        F.count_if(of(2)).alias("deliverables_total"),
        F.count_if(of(2) & F.col("_hit")).alias("deliverables_with_criteria"),
        sum_or_zero(F.when(of(2), F.col("_minutes"))).alias("deliverable_minutes"),
    )


def start_team_kpis(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    checkpoint: str,
    period: Period,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    streams = [typed_stream(spark, folder, n, max_files_per_trigger) for n in (IMPROVEMENTS, MEETINGS, DELIVERABLES)]
    agg = team_kpis_stream(*streams, period=period)
    writer = agg.writeStream.outputMode("update").foreachBatch(_write_epoch(out_dir))
    return _start(writer, checkpoint, available_now, processing_time)


# --- alerts -------------------------------------------------------------------

ALERTS_LOG_SCHEMA = "team_id bigint, alert string, firing boolean"


def alert_inputs_stream(improvements: DataFrame, reviews: DataFrame, period: Period) -> DataFrame:
    """Per team: the sums both alerts need, over the union of two typed streams."""
    imp = improvements.where(in_period("proposed_on", *period)).select(
        "team_id",
        F.lit(0).alias("_ds"),
        F.coalesce(F.col("applied"), F.lit(False)).alias("_applied"),
        F.lit(None).cast("bigint").alias("_stories"),
        F.lit(None).cast("bigint").alias("_prioritized"),
    )
    blg = reviews.where(in_period("reviewed_on", *period)).select(
        "team_id",
        F.lit(1).alias("_ds"),
        F.lit(False).alias("_applied"),
        F.col("stories").alias("_stories"),
        F.col("prioritized").alias("_prioritized"),
    )
    return imp.unionByName(blg).groupBy("team_id").agg(
        F.count_if(F.col("_ds") == 0).alias("total"),
        count_true("_applied").alias("applied"),
        sum_or_zero("_stories").alias("stories"),
        sum_or_zero("_prioritized").alias("prioritized"),
    )


def alert_states(
    inputs: DataFrame, application_threshold: float = LEAST_APPLIED, priority_threshold: float = LEAST_PRIORITIZED_PCT
) -> DataFrame:
    """(team_id, alert, firing) for both alerts of every team in ``inputs``."""
    low_app = (F.col("total") > 0) & (F.col("applied") < F.col("total") * F.lit(float(application_threshold)))
    low_pri = (F.col("stories") > 0) & (pct("prioritized", "stories") < F.lit(float(priority_threshold)))
    return inputs.select(
        "team_id",
        F.inline(
            F.array(
                F.struct(F.lit(LOW_APPLICATION).alias("alert"), F.coalesce(low_app, F.lit(False)).alias("firing")),
                F.struct(F.lit(LOW_PRIORITIZATION).alias("alert"), F.coalesce(low_pri, F.lit(False)).alias("firing")),
            )
        ),
    )


def start_alerts(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    checkpoint: str,
    period: Period,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    inputs = alert_inputs_stream(
        typed_stream(spark, folder, IMPROVEMENTS, max_files_per_trigger),
        typed_stream(spark, folder, BACKLOG_REVIEWS, max_files_per_trigger),
        period,
    )
    publish = _write_epoch(out_dir)

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Only teams whose sums changed in this batch are re-evaluated and published.
        publish(alert_states(batch), epoch_id)

    writer = inputs.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now, processing_time)


def read_firing_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current set of firing alerts: the latest state of each (team, alert)."""
    latest = read_latest(spark, out_dir, ["team_id", "alert"], ALERTS_LOG_SCHEMA)
    return latest.where(F.col("firing")).select("team_id", "alert")
