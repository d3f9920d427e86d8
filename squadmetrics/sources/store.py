"""Stored typed tables: landing exports, validated appends, quarantine, compaction and CSV export.

Layout of a store folder::

    <store>/<dataset>/batch=<id>/attempt=<id>/validity=<valid|rejected>/month=<yyyy-MM>/part-*.parquet
    <store>/_results/<table>/attempt=<id>/part-*.parquet
    <store>/_published/part-*.parquet

A write makes a new attempt at its batch and removes nothing. Once all its
tables are complete, one small file publishes the attempt; readers take the
last published attempt of every batch. So batches accumulate, a rerun replaces
its whole batch even if the rows or their dates have changed, and a run that
fails halfway is never seen. ``month`` comes from the dataset's time axis;
undated rows land in Spark's default partition and are kept.

Compaction and repair write batches of their own, whose publication also says
which attempts they stand for. Their rows carry the attempt that they came from
as ``origin`` and vanish when that batch is sent again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from squadmetrics.operators.grouping import union_all
from squadmetrics.operators.volumes import ingested_counts
from squadmetrics.sources.encoding import encode_records
from squadmetrics.sources.readers import CSV_TIMESTAMP_FORMAT, read_sheet_csv
from squadmetrics.sources.repair import respelled
from squadmetrics.sources.schemas import ACTIVITY_DATASETS, ALL_ACTIVITY_DATASETS, dataset, time_axis
from squadmetrics.sources.typing import TYPERS, type_records
from squadmetrics.sources.validation import validate_records

VALID, REJECTED = "valid", "rejected"
_PUBLISHED = "dataset string, batch string, attempt string, version int, replaces array<string>, repairs array<string>"
_ADDED = "violations string, cells map<string,string>, origin string"
_PLACE = f"{_ADDED}, batch string, attempt string, validity string, month string"
# A landing task has few months. It keeps up to this many files open, so its rows need no sorting.
_OPEN_FILES, _MOST_OPEN = "spark.sql.maxConcurrentOutputFileWriters", "16"
# Data files are merged up to about this many bytes.
FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class Store:
    """A store folder, for jobs that take either a folder of raw exports or a store.

    ``exports`` is the folder of raw exports for the tables that are not stored:
    the team directory and the questions.
    """

    path: str
    exports: str | None = None


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, empty while nothing has been written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class _Snapshot:
    """What is published of one table: the attempts to read, and those whose rows count elsewhere or no more."""

    last: dict[str, tuple[int, str]]
    current: dict[str, str]
    superseded: list[str]
    repaired: list[str]


def _snapshot(spark: SparkSession, store_dir: str, name: str) -> _Snapshot:
    """Read from the log, which has one short row for each write."""
    log = read_written(spark, f"{store_dir}/_published", _PUBLISHED).where(F.col("dataset") == name).collect()
    last: dict[str, tuple[int, str]] = {}
    for r in log:
        last[r.batch] = max(last.get(r.batch, (0, "")), (r.version, r.attempt))
    live = {attempt for _, attempt in last.values()}
    replaced = {a for r in log if r.attempt in live for a in r.replaces or ()}
    return _Snapshot(
        last=last,
        current={batch: attempt for batch, (_, attempt) in last.items() if attempt not in replaced},
        superseded=[r.attempt for r in log if r.attempt not in live],
        repaired=[a for r in log if r.attempt in live for a in r.repairs or ()],
    )


def _publish(spark: SparkSession, store_dir: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{store_dir}/_published")


def _placed(name: str, df: DataFrame, *more: str) -> DataFrame:
    """``df`` in stored layout; columns that only some writes have are null."""
    absent = {"violations": F.lit(""), "cells": F.lit(None).cast("map<string,string>"), "origin": F.lit(None).cast("string")}
    df = df.withColumns({c: value for c, value in absent.items() if c not in df.columns})
    valid = F.col("violations") == ""
    return df.select(
        *dataset(name).typed_columns,
        "violations",
        F.when(~valid, F.col("cells")).alias("cells"),
        "origin",
        *more,
        F.when(valid, VALID).otherwise(REJECTED).alias("validity"),
        F.date_format(time_axis(name), "yyyy-MM").alias("month"),
    )


def _by_month(name: str, df: DataFrame) -> DataFrame:
    """``df`` with each month's valid and rejected rows in as few tasks as their size allows.

    This shuffles every row once, so ``_placed`` comes after it: what it adds is
    known from the row itself and need not travel.
    """
    keys = {"_month": F.trunc(time_axis(name), "month")}
    if "violations" in df.columns:
        keys["_valid"] = F.col("violations") == ""
        if "cells" in df.columns:
            df = df.withColumn("cells", F.when(F.col("violations") != "", F.col("cells")))
    return df.withColumns(keys).hint("rebalance", *keys)


def write_batch(checked: Mapping[str, DataFrame], store_dir: str, batch_id: str) -> None:
    """Store typed tables as batch ``batch_id``, in place of any earlier attempt at it.

    Rows with a non-empty ``violations`` column are kept apart as rejected, with
    their ``cells`` if they have that column. Each table is read once, and rows
    are dealt by month first, so that a month is a few well-sized files however
    many tasks there were. Two runs of the same batch must not overlap.
    """
    if not re.fullmatch(r"[A-Za-z0-9._-]+", batch_id):
        raise ValueError(f"batch id {batch_id!r} may hold letters, digits, dots, hyphens and underscores only")
    spark = next(iter(checked.values())).sparkSession
    log = read_written(spark, f"{store_dir}/_published", _PUBLISHED)
    before = log.where(F.col("batch") == batch_id).agg(F.max("version")).first()[0]
    attempt, open_files = uuid.uuid4().hex, spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, _MOST_OPEN)
    try:
        for name, df in checked.items():
            path = f"{store_dir}/{name}/batch={batch_id}/attempt={attempt}"
            _placed(name, _by_month(name, df)).write.partitionBy("validity", "month").parquet(path)
    finally:
        spark.conf.set(_OPEN_FILES, open_files)
    _publish(spark, store_dir, [(name, batch_id, attempt, (before or 0) + 1, None, None) for name in checked])


def land_history(raw: Mapping[str, DataFrame], store_dir: str, label: str = "landed") -> None:
    """Store raw exports as one batch for each UTC month in which their rows landed.

    This fills a new store with a long history, so that later a single month
    can be sent again. It must not run twice at a time on one store.
    """
    spark = next(iter(raw.values())).sparkSession
    attempt = uuid.uuid4().hex
    entries = []
    for name, df in raw.items():
        landed = F.date_format(F.to_utc_timestamp("loaded_at", F.current_timezone()), "yyyy-MM")
        batch = F.concat(F.lit(f"{label}-"), F.coalesce(landed, F.lit("unknown")))
        rows = _placed(name, type_records(name, df).withColumns({"batch": batch, "attempt": F.lit(attempt)}), "batch", "attempt")
        rows = rows.hint("rebalance", "batch", "month")
        rows.write.mode("append").partitionBy("batch", "attempt", "validity", "month").parquet(f"{store_dir}/{name}")
        versions = {batch: version for batch, (version, _) in _snapshot(spark, store_dir, name).last.items()}
        months = [r.batch for r in df.select(batch.alias("batch")).distinct().collect()]
        entries += [(name, b, attempt, versions.get(b, 0) + 1, None, None) for b in months]
    _publish(spark, store_dir, entries)


def _stored(spark: SparkSession, store_dir: str, name: str, batch_id: str | None = None) -> DataFrame:
    """The rows that count at this moment, from the files of current attempts only."""
    schema = StructType([*dataset(name).typed_struct.fields, *StructType.fromDDL(_PLACE).fields])
    known = _snapshot(spark, store_dir, name)
    current = known.current
    attempt = known.last.get(batch_id, (0, None))[1]
    if batch_id in current:
        current = {batch_id: attempt}
    if not current or (batch_id is not None and attempt is None):
        return spark.createDataFrame([], schema)
    root = f"{store_dir}/{name}"
    rows = spark.read.schema(schema).option("basePath", root).parquet(*(f"{root}/batch={b}/attempt={a}" for b, a in current.items()))
    if batch_id is not None and batch_id not in current:
        rows = rows.where(F.col("origin") == attempt)
    if known.superseded:
        rows = rows.where(F.col("origin").isNull() | ~F.col("origin").isin(known.superseded))
    if known.repaired:
        rows = rows.where((F.col("validity") == VALID) | ~F.col("attempt").isin(known.repaired))
    return rows


def read_store(
    spark: SparkSession, store_dir: str, name: str, batch_id: str | None = None, keep_month: bool = False
) -> DataFrame:
    """The valid rows of ``name`` (all batches, or one), in typed layout.

    With ``keep_month`` the ``month`` partition column stays, so that period
    filters prune partitions.
    """
    rows = _stored(spark, store_dir, name, batch_id).where(F.col("validity") == VALID)
    return rows.select(*dataset(name).typed_columns, *(["month"] if keep_month else []))


def read_store_bundle(spark: SparkSession, store_dir: str, names, batch_id: str | None = None) -> dict[str, DataFrame]:
    """Stored typed tables keyed by dataset, with ``month`` kept for partition pruning.

    This is the input to use at scale: the text is already typed, and period
    filters on the time axis skip the months outside the period.
    """
    return {n: read_store(spark, store_dir, n, batch_id, keep_month=True) for n in names}


def land_exports(
    spark: SparkSession, raw: Mapping[str, DataFrame], store_dir: str, batch_id: str
) -> DataFrame:
    """Type raw exports and store them; return rows and dated rows per (dataset, team).

    Every input row is stored once, repeated and undated rows included. The
    counts are read back from what was stored.
    """
    write_batch({name: type_records(name, df) for name, df in raw.items()}, store_dir, batch_id)
    stored = {name: read_store(spark, store_dir, name, batch_id) for name in raw}
    return ingested_counts(stored).select("dataset", "team_id", "rows", "dated_rows")


def append_records(
    spark: SparkSession, typed: Mapping[str, DataFrame], store_dir: str, batch_id: str
) -> DataFrame:
    """Validate typed rows; store the valid ones and quarantine the rest.

    Valid rows are appended without deduplication. Rejected rows keep their
    ``violations``, and their ``cells`` where the input has them, so that they
    can be repaired. Returns appended and rejected rows per (dataset, team), read
    back from the store.
    """
    write_batch({name: validate_records(name, df) for name, df in typed.items()}, store_dir, batch_id)
    parts = [_stored(spark, store_dir, name, batch_id).select(F.lit(name).alias("dataset"), "team_id", "validity") for name in typed]
    return union_all(parts).groupBy("dataset", "team_id").agg(
        F.count_if(F.col("validity") == VALID).alias("appended"), F.count_if(F.col("validity") == REJECTED).alias("rejected")
    )


def repair_rejected(spark: SparkSession, store_dir: str, names: Iterable[str] = ACTIVITY_DATASETS) -> DataFrame:
    """Move quarantined rows that ``respelled`` cells make valid into the stored tables.

    The other rows stay in quarantine with their original cells and what they
    still violate. Both kinds are written first and change places in one step,
    so a run that stops halfway moves nothing and a rerun moves each row once.
    Rows stored without their cells stay. Two repairs of a store must not overlap.
    Returns ``dataset, team_id, rejected, repaired, remaining``.
    """
    batch, attempt = f"repair-{uuid.uuid4().hex}", uuid.uuid4().hex
    parts, entries = [], []
    for name in names:
        rows = _stored(spark, store_dir, name).where(F.col("validity") == REJECTED).withColumn("origin", F.coalesce("origin", "attempt"))
        sources = [r.attempt for r in rows.select("attempt").distinct().collect()]
        if not sources:
            continue
        fields = dataset(name).raw_struct.fields
        raw = rows.where("cells is not null").select(
            "cells", "origin", *[F.col("cells")[f.name].alias(f.name) if f.dataType == StringType() else F.col(f.name) for f in fields]
        )
        again = validate_records(name, TYPERS[name](respelled(name, raw), F.col("cells"), F.col("origin")))
        columns = [*dataset(name).typed_columns, "violations", "cells", "origin"]
        checked = again.select(*columns).unionByName(rows.where("cells is null").select(*columns))
        path = f"{store_dir}/{name}/batch={batch}/attempt={attempt}"
        _placed(name, checked).hint("rebalance", "validity", "month").write.partitionBy("validity", "month").parquet(path)
        moved = spark.read.schema("team_id bigint, validity string").parquet(path).select(F.lit(name).alias("dataset"), "team_id", "validity")
        parts.append(moved)
        if not moved.where(F.col("validity") == VALID).isEmpty():
            entries.append((name, batch, attempt, 1, None, sources))
    if entries:
        _publish(spark, store_dir, entries)
    if not parts:
        return spark.createDataFrame([], "dataset string, team_id bigint, rejected bigint, repaired bigint, remaining bigint")
    return union_all(parts).groupBy("dataset", "team_id").agg(
        F.count("*").alias("rejected"),
        F.count_if(F.col("validity") == VALID).alias("repaired"),
        F.count_if(F.col("validity") == REJECTED).alias("remaining"),
    )


def compact(spark: SparkSession, store_dir: str, names: Iterable[str] = ALL_ACTIVITY_DATASETS, file_bytes: int = FILE_BYTES) -> None:
    """Merge the files of each month into as few as ``file_bytes`` allows, without changing any row.

    The merged files replace the attempts that were current at the start, in one
    step. Readers see the rows in the old or in the new files, batches that
    land meanwhile are kept, and a batch that is sent again later still replaces
    its own rows. A run that stops halfway changes nothing. Old files stay until
    the owner of the store removes them.
    """
    batch, attempt = f"compacted-{uuid.uuid4().hex}", uuid.uuid4().hex
    entries = []
    for name in names:
        replaced = list(_snapshot(spark, store_dir, name).current.values())
        if len(replaced) < 2:
            continue
        rows = _stored(spark, store_dir, name).where(F.col("attempt").isin(replaced))
        files = rows.select("validity", "month", "_metadata.file_path", "_metadata.file_size").distinct()
        parts = F.greatest(F.lit(1), F.ceil(F.sum("file_size") / file_bytes)).cast("int")
        # One row for each month of the calendar that the table knows.
        sizes = F.broadcast(files.groupBy(F.col("validity").alias("_of"), F.col("month").alias("_in")).agg(parts.alias("_parts")))
        dealt = rows.withColumn("origin", F.coalesce("origin", "attempt")).join(
            sizes, (F.col("validity") == F.col("_of")) & F.col("month").eqNullSafe(F.col("_in"))
        )
        dealt = dealt.withColumn("_part", F.floor(F.rand(5) * F.col("_parts")).cast("int")).repartition("validity", "month", "_part")
        path = f"{store_dir}/{name}/batch={batch}/attempt={attempt}"
        _placed(name, dealt).write.partitionBy("validity", "month").parquet(path)
        entries.append((name, batch, attempt, 1, replaced, None))
    if entries:
        _publish(spark, store_dir, entries)


def stored_months(spark: SparkSession, store_dir: str, names: Iterable[str] = ALL_ACTIVITY_DATASETS) -> DataFrame:
    """``dataset, month, rows, last_loaded_at, files`` of the valid rows; the month of undated rows is 'undated'."""
    parts = [
        _stored(spark, store_dir, name)
        .where(F.col("validity") == VALID)
        .select(F.lit(name).alias("dataset"), F.coalesce("month", F.lit("undated")).alias("month"), "loaded_at", F.col("_metadata.file_path").alias("file"))
        for name in names
        if _snapshot(spark, store_dir, name).current
    ]
    if not parts:
        return spark.createDataFrame([], "dataset string, month string, rows bigint, last_loaded_at timestamp, files bigint")
    by_file = union_all(parts).groupBy("dataset", "month", "file").agg(F.count("*").alias("rows"), F.max("loaded_at").alias("last"))
    return by_file.groupBy("dataset", "month").agg(
        F.sum("rows").alias("rows"), F.max("last").alias("last_loaded_at"), F.count("*").alias("files")
    )


def write_result(df: DataFrame, store_dir: str, table: str) -> None:
    """Store a result table in place of its last version; readers see one version or the other."""
    spark = df.sparkSession
    version, _ = _snapshot(spark, store_dir, f"_results/{table}").last.get("all", (0, ""))
    attempt = uuid.uuid4().hex
    df.write.parquet(f"{store_dir}/_results/{table}/attempt={attempt}")
    _publish(spark, store_dir, [(f"_results/{table}", "all", attempt, version + 1, None, None)])


def read_result(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """The last version of a result table; raises if there is none."""
    last = _snapshot(spark, store_dir, f"_results/{table}").last
    if not last:
        raise ValueError(f"the store has no result table {table!r}")
    return spark.read.parquet(f"{store_dir}/_results/{table}/attempt={last['all'][1]}")


def read_quarantine(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """The rejected rows of ``name`` in typed layout, with their ``violations`` and ``batch``."""
    rows = _stored(spark, store_dir, name).where(F.col("validity") == REJECTED)
    return rows.select(*dataset(name).typed_columns, "violations", "batch")


def write_sheet_csv(df: DataFrame, path: str) -> None:
    """CSV in the sheet layout: header, doubled quotes, spaces and '' preserved. ``path`` must be new."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_csv(spark: SparkSession, name: str, typed: DataFrame, path: str) -> DataFrame:
    """Encode typed rows to the sheet layout, write them as CSV and read them back.

    The returned DataFrame is read from the written files with every sheet
    column as text, so it shows exactly what a reader of the export gets.
    """
    encoded = encode_records(name, typed)
    write_sheet_csv(encoded, path)
    schema = ", ".join(
        f"`{f.name}` {'bigint' if f.name == 'team_id' else 'string'}" for f in encoded.schema.fields
    )
    return read_sheet_csv(spark, path, schema)
