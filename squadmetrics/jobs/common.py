"""What the ready-made jobs share: the reporting period and table loading."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from squadmetrics.operators.filters import scope_dataset
from squadmetrics.session import checkpoint_dir
from squadmetrics.sources.readers import load_records
from squadmetrics.sources.schemas import ALL_ACTIVITY_DATASETS
from squadmetrics.sources.store import Store, read_store

# Reporting period of the headline jobs: two full calendar years, both ends inclusive.
REPORTING_PERIOD = (dt.date(2024, 1, 1), dt.date(2025, 12, 31))


Period = tuple[dt.date, dt.date]


def typed(spark: SparkSession, data_dir: str | Store, name: str) -> DataFrame:
    """The typed table of dataset ``name``: from the raw export in ``data_dir``, or from a ``Store``."""
    if isinstance(data_dir, Store):
        if name in ALL_ACTIVITY_DATASETS:
            return read_store(spark, data_dir.path, name, keep_month=True)
        data_dir = data_dir.exports
    return load_records(spark, data_dir, name)


def scoped(
    spark: SparkSession, data_dir: str | Store, name: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """The typed table restricted to ``period`` on its own time axis."""
    return scope_dataset(typed(spark, data_dir, name), name, *period)


def scoped_bundle(
    spark: SparkSession, data_dir: str | Store, names, period: Period = REPORTING_PERIOD
) -> dict[str, DataFrame]:
    return {n: scoped(spark, data_dir, n, period) for n in names}


def shared_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for this run under the shared checkpoint folder.

    Nothing removes it: a job that writes there leaves a full copy of its
    output, so callers that want to keep or clean it name their own folder.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/squadmetrics/{label}-{uuid.uuid4().hex}"
