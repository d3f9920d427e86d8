"""Threshold alerts raised by the summary report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.operators.aggregates import backlog_readiness, improvement_kpis
from squadmetrics.operators.grouping import TEAM, By, as_by

LOW_APPLICATION = "low_application"
LOW_PRIORITIZATION = "low_prioritization"

# An alert fires below this share of applied improvements, or percentage of stories with a priority.
LEAST_APPLIED = 0.5
LEAST_PRIORITIZED_PCT = 80.0


def alert_low_application(improvements: DataFrame, by: By = TEAM, threshold: float = LEAST_APPLIED) -> DataFrame:
    """Groups where fewer than ``threshold`` of the improvements were applied (strictly)."""
    keys = as_by(by)
    kpis = improvement_kpis(improvements, keys)
    return low_application_from_kpis(kpis, keys, threshold)


def low_application_from_kpis(kpis: DataFrame, by: By = TEAM, threshold: float = LEAST_APPLIED) -> DataFrame:
    keys = as_by(by)
    fires = (F.col("total") > 0) & (F.col("applied") < F.col("total") * F.lit(float(threshold)))
    return kpis.where(fires).select(*keys, "applied", "total")


def alert_low_prioritization(reviews: DataFrame, by: By = TEAM, threshold: float = LEAST_PRIORITIZED_PCT) -> DataFrame:
    """Groups where under ``threshold`` percent of reviewed stories have a priority.

    Never fires without stories.
    """
    keys = as_by(by)
    return low_prioritization_from_readiness(backlog_readiness(reviews, keys), keys, threshold)


def low_prioritization_from_readiness(
    readiness: DataFrame, by: By = TEAM, threshold: float = LEAST_PRIORITIZED_PCT
) -> DataFrame:
    keys = as_by(by)
    fires = (F.col("stories") > 0) & (F.col("prioritized_pct") < F.lit(float(threshold)))
    return readiness.where(fires).select(*keys, "prioritized_pct")
