"""Spark settings the jobs are designed for.

``recommended_conf`` lists them so a deployment can put them in its own
session configuration; ``checkpoint_dir`` reads the shared checkpoint folder
from a running session.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution (runtime broadcast choice,
# skew splitting, partition coalescing), UTC dates and a scalable state store.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it.

    Uses the SparkContext's checkpoint folder, else ``spark.checkpoint.dir``
    (which it then applies to the context). When neither is set, a session that
    runs in a single process gets a folder under its warehouse; a cluster
    raises, since a machine-local folder would not survive the loss of an
    executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and re.fullmatch(r"local(\[.*\])?", sc.master):
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return configured
