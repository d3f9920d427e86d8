"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from squadmetrics.session import checkpoint_dir

# Whether Spark removes a query's shuffle files as soon as the query ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps read the files, so losing an executor never repeats the work
    before them. The folder is new for every call and is left in place: the
    returned DataFrame reads it lazily. Shuffle files of the write are of no use
    then, so Spark removes them at once and not when the driver next collects garbage.
    """
    return _written_to(_new_folder(df, label), df)


@contextmanager
def briefly_written(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``written``, but the new folder is removed at the end of the ``with`` block.

    Whatever is made of the table has to be written within the block.
    """
    path = _new_folder(df, label)
    try:
        yield _written_to(path, df)
    finally:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def _new_folder(df: DataFrame, label: str) -> str:
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _written_to(path: str, df: DataFrame) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP, "false")
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint, for small tables that a loop rewrites."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
