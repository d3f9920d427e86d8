"""Reading raw exports and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadmetrics.sources.schemas import ALL_ACTIVITY_DATASETS, dataset
from squadmetrics.sources.typing import type_records


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw export of dataset ``name`` from ``folder`` with its fixed schema.

    Parquet exports are read as ``<folder>/<sheet>.parquet``, a file or a folder
    of files; CSV exports as a folder ``<folder>/<sheet>`` of files with a header
    row, where text may span lines and quotes are doubled. Files may come from
    several versions of a sheet: a column that one of them lacks is null in its
    rows. A missing key column raises.
    """
    ds = dataset(name)
    if fmt == "parquet":
        path = f"{folder}/{ds.sheet}.parquet"
        present = spark.read.parquet(path).columns
        for key in REQUIRED_COLUMNS:
            if key in ds.raw_struct.fieldNames() and key not in present:
                raise ValueError(f"export of {name!r} lacks the key column {key!r}")
        return spark.read.schema(ds.raw_schema).parquet(path)
    if fmt == "csv":
        return read_sheet_csv(spark, f"{folder}/{ds.sheet}", ds.raw_schema)
    raise ValueError(f"unsupported export format {fmt!r}")


# Timestamps in CSV files carry microseconds and an offset, so landing times survive a round trip.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# Columns every export must carry; any other sheet column may be missing.
REQUIRED_COLUMNS = ("team_id", "row_id", "question_id")


def read_sheet_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """CSV in the sheet layout: header row, quoted multi-line text, '' kept as ''."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def load_records(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read and type the export of dataset ``name``."""
    return type_records(name, read_raw(spark, folder, name, fmt))


def load_bundle(
    spark: SparkSession, folder: str, names=ALL_ACTIVITY_DATASETS, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Typed tables of several datasets, keyed by dataset name."""
    return {n: load_records(spark, folder, n, fmt) for n in names}
