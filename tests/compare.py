"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("melhorias", "cerimonias_reunioes", "documentos_criterios", "demandas", "perguntas", "equipes")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str, label: str = "") -> int:
    """Same columns in the same order and the same multiset of rows."""
    cols, expected = rows_of_sql(con, sql)
    assert spark_df.columns == cols, f"{label}: columns {spark_df.columns} != {cols}"
    got = rows_of_spark(spark_df)
    ce, cg = Counter(expected), Counter(got)
    if ce != cg:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
    return len(got)
