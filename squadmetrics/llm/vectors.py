"""What the operators on embeddings share: which vectors count, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, id: str, vector: str) -> tuple[DataFrame, int, int]:
    """``id, vector`` of the rows that can be compared, how many they are, and their dimension.

    Left out are vectors that are null, all zero or empty, that hold a null or
    non-finite component, or whose dimension is not the table's commonest.
    """
    rows = table.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return rows, 0, 0
    return rows.where(F.size("vector") == sizes["n"]), sizes["count"], sizes["n"]


def matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaling by the largest component first keeps extreme ones finite."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))
