"""Shared helpers for tables of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import small_hashes


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id (long) and embedding (array of double) of rows that have a direction.

    Null, empty and zero vectors, vectors with null or non-finite components, null ids and vectors
    of another length than most are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    found = found.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = found.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("embedding") == (length["length"] if length else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per list of a list column; all lists have one length and no nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, also where squares would overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """Unit vectors of the `rows` rows with the smallest hashes of their ids."""
    found = small_hashes(vectors, F.xxhash64("vec_id"), rows).orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("embedding").toArrow()
    return unit(matrix(found.column("embedding"))) if found.num_rows else np.zeros((0, 1))
