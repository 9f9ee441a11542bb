"""Whitening of embeddings: their leading directions, scaled so that each has variance one.

Every task reduces its centred vectors to a small triangular factor by QR steps over blocks of rows,
and factors are stacked and reduced again until one is left. It has the covariance of all rows, without
their products ever being formed, and its singular values and directions come from `bidiagonal`.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bidiagonal import leading_directions
from tidemark.llm.storage import written
from tidemark.llm.vectors import matrix

COMPONENTS = 4
STEPS_PER_UNIT = 256
# Triangular factors that one task, or the Spark driver at last, stacks and reduces.
FACTORS_PER_TASK = 32
# Share of all variance below which a direction holds rounding errors only.
NO_VARIANCE = 1e-24


def on_grid(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the vector in whole steps of 1/256, for every vector of finite numbers.

    Vectors of another length than most are left out, as they have no place among the others.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    found = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        finite & (F.size("embedding") > 0))
    length = found.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("embedding") == (length["length"] if length else 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c * STEPS_PER_UNIT)).alias("x"))


def _reduced(centre: np.ndarray):
    """The triangular factor of a task's rows, less `centre`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, len(centre)))
        for batch in batches:
            if batch.num_rows:
                factor = np.linalg.qr(np.vstack([factor, matrix(batch.column(0)) - centre]), mode="r")
        if len(factor):
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(np.arange(0, factor.size + 1, factor.shape[1], dtype=np.int32), factor.ravel())], ["row"])

    return run


def triangular_factor(rows: DataFrame, centre: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all `rows` (one column of arrays), less `centre`."""
    factors = written(rows.mapInArrow(_reduced(centre), "row array<double>"), "factors")
    most = FACTORS_PER_TASK * len(centre)
    while (count := factors.count()) > most:
        factors = written(factors.repartition(ceil(count / most)).mapInArrow(_reduced(0 * centre), "row array<double>"), "factors")
    return np.linalg.qr(matrix(factors.toArrow().column("row")), mode="r")


def _projected(sums: np.ndarray, n: int, directions: np.ndarray, scales: np.ndarray):
    """Places of each x along the scaled directions, and its exact squared distance from the mean."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            places = (x - sums / n) @ directions * scales
            apart = n * x.astype(np.int64) - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**62
            yield pa.RecordBatch.from_arrays(
                [*(c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "x"),
                 pa.ListArray.from_arrays(np.arange(0, places.size + 1, places.shape[1], dtype=np.int32), places.ravel()),
                 pa.array((apart**2).sum(axis=1), mask=~fits)],
                [*(name for name in batch.schema.names if name != "x"), "whitened", "deviation"])

    return run


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The leading components of every vector, with variance one and no correlation.

    `vectors` needs vec_id (long) and embedding (array of numbers); other columns are ignored. Vectors
    are put on a grid (see `on_grid`), and each distinct one counts once for means and variances, so
    copies have no weight.

    Returns one row per vector and component, numbered from 1 by falling variance: vec_id, component,
    n (distinct vectors), deviation (sum over the dimensions of (n * x - sum of all)**2; null past the
    range of long), whitened, explained (the component's share of all variance) and identity_error
    (largest difference between the covariance of all whitened vectors and the identity). Null vectors
    and those with null or non-finite entries have no rows; equal vectors and repeated rows have equal
    ones. Without any variance along a component, whitened is null. An empty table gives no rows.
    """
    placed = on_grid(vectors)
    fit = written(placed.select("x").distinct(), "distinct-vectors")
    # one row per dimension
    totals = fit.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum("c"), F.count("c")).orderBy("at").collect()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if not totals:
        return vectors.sparkSession.createDataFrame([], schema)
    sums, n = np.array([r[1] for r in totals], np.int64), totals[0][2]
    factor = triangular_factor(fit, sums / n)
    factor = np.vstack([factor, np.zeros((max(0, factor.shape[1] - len(factor)), factor.shape[1]))])
    squares, directions = leading_directions(factor, components)
    whole = float((factor**2).sum())
    real = squares > NO_VARIANCE * whole
    scales = np.where(real, np.sqrt(n / np.where(real, squares, 1)), np.nan)
    project = _projected(sums, n, directions, scales)

    found = fit.mapInArrow(project, "whitened array<double>, deviation long")
    pairs = [(i, j) for i in np.flatnonzero(real).tolist() for j in np.flatnonzero(real).tolist() if i <= j]
    covariance = [F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(found.agg(*covariance).first(), pairs, strict=True)), default=None) if pairs else None

    rows = placed.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, "vec_id long, whitened array<double>, deviation long")
    explained = F.array(*[F.lit(float(s / whole) if whole else None).cast("double") for s in squares])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "place")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.nanvl("place", F.lit(None).cast("double")).alias("whitened"), F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
