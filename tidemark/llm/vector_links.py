"""Near-duplicate embeddings: every pair with a cosine of at least a threshold, without pair lists.

Unit vectors within a squared distance D of each other lie within D / n in at least one of n
blocks of their rotated coordinates. Each block is joined on its own over strips of its leading
coordinate; what meets within the block's budget is checked on the whole vectors. Tasks return
link counts and one link per vector to the group found, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import connected_components
from tidemark.llm.storage import written
from tidemark.llm.vectors import matrix, sample, unit, usable

BLOCK_DIMENSIONS = 8
SAMPLE_ROWS = 10_000
# A strip of more rows is cut into parts that all meet, and each row goes to as many tasks as there are parts.
PART_ROWS = 65_536
ROWS_AT_ONCE = 128


def _rotation(rows: np.ndarray) -> np.ndarray:
    """Principal axes of a sample, dealt so that every block leads with a wide one."""
    size = rows.shape[1]
    axes = np.linalg.eigh(np.cov(rows.T) if len(rows) > 1 else np.eye(size))[1][:, ::-1] if size > 1 else np.eye(1)
    n = -(-size // BLOCK_DIMENSIONS)
    return axes[:, np.concatenate([np.arange(b, size, n) for b in range(n)])]


def _bounds(size: int) -> np.ndarray:
    n = -(-size // BLOCK_DIMENSIONS)
    return np.concatenate([[0], np.cumsum([len(range(b, size, n)) for b in range(n)])])


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of a[i] and b[i]; labels are the smallest row of each group."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == low).all() and (labels[b] == low).all():
            return
        for side in (labels[a], labels[b]):
            np.minimum.at(labels, side, low)
        while not (labels[labels] == labels).all():
            labels[:] = labels[labels]


def _meetings(guest: np.ndarray, part: np.ndarray, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Rows to compare with other rows, a few at a time, so that each pair with one at home meets once.

    In a task of one part, the last value is true: a row then meets only the rows after it.
    """
    home, away = np.flatnonzero(~guest), np.flatnonzero(guest)
    if low == high:
        order = np.concatenate([home, away])
        for begin in range(0, len(home), ROWS_AT_ONCE):
            yield home[begin:begin + ROWS_AT_ONCE], order[begin:], True
        return
    for rows, others in ((home[part[home] == low], np.flatnonzero(part == high)), (away[part[away] == low], home[part[home] == high])):
        for begin in range(0, len(rows) if len(others) else 0, ROWS_AT_ONCE):
            yield rows[begin:begin + ROWS_AT_ONCE], others, False


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links all vectors whose cosine is `cosine` or more, and groups them.

    `vectors` needs vec_id (long) and embedding (array of numbers). Returns one row per input row:
    vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable) and
    kept (whether it is that one). Vectors without a direction (see `usable`) link with nothing.
    Equal vectors are compared once. An empty table gives no rows.
    """
    # single-precision vectors are exchanged as such, which loses nothing; every comparison is in double precision
    stored = "float" if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "double"
    valid = usable(vectors).withColumn("embedding", F.col("embedding").cast(f"array<{stored}>"))
    members = written(valid.dropDuplicates(["vec_id"]), "vectors")
    classes = written(members.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    rows = sample(classes.select(F.col("first").alias("vec_id"), "embedding"), SAMPLE_ROWS)
    rotation, bounds = _rotation(rows), _bounds(rows.shape[1])
    budgets = (2 - 2 * cosine) * np.diff(bounds) / bounds[-1] * (1 + 1e-9)
    widths = np.sqrt(budgets)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector for every block: in its own strip, and as a guest in the one below.

        A strip is as wide as the block's reach, so what a vector can meet is in these two.
        """
        for batch in batches:
            turned = unit(matrix(batch.column("embedding"))) @ rotation
            for block, width in enumerate(widths):
                strip = np.floor(turned[:, bounds[block]] / width).astype(np.int64)
                for guest in (False, True):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(strip), block, np.int32)), pa.array(strip - guest),
                         pa.array(np.full(len(strip), guest)), *(batch.column(c) for c in ("first", "copies", "embedding"))],
                        ["block", "strip", "guest", "first", "copies", "embedding"])

    spread = classes.mapInArrow(dealt, f"block int, strip long, guest boolean, first long, copies long, embedding array<{stored}>")
    # strips and blocks are few: their number depends on the threshold, not on the rows
    sizes = spread.groupBy("block", "strip").count().withColumn("parts", F.ceil(F.col("count") / PART_ROWS)).select("block", "strip", "parts")
    split = (spread.join(F.broadcast(sizes), ["block", "strip"])
             .withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))

    def compared(table: pa.Table) -> pa.Table:
        block, low, high = (table.column(c)[0].as_py() for c in ("block", "low", "high"))
        ids, copies, guest, part = (table.column(c).to_numpy() for c in ("first", "copies", "guest", "part"))
        full = unit(matrix(table.column("embedding")))
        turned = full @ rotation
        own = turned[:, bounds[block]:bounds[block + 1]].astype(np.float32)
        squares = (own * own).sum(axis=1, keepdims=True)
        # |x - y|^2 <= budget is 2xy - |y|^2 >= |x|^2 - budget: one product and one comparison
        left, right = np.hstack([2 * own, np.ones_like(squares)]), np.hstack([own, -squares])
        least = squares - np.float32(budgets[block] + 1e-5)
        labels, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for rows, others, ordered in _meetings(guest, part, low, high):
            a, b = np.divmod(np.flatnonzero(left[rows] @ right[others].T >= least[rows]), len(others))
            if ordered:
                a, b = a[a < b], b[a < b]
            a, b = rows[a], others[b]
            for some in np.array_split(np.arange(len(a)), len(a) // 100_000 + 1):
                x, y = a[some], b[some]
                found = (full[x] * full[y]).sum(axis=1) >= cosine
                x, y = x[found], y[found]
                apart = np.add.reduceat((turned[x] - turned[y]) ** 2, bounds[:-1], axis=1) <= budgets
                mine = apart.argmax(axis=1) == block  # the first block within budget owns the pair
                x, y = x[mine], y[mine]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                _merge(labels, x, y)
        linked = np.flatnonzero(links)
        return pa.table({"first": ids[linked], "links": links[linked], "other": ids[labels[linked]]})

    found = written(split.select("block", "strip", "low", "high", "part", "guest", "first", "copies", "embedding")
                    .groupBy("block", "strip", "low", "high").applyInArrow(compared, "first long, links long, other long"), "vector-links")
    groups = written(connected_components(found.select("first", "other")), "vector-groups")
    linked = (classes.join(found.groupBy("first").agg(F.sum("links").alias("links")), "first", "left")
              .join(groups.withColumnRenamed("id", "first"), "first", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "first").alias("component_id")))
    placed = members.join(written(linked, "linked-classes"), "embedding").select("vec_id", "n_links", "component_id")
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(placed, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
