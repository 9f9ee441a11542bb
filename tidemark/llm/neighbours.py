"""Approximate nearest neighbours by cosine over balanced posting lists.

Vectors belong to the lists of their nearest centroids; one near a border is in several lists. A
query finds its centroids in a small graph and reads the lists whose centroids are not much
farther than the nearest. Long lists and their queries are split into parts, so that no task holds all of
either. Queries whose lists hold too few vectors are compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import written
from tidemark.llm.vectors import matrix, sample, unit, usable

SAMPLE_ROWS = 16_384
LIST_ROWS, MOST_LISTS = 256, 2_048
PART_ROWS = 4_096
COPIES, BORDER = 3, 1.05
READ = 1.3
LINKS, ENTRIES = 16, 8
QUERY_ROWS = 1_024


def centroids(rows: np.ndarray, n: int) -> np.ndarray:
    """Unit centroids of a sample by k-means that charges a list for being longer than the mean."""
    draw = np.random.default_rng(0)
    found = rows[draw.choice(len(rows), n, replace=False)]
    sizes = np.full(n, len(rows) / n)
    for _ in range(10):
        nearest = (rows @ found.T - 0.02 * sizes * n / len(rows)).argmax(axis=1)
        sizes = np.bincount(nearest, minlength=n).astype(float)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        empty = ~sums.any(axis=1)
        sums[empty] = rows[draw.choice(len(rows), int(empty.sum()))]
        found = unit(sums)
    return found


class CentroidGraph:
    """Centroids linked to their nearest ones and to a few random ones, searched best first."""

    def __init__(self, found: np.ndarray) -> None:
        self.centroids = found
        n, draw = len(found), np.random.default_rng(0)
        near = np.argsort(-(found @ found.T), axis=1, kind="stable")[:, :LINKS]
        self.links = np.concatenate([near, draw.integers(0, n, (n, 4))], axis=1)
        self.entries = draw.choice(n, min(n, ENTRIES), replace=False)

    def search(self, rows: np.ndarray, ratio: float) -> np.ndarray:
        """Distance of each row to each centroid that lies within `ratio` of its nearest; inf for others.

        All rows walk the graph together: each expands its nearest open centroid until that one
        is out of reach.
        """
        everyone = np.arange(len(rows))
        distances = np.full((len(rows), len(self.centroids)), np.inf)
        closed = np.zeros(distances.shape, bool)
        distances[:, self.entries] = self._apart(rows, np.broadcast_to(self.entries, (len(rows), len(self.entries))))
        active = everyone
        while len(active):
            open_ = np.where(closed[active], np.inf, distances[active])
            best = open_.argmin(axis=1)
            going = open_[np.arange(len(active)), best] <= np.maximum(ratio, 1.1) * distances[active].min(axis=1)
            active, best = active[going], best[going]
            if not len(active):
                break
            closed[active, best] = True
            reached = self.links[best]
            distances[active[:, None], reached] = self._apart(rows[active], reached)
        distances[distances > ratio * distances.min(axis=1, keepdims=True)] = np.inf
        return distances

    def _apart(self, rows: np.ndarray, reached: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * np.einsum("nd,nkd->nk", rows, self.centroids[reached]), 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors of largest cosine found for every query, the query itself left out.

    `vectors` needs vec_id (unique long) and embedding (array of numbers); `is_query` selects the
    queries among its rows. Returns query_id, rank (from 1), vec_id and score (the cosine in
    double precision), nearest first and ties by vec_id. Vectors without a direction (see
    `usable`) take no part; a query gets fewer than k rows only if there are fewer other vectors.
    Centroids come from at most SAMPLE_ROWS vectors; all vectors are indexed.
    """
    valid = usable(vectors).dropDuplicates(["vec_id"])
    valid = written(valid, "vectors")
    total = valid.count()
    if not total:
        return valid.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = sample(valid, SAMPLE_ROWS)
    graph = CentroidGraph(centroids(rows, int(np.clip(total // LIST_ROWS, 1, min(MOST_LISTS, len(rows))))))

    def listed(rows: DataFrame, ratio: float, most: int) -> DataFrame:
        """Every row once for each list within `ratio` of its nearest, in the `most` nearest of them."""
        def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distances = graph.search(unit(matrix(batch.column("embedding"))), ratio)
                order = np.argsort(distances, axis=1, kind="stable")[:, :most]
                row, rank = np.nonzero(np.isfinite(np.take_along_axis(distances, order, 1)))
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(order[row, rank]), taken.column("vec_id"), taken.column("embedding")],
                                                 ["list", "vec_id", "embedding"])

        return rows.mapInArrow(lists, "list long, vec_id long, embedding array<double>")

    def parts(rows: DataFrame) -> Column:
        """Into how many parts of about PART_ROWS a list's rows are split; there are at most MOST_LISTS lists."""
        sizes = np.ones(len(graph.centroids), np.int64)
        for row in rows.groupBy("list").count().collect():
            sizes[row["list"]] = -(-row["count"] // PART_ROWS)
        return F.element_at(F.array([F.lit(int(n)) for n in sizes]), (F.col("list") + 1).cast("int"))

    # every part of a list's queries meets every part of its vectors, each pair of parts in a group of its own
    postings = written(listed(valid, BORDER, COPIES), "postings")
    queries = written(listed(valid.where(is_query), READ, len(graph.centroids)), "queries")
    stored_parts, query_parts = parts(postings), parts(queries)
    stored = postings.select("*", F.pmod(F.xxhash64("vec_id"), stored_parts).cast("int").alias("part"),
                             F.explode(F.sequence(F.lit(0), query_parts - 1)).alias("query_part"))
    queries = queries.select("*", F.explode(F.sequence(F.lit(0), stored_parts - 1)).alias("part"),
                             F.pmod(F.xxhash64("vec_id"), query_parts).cast("int").alias("query_part"))

    def scored(queries: pa.Table, stored: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and stored.num_rows:
            asked_ids, ids = queries.column("vec_id").to_numpy(), stored.column("vec_id").to_numpy()
            left, right = matrix(queries.column("embedding")), matrix(stored.column("embedding"))
            left, right = unit(left), unit(right)
            for query_id, query, scores in zip(asked_ids, left, left @ right.T, strict=True):
                scores[ids == query_id] = -np.inf
                least = np.partition(scores, -min(k, len(scores)))[-min(k, len(scores))]
                near = np.flatnonzero((scores >= least - 1e-9) & (ids != query_id))
                exact = (right[near] * query).sum(axis=1)
                order = np.lexsort((ids[near], -exact))[:k]
                out["query_id"] += [query_id] * len(order)
                out["vec_id"] += ids[near][order].tolist()
                out["score"] += exact[order].tolist()
        return pa.table([pa.array(out["query_id"], pa.int64()), pa.array(out["vec_id"], pa.int64()), pa.array(out["score"], pa.float64())], names=list(out))

    found = queries.groupBy("list", "part", "query_part").cogroup(stored.groupBy("list", "part", "query_part")).applyInArrow(
        scored, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"])
    found = written(_ranked(found, k), "neighbours")
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = written(valid.where(is_query).join(complete, "vec_id", "left_anti"), "short-queries")
    blocks = -(-short.count() // QUERY_ROWS)
    for block in range(blocks):
        queries = short.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "embedding").toArrow()

        def everywhere(batches: Iterator[pa.RecordBatch], queries: pa.Table = queries) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from scored(queries, pa.Table.from_batches([batch])).to_batches()

        more = valid.select("vec_id", "embedding").mapInArrow(everywhere, "query_id long, vec_id long, score double")
        found = found.union(written(_ranked(more, k), "more-neighbours"))
    if blocks:
        found = _ranked(found.select("query_id", "vec_id", "score").dropDuplicates(["query_id", "vec_id"]), k)
    return found


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query, with their ranks."""
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
