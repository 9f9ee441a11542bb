"""Packs token sequences into as few training sequences of fixed length as it can.

Only the histogram of piece lengths reaches the Spark driver, at most one count per length. A
configuration says how many pieces of each length share a sequence. The linear program over
configurations is solved by multiplicative weights, whose pricing step is a knapsack solved by
dynamic programming, and its solution is rounded down; what rounding leaves is packed by best fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import written

ROUNDS = 2000
PRICED_AT_ONCE = 48
STEP = 0.08
RANK_GROUP_ROWS = 1_000_000


def _knapsack(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The length to add last in the most valuable filling of each space up to `capacity`; 0 if none."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(int(lengths[0]), capacity + 1):
        n = fitting[space]
        values = best[space - lengths[:n]] + prices[:n]
        k = int(values.argmax())
        best[space], last[space] = values[k], lengths[k]
    return last


def _fractions(counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Configurations and how often each is used, by multiplicative weights on uncovered lengths."""
    lengths = np.flatnonzero(counts)
    need, covered = counts[lengths].astype(float), np.zeros(len(lengths))
    index = np.zeros(capacity + 1, np.int64)
    index[lengths] = np.arange(len(lengths))
    used: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        share = covered / need
        if share.min() >= 1:
            break
        last = _knapsack(lengths * np.exp(-share), lengths, capacity)
        for k in np.argsort(share, kind="stable")[:PRICED_AT_ONCE]:
            if covered[k] >= need[k]:
                break
            content, space = [int(lengths[k])], capacity - int(lengths[k])
            while last[space]:
                content.append(int(last[space]))
                space -= content[-1]
            parts, times = np.unique(index[content], return_counts=True)
            amount = STEP * (need[parts] / times).min()
            key = tuple(sorted(content, reverse=True))
            used[key] = used.get(key, 0.0) + amount
            covered[parts] += amount * times
    scale = np.minimum(1.0, need / np.maximum(covered, 1e-300))
    return {key: amount * scale[index[list(key)]].min() for key, amount in used.items()}


def _best_fit(counts: np.ndarray, capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Fills each sequence with the longest piece left, then with the longest that still fit."""
    left = counts.copy()
    while left.any():
        content, taken, space = [], {}, capacity
        while True:
            fitting = np.flatnonzero(left[:space + 1])
            fitting = next((int(x) for x in fitting[::-1] if left[x] > taken.get(int(x), 0)), 0)
            if not fitting:
                break
            content.append(fitting)
            taken[fitting] = taken.get(fitting, 0) + 1
            space -= fitting
        times = min(int(left[x]) // n for x, n in taken.items())
        for x, n in taken.items():
            left[x] -= n * times
        yield tuple(content), times


def configurations(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of sequences and how many sequences have them; they hold every counted piece once.

    `counts[n]` is the number of pieces of length n, for n from 1 to `capacity`.
    """
    left, out = counts.astype(np.int64).copy(), []
    left[0] = 0
    if left[capacity]:
        out.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    if left.any():
        solution = _fractions(left, capacity)
        # poorer configurations than the average are left to best fit, which may fill them better
        filled = sum(sum(key) * amount for key, amount in solution.items()) / sum(solution.values())
        for key, amount in solution.items():
            if amount >= 1 and sum(key) >= filled:
                np.subtract.at(left, list(key), int(amount))
                out.append((key, int(amount)))
    return out + list(_best_fit(left, capacity))


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Adds sequence_id and offset (both long) to `pieces`, so that no sequence exceeds `capacity`.

    `pieces` needs a column length (1 to `capacity`); it is read several times, so pass a written
    table. `order` names columns that tell pieces apart; rows equal in them all still get places
    of their own. Pieces fill a sequence from offset 0 without gaps. An empty table gives no rows.
    """
    histogram = pieces.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]
    lengths, ranks, sequences, offsets = [], [], [], []
    placed, sequence = np.zeros(capacity + 1, np.int64), 0
    for content, times in configurations(counts, capacity):
        offset = 0
        for length in content:
            lengths.append(length)
            ranks.append(placed[length])
            sequences.append(sequence)
            offsets.append(offset)
            placed[length] += times
            offset += length
        sequence += times
    lengths, ranks, sequences, offsets = (np.array(x, np.int64) for x in (lengths, ranks, sequences, offsets))
    by_length = np.lexsort((ranks, lengths))
    span = int(counts.max()) + 1
    starts = (lengths * span + ranks)[by_length]
    ranks, sequences, offsets = ranks[by_length], sequences[by_length], offsets[by_length]

    # only these two columns go through Python: pieces may carry their ids, which are large
    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(starts, length * span + rank, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    ranked = _ranked(pieces, int(counts.sum()), order)
    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.sequence_id", "place.offset")


def _ranked(pieces: DataFrame, total: int, order: list[str]) -> DataFrame:
    """Numbers the pieces of each length from 0, in groups, so that a frequent length is split."""
    groups = max(64, total // RANK_GROUP_ROWS)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = dealt.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = written(sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")), "ranks")
    inside = Window.partitionBy("length", "part").orderBy(*order)
    return (dealt.withColumn("rank", F.row_number().over(inside) - 1).join(firsts, ["length", "part"])
            .withColumn("rank", F.col("rank") + F.col("first")).select(*pieces.columns, "rank"))
