"""How the mix of rules changes over time: shifts in a plan's categories, usual successions of rule
types, and stored sketches that count regulations over any mix of plans, sectors and weeks."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ID = "regulation_id"


def best_runs(counts: np.ndarray, shift_cost: float) -> list[tuple[int, int]]:
    """Splits consecutive weeks (rows: weeks, columns: categories) into the runs of least total cost.

    A run costs the sum over its categories of n(c) * ln(n / n(c)), every run after the first
    `shift_cost` more. All splits are considered: the best one up to a week follows from the best ones
    up to every earlier week.
    """
    summed = np.vstack([np.zeros(counts.shape[1]), np.cumsum(counts, axis=0)])

    def x_log_x(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    least, began = np.full(len(summed), -shift_cost), np.zeros(len(summed), int)
    for end in range(1, len(summed)):
        inside = summed[end] - summed[:end]
        costs = least[:end] + shift_cost + x_log_x(inside.sum(axis=1)) - x_log_x(inside).sum(axis=1)
        began[end] = np.argmin(costs)
        least[end] = costs[began[end]]
    runs, end = [], len(counts)
    while end:
        runs.append((int(began[end]), end))
        end = began[end]
    return runs[::-1]


def _shifts(table: pa.Table) -> pa.Table:
    """The runs of one plan's weekly counts, with the categories of each."""
    weeks, week = np.unique(table.column("week").to_numpy(), return_inverse=True)
    names = table.column("management_category").unique().to_pylist()
    counts = np.zeros((len(weeks), len(names)))
    counts[week, [names.index(c) for c in table.column("management_category").to_pylist()]] = table.column("regulations").to_numpy()
    plan = table.column("fmp")[0].as_py()
    rows = []
    for a, b in best_runs(counts, (len(names) + 1) / 2 * float(np.log(counts.sum()))):
        total = counts[a:b].sum(axis=0)
        rows += [(plan, weeks[a].item(), weeks[b - 1].item(), name, int(n), n / total.sum()) for name, n in zip(names, total, strict=True) if n]
    types = [pa.string(), pa.date32(), pa.date32(), pa.string(), pa.int64(), pa.float64()]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                ["fmp", "first_week", "last_week", "management_category", "regulations", "share"])


def share_change_points(history: DataFrame) -> DataFrame:
    """Weeks in which the mix of categories among a plan's new regulations shifts.

    Takes the merged history. A regulation counts in the week (named by its Monday) of its start date.
    Each plan's weeks are split by `best_runs`; a shift costs (K + 1) / 2 * ln N for K categories and N
    regulations. Rows are summed per week first, so a plan gives a task one row per week and category.
    Returns fmp, first_week, last_week, management_category, regulations and share within the run.
    """
    new = history.select("fmp", ID, "management_category", "start_date").dropna().distinct()
    weekly = new.groupBy("fmp", F.trunc("start_date", "week").alias("week"), "management_category").agg(F.count("*").alias("regulations"))
    return weekly.groupBy("fmp").applyInArrow(
        _shifts, "fmp string, first_week date, last_week date, management_category string, regulations long, share double")


def rule_type_sequences(history: DataFrame, least_clusters: int = 10, least_share: float = 0.01) -> DataFrame:
    """Rule types that usually follow each other within a cluster of related regulations.

    Takes the merged history. A cluster contains a sequence if it has regulations of these types in this
    order, each starting later than the one before; others may lie between them. Returns every sequence of
    two or more types that at least `least_clusters` and `least_share` of all clusters contain: sequence
    (types joined by ' > '), length, clusters and share.
    """
    rows = history.where(F.col(ID).isNotNull()).select("cluster", "management_type_use", "start_date").dropna()
    days = rows.groupBy("cluster", "start_date").agg(F.sort_array(F.collect_set("management_type_use")).alias("types"))
    # one entry per day, so a cluster's list is bounded by the days and types that exist
    clusters = days.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("start_date", "types"))).alias("days")).select(
        F.col("days.types").alias("sequence")).checkpoint()
    total = clusters.count()
    least = max(least_clusters, ceil(least_share * total - 1e-9))
    found = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(total, 1)), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(clusters)
    found = found.where((F.size("sequence") > 1) & F.forall("sequence", lambda types: F.size(types) == 1) & (F.col("freq") >= least))
    return found.select(F.array_join(F.flatten("sequence"), " > ").alias("sequence"), F.size("sequence").alias("length"),
                        F.col("freq").alias("clusters"), (F.col("freq") / F.lit(total)).alias("share"))


# Hash values that a sketch keeps, as a power of two: counts are within about 2 % in 95 of 100 cases.
SKETCH_SIZE = 13
WINDOW_DAYS = 91
MICROS_PER_DAY = 86_400_000_000


def write_share_sketches(history: DataFrame, path: str) -> None:
    """Stores one sketch of the distinct regulations per plan, sector and export."""
    history.where(F.col(ID).isNotNull()).groupBy("fmp", "sector_use", "exported_at").agg(
        F.theta_sketch_agg(ID, SKETCH_SIZE).alias("sketch")).write.parquet(path)


def read_share_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def recent_regulations(sketches: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Estimated distinct regulations per plan in the `days` up to each export, and how many of them the
    same time before lacks, from stored sketches alone.

    Sketches of all sectors, or of those that `sketches` was filtered to, are united, so a regulation in
    several sectors, files or versions counts once. Returns fmp, exported_at, regulations, newly_exported.
    """
    per_export = sketches.groupBy("fmp", "exported_at").agg(F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch")).withColumn(
        "time", F.unix_micros("exported_at"))
    span, by_time = days * MICROS_PER_DAY, Window.partitionBy("fmp").orderBy("time")
    united = per_export.select("fmp", "exported_at",
                               F.theta_union_agg("sketch", SKETCH_SIZE).over(by_time.rangeBetween(1 - span, 0)).alias("now"),
                               F.theta_union_agg("sketch", SKETCH_SIZE).over(by_time.rangeBetween(1 - 2 * span, -span)).alias("before"))
    return united.select("fmp", "exported_at", F.theta_sketch_estimate("now").alias("regulations"),
                         F.theta_sketch_estimate(F.theta_difference("now", "before")).alias("newly_exported"))
