"""Counts of regulations over the history table, by plan, year, species, zone, sector, category,
type, status, citation volume and cluster.

All counts are of distinct non-null regulation ids, so the sector and species fan-out of the
history never inflates them. Distinct aggregates shuffle on (group, id): a plan holding a large
share of the rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID = "regulation_id"


def _regulations(cond: Column | None = None) -> Column:
    """Distinct non-null regulation ids, optionally only those of rows meeting `cond`."""
    if cond is None:
        return F.count_distinct(F.col(ID))
    return F.count_distinct(F.when(cond, F.col(ID)))


def regulations_per_year(history: DataFrame) -> DataFrame:
    """New regulations per plan and year of taking effect, with the running total over the years."""
    counts = (history.where(F.col("effective_date").isNotNull())
              .groupBy("fmp", F.year("effective_date").alias("year"))
              .agg(_regulations().alias("new_regulations")))
    w = (Window.partitionBy("fmp").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("cumulative", F.sum("new_regulations").over(w))


def top_species_per_plan(history: DataFrame, top: int = 5) -> DataFrame:
    """The `top` species names with most regulations in each plan, ties by name; a top-k report."""
    counts = (history.where(F.col("spp_name").isNotNull())
              .groupBy("fmp", "spp_name").agg(_regulations().alias("regulations")))
    w = Window.partitionBy("fmp").orderBy(F.col("regulations").desc(), F.col("spp_name").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("fmp", "rank", "spp_name", "regulations")


def species_regulation_counts(history: DataFrame) -> DataFrame:
    return history.groupBy("spp_type", "spp_name").agg(
        _regulations().alias("regulations"), F.count_distinct("fmp").alias("plans"))


def zone_regulation_counts(history: DataFrame) -> DataFrame:
    return history.groupBy("zone_use").agg(
        _regulations().alias("regulations"), F.count_distinct("fmp").alias("plans"))


def sector_pivot(history: DataFrame) -> DataFrame:
    """Regulations per plan and sector side by side; a regulation can count in several columns."""
    s = F.col("sector_use")
    side = (F.when(s == "RECREATIONAL", "recreational").when(s == "COMMERCIAL", "commercial")
            .when(s == "ALL", "all_sectors").when(s.isNull(), "no_sector").otherwise("other_sectors"))
    sides = ["recreational", "commercial", "all_sectors", "other_sectors", "no_sector"]
    marks = (history.where(F.col(ID).isNotNull())
             .select("fmp", ID, side.alias("_side")).distinct())
    return marks.groupBy("fmp").agg(*[F.count_if(F.col("_side") == x).alias(x) for x in sides])


def category_rollup(history: DataFrame) -> DataFrame:
    """Regulations by plan and category, plan subtotals and a grand total, told apart by level."""
    rolled = history.rollup("fmp", "management_category").agg(
        _regulations().alias("regulations"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "fmp", "management_category", "regulations")


def type_adjustment_counts(history: DataFrame) -> DataFrame:
    counts = history.groupBy("fmp", "management_type_use").agg(
        _regulations().alias("regulations"),
        _regulations(F.col("adjustment") == 1).alias("adjustments"))
    return counts.withColumn(
        "adjustment_share",
        F.when(F.col("regulations") > 0, F.col("adjustments") / F.col("regulations")))


def status_mix(history: DataFrame) -> DataFrame:
    return history.groupBy("fmp", "status_type").agg(
        _regulations().alias("regulations"),
        _regulations(F.col("general") == 1).alias("general_rules"),
        _regulations(F.col("complex") == 1).alias("complex_rules"),
        _regulations(F.col("reg_removed") == 1).alias("removed_rules"))


def citation_volume_counts(history: DataFrame) -> DataFrame:
    return history.groupBy("vol").agg(_regulations().alias("regulations"),
                                      F.count_distinct("page").alias("pages"))


def plan_date_range(history: DataFrame) -> DataFrame:
    start, end = F.col("start_date"), F.col("end_date")
    return history.groupBy("fmp").agg(
        F.min(start).alias("first_start"), F.max(end).alias("last_end"),
        _regulations(start.isNotNull() & end.isNull()).alias("open_ended"),
        _regulations(start.isNull()).alias("undated"))


def regulations_removed_by_year(history: DataFrame) -> DataFrame:
    removed = history.where((F.col("reg_removed") == 1) & F.col("effective_date").isNotNull())
    return removed.groupBy("fmp", F.year("effective_date").alias("year")).agg(
        _regulations().alias("regulations"))


def weekday_rule_counts(history: DataFrame) -> DataFrame:
    recurring = history.where(F.col("status_type") == "RECURRING")
    return recurring.groupBy("start_day_of_week_use", "end_day_of_week_use").agg(
        _regulations().alias("regulations"))


def cluster_timeline(history: DataFrame) -> DataFrame:
    start, end = F.col("start_date"), F.col("end_date")
    return history.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        _regulations().alias("regulations"),
        F.min(start).alias("first_start"), F.max(end).alias("last_end"),
        _regulations(start.isNotNull() & end.isNull()).alias("open_ended"),
        F.count_distinct("management_type_use").alias("types"))


def durations(history: DataFrame) -> DataFrame:
    """Distinct (category, regulation, start, end) with both dates and end ≥ start, with days in force."""
    spans = (history.where(F.col(ID).isNotNull() & F.col("start_date").isNotNull()
                           & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
             .select("management_category", ID, "start_date", "end_date").distinct())
    return spans.withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int"))


def rule_duration_stats(history: DataFrame) -> DataFrame:
    return durations(history).groupBy("management_category").agg(
        F.count(F.lit(1)).alias("regulations"),
        F.min("days").alias("min_days"), F.max("days").alias("max_days"),
        F.avg("days").alias("avg_days"))


def approx_duration_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of durations per category from a mergeable quantile sketch.

    The sketch is built per task and merged, so no task holds a category's durations; with
    `accuracy` 10,000 the rank error stays within 0.01% of the count.
    """
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    out = durations(history).groupBy("management_category").agg(
        F.count(F.lit(1)).alias("regulations"), q.alias("_q"))
    return out.select("management_category", "regulations",
                      F.col("_q")[0].cast("int").alias("p50_days"),
                      F.col("_q")[1].cast("int").alias("p90_days"))


def approx_distinct_by_plan(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct regulations per plan and category from HyperLogLog++ sketches."""
    return history.groupBy("fmp", "management_category").agg(
        F.approx_count_distinct(ID, rsd).alias("approx_regulations"))
