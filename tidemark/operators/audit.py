"""Data-quality audits of the export: unknown lookup keys, column completeness, unreadable dates,
conflicting species codes, category mismatches, odd sector tokens and impossible date parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import is_impossible_date, parse_export_date
from tidemark.operators.reshape import sector_tokens
from tidemark.schema import KNOWN_SECTORS

ID = "regulation_id"


def _unknown_keys(clean: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """Distinct non-null values of `column` with no exactly equal value in the reference table."""
    keys = known.select(F.col(known_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    missing = clean.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return missing.groupBy(column).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(ID).alias("regulations"))


def unknown_types(clean: DataFrame, mgmt_types: DataFrame) -> DataFrame:
    return _unknown_keys(clean, "management_type", mgmt_types, "management_type")


def unknown_zones(clean: DataFrame, zone_names: DataFrame) -> DataFrame:
    return _unknown_keys(clean, "zone", zone_names, "zone")


def unknown_plans(clean: DataFrame, fishery_plans: DataFrame) -> DataFrame:
    return _unknown_keys(clean, "fmp", fishery_plans, "fmp")


def field_profile(export: DataFrame) -> DataFrame:
    """Per column of the export: rows, nulls, exact blanks, exact 'NA' texts and distinct values.

    One pass: every value is unpivoted as text with its column name, counted per distinct value,
    and those counts are summed per column.
    """
    cells = []
    for field in export.schema.fields:
        c = F.col(f"`{field.name}`")
        text = isinstance(field.dataType, T.StringType)
        cells.append(F.struct(
            F.lit(field.name.lower()).alias("column"),
            # instants, not local times: two of these can look alike when clocks go back
            (F.unix_micros(c) if isinstance(field.dataType, T.TimestampType) else c).cast("string").alias("value"),
            (c == "" if text else F.lit(False)).alias("blank"),
            (c == "NA" if text else F.lit(False)).alias("na"),
        ))
    values = export.select(F.inline(F.array(*cells))).groupBy("column", "value", "blank", "na").agg(
        F.count(F.lit(1)).alias("_n"))
    return values.groupBy("column").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("_n")).otherwise(0)).alias("blanks"),
        F.sum(F.when(F.col("na"), F.col("_n")).otherwise(0)).alias("na_texts"),
        F.count("value").alias("distinct_values"),
    ).select("column", *[F.col(c).cast("long").alias(c) for c in
                         ["rows", "nulls", "blanks", "na_texts", "distinct_values"]])


def bad_date_values(export: DataFrame) -> DataFrame:
    """Date texts that are present but unreadable: no leading M/D/YYYY, or no such calendar date."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text"))
                      for c in ["effective_date", "ineffective_date"]])
    texts = export.select(F.inline(cells))
    bad = texts.where(F.col("text").isNotNull() & ~F.col("text").isin("", "NA")
                      & parse_export_date(F.col("text")).isNull())
    return bad.groupBy("column", "text").agg(F.count(F.lit(1)).alias("rows"))


def end_before_start(history: DataFrame) -> DataFrame:
    rows = history.where(F.col(ID).isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                         & (F.col("end_date") < F.col("start_date")))
    return rows.select(ID, "fmp", "start_date", "end_date").distinct()


def species_code_conflicts(clean: DataFrame) -> DataFrame:
    """Species codes carrying two or more common names, with the names in binary order."""
    rows = clean.where(F.col("species_itis").isNotNull() & F.col("common_name").isNotNull())
    per_code = rows.groupBy("species_itis").agg(
        F.array_sort(F.collect_set("common_name")).alias("names"), F.count(F.lit(1)).alias("rows"))
    return per_code.where(F.size("names") >= 2)


def category_type_mismatch(clean: DataFrame, mgmt_types: DataFrame) -> DataFrame:
    """Rows whose category is none of the upper-cased categories the type lookup gives their type."""
    lookup = mgmt_types.groupBy("management_type").agg(
        F.array_compact(F.collect_set(F.upper("management_category"))).alias("_categories"))
    rows = clean.where(F.col("management_category").isNotNull() & F.col("management_type").isNotNull())
    joined = rows.join(lookup, "management_type")
    mismatched = joined.where(~F.array_contains("_categories", F.col("management_category")))
    return mismatched.groupBy("management_type", "management_category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(ID).alias("regulations"))


def sector_token_audit(clean: DataFrame) -> DataFrame:
    """Sector tokens other than the three known sectors, each producing row counted once."""
    tokens = F.array_distinct(sector_tokens(F.col("sector"), F.col("management_category")))
    exploded = clean.select(ID, F.explode(tokens).alias("token"))
    odd = exploded.where(F.col("token").isNotNull() & ~F.col("token").isin(*KNOWN_SECTORS))
    return odd.groupBy("token").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(ID).alias("regulations"))


def impossible_part_dates(clean: DataFrame) -> DataFrame:
    """One-time rules whose day, month and year parts form no calendar date, per plan and side."""
    status = F.col("management_status")
    once = clean.where(status.isNull() | (status == "ONCE"))
    sides = F.array(
        F.when(is_impossible_date(F.col("start_year"), F.col("start_month"), F.col("start_day")), F.lit("start")),
        F.when(is_impossible_date(F.col("end_year"), F.col("end_month"), F.col("end_day")), F.lit("end")),
    )
    flagged = once.select("fmp", ID, F.explode(F.array_compact(sides)).alias("side"))
    return flagged.groupBy("fmp", "side").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_distinct(ID).alias("regulations"))


def approx_frequent_zones(clean: DataFrame, share: float = 0.01, max_tracked: int = 20_000) -> DataFrame:
    """Zones carrying more than `share` of all rows, with estimated row counts, from a frequent-items
    sketch merged across tasks; with `max_tracked` 20,000 the count error stays below 0.02% of rows."""
    top = int(1 / share) + 1
    summary = clean.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(zone, {top}, {max_tracked})").alias("_top"),
    )
    items = summary.select("_n", F.inline("_top"))
    items = items.toDF("_n", "zone", "approx_rows")
    # halfway between the reporting bound and the no-report bound, so sketch error cannot cross either
    cut = F.col("_n") * F.lit(share * 0.95)
    return items.where(F.col("zone").isNotNull() & (F.col("approx_rows") > cut)).select(
        "zone", F.col("approx_rows").cast("long").alias("approx_rows"))

