"""Versions of regulations across weekly exports: latest versions, time travel, change logs,
edit sessions and delivery statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_timestamp_literal
from tidemark.operators.clean import latest_zone_fixes

DEFAULT_AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Fields whose changes the change log reports, in report order.
TRACKED_FIELDS = ["value", "management_status", "ineffective_date", "zone", "end_day", "end_month",
                  "end_year", "end_time", "notes"]

SESSION_GAP_SECONDS = 7 * 24 * 3600


def version_order(columns: list[str]) -> list[Column]:
    """Newest first: greatest last_modified (null lowest), then latest export, then every other
    column, so that the pick among tied rows is the same on every run and every task retry."""
    rest = [c for c in columns if c not in ("last_modified", "exported_at")]
    return [F.col("last_modified").desc_nulls_last(), F.col("exported_at").desc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in rest]]


def latest_versions(rows: DataFrame, key: str = "regulation_id") -> DataFrame:
    """The newest row of each non-null key; identical repeats count once.

    A row_number() = 1 filter is planned with a partial group limit before the shuffle, so each
    task sends at most one row per key, even for a key that holds a large share of the rows.
    """
    w = Window.partitionBy(key).orderBy(*version_order(rows.columns))
    return (rows.where(F.col(key).isNotNull())
            .withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def current_regulations(export: DataFrame) -> DataFrame:
    """The latest saved version of each regulation, exactly as stored in the export."""
    return latest_versions(export)


def export_as_of(export: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The latest version of each regulation as known right after export time `as_of`."""
    return latest_versions(export.where(F.col("exported_at") <= utc_timestamp_literal(as_of)))


def version_archive(export: DataFrame) -> DataFrame:
    """Every row that was ever the latest known one of its regulation, with the time it was replaced.

    A row is known from its exported_at until superseded_at, the exported_at of the row that replaced
    it; null means it still is. At any time, the rows known then are those of `export_as_of`. A version
    delivered after a newer one never appears; one delivered again replaces itself.

    Each export first gives its newest row per regulation, so a regulation has as many rows as there
    are exports at most when its versions are put in order.
    """
    keys = ["regulation_id", "exported_at"]
    newest = Window.partitionBy(*keys).orderBy(*version_order(export.columns))
    delivered = (export.where(F.col("regulation_id").isNotNull()).withColumn("_rank", F.row_number().over(newest))
                 .where("_rank = 1").drop("_rank"))
    in_order = Window.partitionBy("regulation_id").orderBy("exported_at")
    known = delivered.withColumn("_newest", F.max("last_modified").over(in_order.rowsBetween(Window.unboundedPreceding, -1))).where(
        F.col("_newest").isNull() | (F.col("last_modified") >= F.col("_newest")))
    return known.select(*export.columns, F.lead("exported_at").over(in_order).alias("superseded_at"))


def version_counts(export: DataFrame) -> DataFrame:
    """Per regulation: distinct saved versions, deliveries, export files, first and last save."""
    return export.where(F.col("regulation_id").isNotNull()).groupBy("regulation_id").agg(
        F.count_distinct("last_modified").alias("versions"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("source_file").alias("files"),
        F.min("last_modified").alias("first_saved"),
        F.max("last_modified").alias("last_saved"),
    )


def most_edited_regulations(export: DataFrame, top: int = 100) -> DataFrame:
    """The `top` regulations by number of saved versions, ties by id; a top-k report.

    The ordered limit takes each task's top rows before merging, so no task sees all ids.
    """
    counts = (export.where(F.col("regulation_id").isNotNull()).groupBy("regulation_id")
              .agg(F.count_distinct("last_modified").alias("versions")))
    kept = counts.orderBy(F.col("versions").desc(), F.col("regulation_id").asc()).limit(top)
    w = Window.orderBy(F.col("versions").desc(), F.col("regulation_id").asc())
    return kept.select(F.row_number().over(w).cast("int").alias("rank"), "regulation_id", "versions")


def _content(columns: list[str]) -> list[Column]:
    """Two hashes that stand for the content of a row, so that whole rows need not be exchanged.

    Hashing skips nulls, so which columns are null is hashed too.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(nulls, *columns).alias("_a"), F.xxhash64(F.lit(1), nulls, *columns).alias("_b")]


def duplicate_rows(export: DataFrame) -> DataFrame:
    """Rows delivered more than once with identical content, null equal to null, with copies."""
    named = ["regulation_id", "source_file", "last_modified"]
    return (export.select(*named, *_content(export.columns)).groupBy(*named, "_a", "_b").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(*named, "copies"))


def export_batch_summary(export: DataFrame) -> DataFrame:
    """Per export file: rows, repeats, missing ids, distinct ids, new ids and ids seen before."""
    per_file = export.groupBy("source_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("regulation_id").isNull()).alias("null_ids"),
    )
    distinct_rows = (export.select("source_file", *_content(export.columns)).distinct()
                     .groupBy("source_file").agg(F.count(F.lit(1)).alias("_distinct_rows")))
    ids = export.where(F.col("regulation_id").isNotNull()).select("source_file", "exported_at", "regulation_id")
    first_seen = ids.groupBy("regulation_id").agg(F.min("exported_at").alias("_first_at"))
    file_ids = ids.distinct().join(first_seen, "regulation_id").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("exported_at") == F.col("_first_at")).alias("new_ids"),
    )
    out = per_file.join(distinct_rows, "source_file", "left").join(file_ids, "source_file", "left")
    return out.select(
        "source_file", "exported_at", "rows",
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        "null_ids",
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        F.coalesce("new_ids", F.lit(0)).cast("long").alias("new_ids"),
        (F.coalesce("distinct_ids", F.lit(0)) - F.coalesce("new_ids", F.lit(0))).cast("long").alias("seen_ids"),
    )


def with_previous(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Adds `_has_prev` and, for each of `columns`, `_prev_<c>`: whether the row has a previous
    row of the same key in `order`, and that row's values; and `_part`, the number of the range
    the row fell in (ranges are in (key, order) order, so rows of a lower range come earlier).

    The rows are range-partitioned by (key, order), so the rows of one key can span several
    tasks however many there are. `lag` runs within (task, key); the first row of each such piece
    takes the last row of the nearest earlier non-empty task when it has the same key, from a
    table with one row per task. The partitioned rows are checkpointed, so every use sees the
    same split and the same row ids.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # row ids taken over checkpointed data are the same on every read of it
    ranged = (rows.repartitionByRange(parts, key, *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint()
              .withColumn("_row", F.monotonically_increasing_id()))
    w = Window.partitionBy("_part", key).orderBy(*order)
    local = ranged.select("*", F.row_number().over(w).alias("_n"),
                          *[F.lag(c).over(w).alias(f"_lag_{c}") for c in columns])
    order_key = F.struct(*[F.col(c) for c in [key, *order]])
    lasts = ranged.groupBy("_part").agg(F.max_by(F.struct(key, *columns), order_key).alias("_last"))
    # one row per task, so its size is bounded by the number of tasks
    previous = lasts.select(F.col("_part").alias("_p"), F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    firsts = local.where(F.col("_n") == 1).select("_row", "_part", key)
    carried = (firsts.join(F.broadcast(previous), firsts["_part"] == previous["_p"])
               .where(F.col("_carry")[key] == F.col(key)))
    fill = carried.select("_row", F.lit(True).alias("_carried"),
                          *[F.col("_carry")[c].alias(f"_carry_{c}") for c in columns])
    out = local.join(fill, "_row", "left")
    first = F.col("_n") == 1
    return out.select(
        *rows.columns, "_part",
        (~first | F.coalesce(F.col("_carried"), F.lit(False))).alias("_has_prev"),
        *[F.when(first, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"_prev_{c}") for c in columns])


def field_changes(export: DataFrame, fields: list[str] = TRACKED_FIELDS) -> DataFrame:
    """Change log: for consecutive saved versions of a regulation, each tracked field whose text changed.

    Versions of one save and export time are ordered by their tracked fields, so rows that differ
    in other columns only are one version and no other column is shuffled. Consecutive versions
    are found by `with_previous`, so a regulation with very many versions is still spread over
    several tasks.
    """
    order = ["last_modified", "exported_at", *fields]
    versions = (export.where(F.col("regulation_id").isNotNull() & F.col("last_modified").isNotNull())
                .select("regulation_id", *order).distinct())
    paired = with_previous(versions, "regulation_id", order, fields)
    paired = paired.where(F.col("_has_prev"))
    changes = F.array(*[
        F.when(~F.col(f"_prev_{f}").eqNullSafe(F.col(f)),
               F.struct(F.lit(f).alias("column"), F.col(f"_prev_{f}").alias("old_value"),
                        F.col(f).alias("new_value")))
        for f in fields
    ])
    return paired.select("regulation_id", "last_modified", F.inline(F.filter(changes, lambda x: x.isNotNull())))


def edit_sessions(export: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bursts of saves per regulation: a new session starts after more than `gap_seconds` of quiet.

    Each save learns its predecessor from `with_previous`, so a regulation with very many saves is
    still spread over several tasks. A save's session starts at the latest session start at or
    before it: a running maximum within (task, regulation), completed by the latest start of the
    regulation's earlier tasks, taken from a window over at most one row per task.
    """
    saves = (export.where(F.col("regulation_id").isNotNull() & F.col("last_modified").isNotNull())
             .select("regulation_id", "last_modified").distinct())
    paired = with_previous(saves, "regulation_id", ["last_modified"], ["last_modified"])
    gap = F.unix_micros("last_modified") - F.unix_micros("_prev_last_modified")
    starts = paired.select(
        "regulation_id", "last_modified", "_part",
        F.when(~F.col("_has_prev") | (gap > F.lit(gap_seconds * 1_000_000)), F.col("last_modified")).alias("_start"))
    starts = starts.checkpoint()
    local_w = (Window.partitionBy("_part", "regulation_id").orderBy("last_modified")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = starts.withColumn("_local_start", F.max("_start").over(local_w))
    per_part = starts.groupBy("_part", "regulation_id").agg(F.max("_start").alias("_part_start"))
    earlier = (Window.partitionBy("regulation_id").orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_part.select("_part", "regulation_id", F.max("_part_start").over(earlier).alias("_carry"))
    sessions = local.join(carry, ["_part", "regulation_id"]).select(
        "regulation_id", "last_modified", F.coalesce("_local_start", "_carry").alias("session_start"))
    return sessions.groupBy("regulation_id", "session_start").agg(
        F.max("last_modified").alias("session_end"), F.count(F.lit(1)).alias("saves")).select(
        "regulation_id", "session_start", "session_end", "saves")


def history_diff(export: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Per plan of the current rows: regulations added since `as_of`, changed, and unchanged."""
    current = current_regulations(export).select("regulation_id", "fmp", "last_modified")
    past = export_as_of(export, as_of).select("regulation_id", F.col("last_modified").alias("_past_lm"),
                                              F.lit(True).alias("_present"))
    joined = current.join(past, "regulation_id", "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    same = F.col("last_modified").eqNullSafe(F.col("_past_lm"))
    return joined.groupBy("fmp").agg(
        F.count_if(~present).alias("added"),
        F.count_if(present & ~same).alias("changed"),
        F.count_if(present & same).alias("unchanged"),
    )


def zone_fix_audit(export: DataFrame, zone_fixes: DataFrame) -> DataFrame:
    """Each corrected regulation: its fixes, the zone now applied, and the zone its current row exports."""
    fixes = zone_fixes.groupBy("regulation_id").agg(F.count(F.lit(1)).alias("fixes")).join(
        latest_zone_fixes(zone_fixes), "regulation_id"
    )
    fixed_ids = zone_fixes.select("regulation_id").distinct()
    current = current_regulations(export.join(fixed_ids, "regulation_id", "left_semi")).select(
        "regulation_id", F.col("zone").alias("exported_zone"), F.lit(True).alias("_in_export")
    )
    out = fixes.join(current, "regulation_id", "left")
    in_export = F.coalesce(F.col("_in_export"), F.lit(False))
    return out.select(
        "regulation_id", "fixes", F.col("_fixed_zone").alias("applied_zone"), "exported_zone",
        in_export.alias("in_export"),
        (in_export & ~F.col("exported_zone").eqNullSafe(F.col("_fixed_zone"))).alias("changed"),
    )
