"""Typing and cleaning of raw export rows, and the quarantine of rows whose date parts cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_export_date
from tidemark.functions.text import (
    blank_or_na_to_null,
    clean_species_code,
    part_is_valid,
    strip_citation_suffix,
    whole_number,
)
from tidemark.schema import DATE_COLUMNS, EXPORT_COLUMNS, PART_COLUMNS, TEXT_COLUMNS


def parts_are_valid(df: DataFrame | None = None):
    """True for a row whose six day, month and year texts are all missing or whole numbers."""
    cond = F.lit(True)
    for c in PART_COLUMNS:
        cond = cond & part_is_valid(F.col(c))
    return cond


def validate_export(export: DataFrame) -> DataFrame:
    """One row per (export row, part column) whose text is not a whole number: the quarantine list.

    'TBD' and '7.5' fail; blank, 'NA' and '7.0' pass. Repeated export rows repeat their failures.
    """
    failures = F.array(*[
        F.when(~part_is_valid(F.col(c)), F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")))
        for c in PART_COLUMNS
    ])
    return (
        export.where(~parts_are_valid())
        .select("regulation_id", "source_file", "last_modified",
                F.inline(F.filter(failures, lambda x: x.isNotNull())))
    )


def latest_zone_fixes(zone_fixes: DataFrame) -> DataFrame:
    """The zone of each corrected regulation's latest fix; on a tie of fixed_at the greater zone text."""
    return zone_fixes.groupBy("regulation_id").agg(
        F.max(F.struct("fixed_at", "zone"))["zone"].alias("_fixed_zone")
    )


def apply_zone_fixes(export: DataFrame, zone_fixes: DataFrame) -> DataFrame:
    """Replaces the exported zone of every regulation listed in the manual zone fixes."""
    fixes = latest_zone_fixes(zone_fixes).withColumn("_has_fix", F.lit(True))
    joined = export.join(fixes, "regulation_id", "left")
    return joined.withColumn(
        "zone", F.when(F.col("_has_fix"), F.col("_fixed_zone")).otherwise(F.col("zone"))
    ).drop("_fixed_zone", "_has_fix")


def clean_export(export: DataFrame, zone_fixes: DataFrame) -> DataFrame:
    """Types and cleans export rows, keeping repeats and dropping rows that fail validate_export.

    Species codes lose their spreadsheet wrapping, citations their first ' A'/' B', fixed zones are
    applied, then '' and 'NA' become null in every text column. Dates are read from their leading
    M/D/YYYY and day, month and year parts become integers. Column order is that of the export.
    """
    cleaned = clean_columns(apply_zone_fixes(export.where(parts_are_valid()), zone_fixes))
    extras = [c for c in cleaned.columns if c not in EXPORT_COLUMNS]
    return cleaned.select(*EXPORT_COLUMNS, *extras)


def clean_columns(export: DataFrame) -> DataFrame:
    """The cleaning of each column alone; parts that are not whole numbers become null."""
    repaired = {
        "species_itis": clean_species_code(F.col("species_itis")),
        "fr_citation": strip_citation_suffix(F.col("fr_citation")),
    }
    out = []
    for name in export.columns:
        c = repaired.get(name, F.col(name))
        if name in TEXT_COLUMNS:
            c = blank_or_na_to_null(c)
        elif name in DATE_COLUMNS:
            c = parse_export_date(c)
        elif name in PART_COLUMNS:
            c = whole_number(c)
        out.append(c.alias(name))
    return export.select(*out)
