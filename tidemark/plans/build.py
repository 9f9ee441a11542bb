"""The history build: every cleaned export row, classified, dated, expanded by sector and species
and enriched by the two lookups, in one pipelined plan with no shuffle of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import citation_page, citation_volume
from tidemark.operators.classify import with_classification
from tidemark.operators.clean import clean_export
from tidemark.operators.lookups import join_type_detail, resolve_zones
from tidemark.operators.reshape import expand_sectors, unpivot_species
from tidemark.operators.validity import with_end_fields, with_start_fields
from tidemark.schema import HISTORY_COLUMNS, SECTOR_SEPARATOR
from tidemark.sources.tables import require_export_columns


def with_citation_parts(df: DataFrame) -> DataFrame:
    """Adds vol and page from the cleaned Federal Register citation."""
    return df.withColumns({
        "vol": citation_volume(F.col("fr_citation")),
        "page": citation_page(F.col("fr_citation")),
    })


def citation_table(clean: DataFrame) -> DataFrame:
    """Each distinct cleaned citation with its volume and page."""
    return with_citation_parts(clean.select("fr_citation").distinct())


def derive_history(clean: DataFrame, mgmt_types: DataFrame, zone_names: DataFrame,
                   *, sector_separator: str = SECTOR_SEPARATOR) -> DataFrame:
    """History rows from cleaned export rows.

    The per-record derivations read no sector, species or lookup column, so they run before the
    fan-out, on the fewest rows; the lookups are broadcast and the plan stays a single stage.
    """
    derived = (
        clean.transform(with_citation_parts)
        .transform(with_classification)
        .transform(with_start_fields)
        .transform(with_end_fields)
    )
    derived = derived.withColumns({
        "value": F.col("value_use"),
        "start_day_of_week": F.col("start_weekday"),
        "end_day_of_week": F.col("end_weekday"),
    }).drop("value_use", "start_weekday", "end_weekday")
    enriched = resolve_zones(join_type_detail(derived, mgmt_types), zone_names)
    expanded = unpivot_species(expand_sectors(enriched, sector_separator))
    extras = [c for c in clean.columns if c not in HISTORY_COLUMNS and c not in
              ("common_name", "species_aggregate", "species_group")]
    return expanded.select(*HISTORY_COLUMNS, *extras)


def build_history(export: DataFrame, zone_fixes: DataFrame, mgmt_types: DataFrame, zone_names: DataFrame,
                  *, sector_separator: str = SECTOR_SEPARATOR) -> DataFrame:
    """The whole build: required columns checked and typed, export cleaned, history derived."""
    clean = clean_export(require_export_columns(export), zone_fixes)
    return derive_history(clean, mgmt_types, zone_names, sector_separator=sector_separator)
