"""Fan-out of records: one row per sector a rule applies to and per species field it names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schema import ALL_SECTORS_TEXT, CATCH_LIMITS, SECTOR_SEPARATOR, SPECIES_COLUMNS, SPECIES_TYPES


def sector_text(sector: Column, category: Column) -> Column:
    """'ALL' means both sectors, unless the category is catch limits or missing."""
    covers_both = (sector == "ALL") & category.isNotNull() & (category != CATCH_LIMITS)
    return F.when(covers_both, F.lit(ALL_SECTORS_TEXT)).otherwise(sector)


def sector_tokens(sector: Column, category: Column, separator: str = SECTOR_SEPARATOR) -> Column:
    """The sector pieces, in order: split at every run of `separator`, empty end pieces kept."""
    return F.split(sector_text(sector, category), separator, -1)


def expand_sectors(df: DataFrame, separator: str = SECTOR_SEPARATOR) -> DataFrame:
    """One row per sector token as `sector_use`; a null sector keeps one row with null."""
    tokens = sector_tokens(F.col("sector"), F.col("management_category"), separator)
    return df.select("*", F.explode_outer(tokens).alias("sector_use"))


def sector_expansion_table(clean: DataFrame, separator: str = SECTOR_SEPARATOR) -> DataFrame:
    """Each distinct (sector, management_category) of the cleaned export with its sector tokens."""
    pairs = clean.select("sector", "management_category").distinct()
    return expand_sectors(pairs, separator).select("sector", "management_category", "sector_use")


def unpivot_species(df: DataFrame) -> DataFrame:
    """One row per non-null species field, as spp_type and spp_name, keeping the originals as o_*.

    The three species columns are replaced; a row that names none disappears.
    """
    entries = F.array(*[
        F.struct(F.lit(t).alias("spp_type"), F.col(c).alias("spp_name"))
        for t, c in zip(SPECIES_TYPES, SPECIES_COLUMNS)
    ])
    rest = [c for c in df.columns if c not in SPECIES_COLUMNS]
    return df.select(
        *rest,
        *[F.col(c).alias(f"o_{c}") for c in SPECIES_COLUMNS],
        F.inline(F.filter(entries, lambda e: e["spp_name"].isNotNull())),
    )


def species_rows(clean: DataFrame) -> DataFrame:
    """The species fan-out of every cleaned row with the row's id, file and save time."""
    keep = clean.select("regulation_id", "source_file", "last_modified", *SPECIES_COLUMNS)
    return unpivot_species(keep)
