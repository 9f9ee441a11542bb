"""The two lookups that enrich the history: the type lookup's DETAILED flag and the zone renames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import na_to_null


def type_lookup(mgmt_types: DataFrame) -> DataFrame:
    """management_type → detailed, with 'NA' read as null and blanks kept; keys as stored."""
    return mgmt_types.select(
        na_to_null(F.col("management_type")).alias("_type_key"),
        na_to_null(F.col("detailed")).alias("detailed"),
    )


def zone_lookup(zone_names: DataFrame) -> DataFrame:
    """zone → zone_use: a blank new name keeps the old name, a null new name gives null."""
    zone = na_to_null(F.col("zone"))
    new = na_to_null(F.col("new_zone_name"))
    return zone_names.select(
        zone.alias("_zone_key"),
        F.when(new == "", zone).otherwise(new).alias("zone_use"),
    )


def join_type_detail(df: DataFrame, mgmt_types: DataFrame) -> DataFrame:
    """Adds `detailed` by an exact, null-safe left join on management_type.

    A key listed twice multiplies the row; an unknown type keeps the row with null.
    """
    lookup = type_lookup(mgmt_types)
    return df.join(lookup, df["management_type"].eqNullSafe(lookup["_type_key"]), "left").drop("_type_key")


def resolve_zones(df: DataFrame, zone_names: DataFrame) -> DataFrame:
    """Adds `zone_use` by an exact, null-safe left join on zone, with no fallback to the old name."""
    lookup = zone_lookup(zone_names)
    return df.join(lookup, df["zone"].eqNullSafe(lookup["_zone_key"]), "left").drop("_zone_key")


def type_detail_table(clean: DataFrame, mgmt_types: DataFrame) -> DataFrame:
    """Each distinct cleaned management_type with the DETAILED flags the lookup gives it."""
    return join_type_detail(clean.select("management_type").distinct(), mgmt_types).select(
        "management_type", "detailed"
    )


def zone_name_table(clean: DataFrame, zone_names: DataFrame) -> DataFrame:
    """Each distinct cleaned zone with the cleaned names the rename lookup gives it."""
    return resolve_zones(clean.select("zone").distinct(), zone_names).select("zone", "zone_use")
