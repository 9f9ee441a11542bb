"""Likely lookup names for zone names that the zone lookup does not contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names match if at most one character in so many of the longer one differs.
LETTERS_PER_EDIT = 5


def compared_name(name: Column) -> Column:
    """The text by which names are compared: upper case, single spaces, none at the ends."""
    return F.btrim(F.regexp_replace(F.upper(name), " +", " "))


def _with_letter_pairs(names: DataFrame) -> DataFrame:
    """Each name once per letter pair of its prefix.

    One edit changes at most two letter pairs. So if two names are close enough to match, they share
    one of the first 2 * edits + 1 pairs of each, in any order that both follow; pairs that repeat in a
    name are numbered. The longest name that can match has a quarter more letters.
    """
    pairs = names.select("*", F.posexplode(F.expr(
        "transform(sequence(1, char_length(compared) + 1), i -> substring(concat('\\u0001', compared, '\\u0001'), i, 2))")).alias("at", "pair"))
    counted = pairs.groupBy(*names.columns, "pair").agg(F.count("*").alias("times")).select(
        *names.columns, F.explode(F.transform(F.sequence(F.lit(1), F.col("times")), lambda n: F.xxhash64("pair", n))).alias("key"))
    kept = counted.groupBy(*names.columns).agg(F.sort_array(F.collect_list("key")).alias("keys"))
    edits = F.floor(F.char_length("compared") / (LETTERS_PER_EDIT - 1)).cast("int")
    return kept.select(*names.columns, F.explode(F.slice("keys", 1, 2 * edits + 1)).alias("key"))


def zone_name_matches(unknown: DataFrame, zone_names: DataFrame) -> DataFrame:
    """The lookup names closest to each unknown zone, by edits of single characters.

    `unknown` has zone and rows. Lookup names are candidates if the edits are at most a fifth of the
    longer name's length; those with the fewest edits are returned, several if they tie. Case and extra
    spaces don't count. A zone without candidates has no row. Names meet by shared letter pairs, not all
    with all. Returns zone, lookup_zone, distance and rows.
    """
    known = zone_names.where(F.col("zone").isNotNull() & ~F.col("zone").isin("", "NA")).select(
        F.col("zone").alias("lookup_zone"), compared_name(F.col("zone")).alias("compared")).distinct()
    asked = unknown.select("zone", "rows", compared_name(F.col("zone")).alias("compared"))
    candidates = _with_letter_pairs(known).withColumnRenamed("compared", "known")
    met = _with_letter_pairs(asked).join(candidates, "key").select("zone", "rows", "compared", "lookup_zone", "known").distinct()
    found = met.withColumn("distance", F.levenshtein("compared", "known")).where(
        F.col("distance") * LETTERS_PER_EDIT <= F.greatest(F.char_length("compared"), F.char_length("known")))
    nearest = found.groupBy("zone").agg(F.min("distance").alias("distance"))
    return found.join(nearest, ["zone", "distance"]).select("zone", "lookup_zone", "distance", "rows")
