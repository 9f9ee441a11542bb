"""Column expressions for the text repairs of the export: blanks, species codes, citations, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number as the export writes day, month and year parts: '7', ' 7 ', '+7', '7.0'.
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+(\.0+)?\s*$"
# A decimal number with optional sign and surrounding spaces: '85', '-1.5', '12.'.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def blank_or_na_to_null(c: Column) -> Column:
    """'' and the exact text 'NA' become null; everything else, ' ' included, is kept."""
    return F.nullif(F.nullif(c, F.lit("")), F.lit("NA"))


def na_to_null(c: Column) -> Column:
    """The exact text 'NA' becomes null; blanks are kept."""
    return F.nullif(c, F.lit("NA"))


def clean_species_code(c: Column) -> Column:
    """Drops every '="', then every '"', then every tab, so '="0123"' and '\\t123' keep their digits."""
    return F.translate(F.regexp_replace(c, '="', ""), '"\t', "")


def strip_citation_suffix(c: Column) -> Column:
    """Removes the first ' A' or ' B' wherever it stands, even inside a word."""
    return F.regexp_replace(c, r"(?s)^(.*?) [AB]", "$1")


def part_is_valid(c: Column) -> Column:
    """True when a day, month or year text is missing or a whole number; never null."""
    return c.isNull() | c.isin("", "NA") | c.rlike(WHOLE_NUMBER)


def whole_number(c: Column) -> Column:
    """Integer value of a whole-number text ('7.0' is 7); null for blank, 'NA' or anything else."""
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(c.rlike(WHOLE_NUMBER), digits.try_cast("int"))


def decimal_number(c: Column) -> Column:
    """Double value of a plain decimal text; null for anything else, including exponents."""
    return F.when(c.rlike(DECIMAL_NUMBER), F.trim(c).try_cast("double"))


def citation_volume(c: Column) -> Column:
    """Federal Register volume: the text before the first ' FR', read as a number."""
    return decimal_number(F.substring_index(c, " FR", 1))


def citation_page(c: Column) -> Column:
    """Federal Register page: the text after the last 'FR ', read as a number."""
    return decimal_number(F.substring_index(c, "FR ", -1))


def percent_label(nrecs: Column, tot: Column) -> Column:
    """nrecs / tot as a percentage to one decimal, ties to even on the exact fraction: '6.2%', '50%'.

    Integer arithmetic throughout, so the tie rule holds for every total.
    """
    num = nrecs.cast("long") * F.lit(1000)
    t = tot.cast("long")
    q = F.floor(num / t).cast("long")
    # floor of a double can be off by one for very large values; correct it exactly.
    q = F.when(q * t > num, q - 1).when((q + 1) * t <= num, q + 1).otherwise(q)
    r = num - q * t
    rounded = (
        q + F.when(r * 2 > t, 1).when((r * 2 == t) & (F.pmod(q, F.lit(2)) == 1), 1).otherwise(0)
    )
    whole = F.floor(rounded / 10).cast("long").cast("string")
    tenth = F.pmod(rounded, F.lit(10))
    return F.when(
        t > 0,
        F.concat(whole, F.when(tenth == 0, F.lit("")).otherwise(F.concat(F.lit("."), tenth.cast("string"))), F.lit("%")),
    )
