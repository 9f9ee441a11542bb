"""Column lists, types and vocabularies of the regulation export and the tables built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw weekly export, in export order, with their stored types.
EXPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("regulation_id", T.LongType()),
    ("fmp", T.StringType()),
    ("sector", T.StringType()),
    ("management_category", T.StringType()),
    ("management_type", T.StringType()),
    ("management_status", T.StringType()),
    ("value", T.StringType()),
    ("value_units", T.StringType()),
    ("value_type", T.StringType()),
    ("value_rate", T.StringType()),
    ("zone", T.StringType()),
    ("fr_citation", T.StringType()),
    ("species_itis", T.StringType()),
    ("common_name", T.StringType()),
    ("species_aggregate", T.StringType()),
    ("species_group", T.StringType()),
    ("effective_date", T.StringType()),
    ("ineffective_date", T.StringType()),
    ("start_day", T.StringType()),
    ("start_month", T.StringType()),
    ("start_year", T.StringType()),
    ("start_time", T.StringType()),
    ("start_day_of_week", T.StringType()),
    ("end_day", T.StringType()),
    ("end_month", T.StringType()),
    ("end_year", T.StringType()),
    ("end_time", T.StringType()),
    ("end_day_of_week", T.StringType()),
    ("cluster", T.LongType()),
    ("action", T.StringType()),
    ("amendment_number", T.StringType()),
    ("notes", T.StringType()),
    ("last_modified", T.TimestampType()),
    ("exported_at", T.TimestampType()),
    ("source_file", T.StringType()),
]
EXPORT_COLUMNS = [name for name, _ in EXPORT_FIELDS]
EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_FIELDS])

DATE_COLUMNS = ["effective_date", "ineffective_date"]
PART_COLUMNS = ["start_day", "start_month", "start_year", "end_day", "end_month", "end_year"]
SPECIES_COLUMNS = ["common_name", "species_aggregate", "species_group"]

# Text columns of the export that cleaning nulls when blank or 'NA'.
TEXT_COLUMNS = [
    n for n, t in EXPORT_FIELDS
    if isinstance(t, T.StringType) and n not in DATE_COLUMNS and n not in PART_COLUMNS
]

CLEAN_TYPES: dict[str, T.DataType] = {
    **{n: t for n, t in EXPORT_FIELDS},
    "effective_date": T.DateType(),
    "ineffective_date": T.DateType(),
    **{n: T.IntegerType() for n in PART_COLUMNS},
}
CLEAN_SCHEMA = T.StructType([T.StructField(n, CLEAN_TYPES[n], True) for n in EXPORT_COLUMNS])

# Columns the history table adds, in order, after the export columns minus the species columns.
DERIVED_FIELDS: list[tuple[str, T.DataType]] = [
    ("sector_use", T.StringType()),
    ("detailed", T.StringType()),
    ("o_common_name", T.StringType()),
    ("o_species_aggregate", T.StringType()),
    ("o_species_group", T.StringType()),
    ("spp_type", T.StringType()),
    ("spp_name", T.StringType()),
    ("zone_use", T.StringType()),
    ("vol", T.DoubleType()),
    ("page", T.DoubleType()),
    ("adjustment", T.IntegerType()),
    ("management_type_use", T.StringType()),
    ("management_status_use", T.StringType()),
    ("status_type", T.StringType()),
    ("reg_removed", T.IntegerType()),
    ("general", T.IntegerType()),
    ("complex", T.IntegerType()),
    ("start_date", T.DateType()),
    ("start_day_use", T.IntegerType()),
    ("start_time_use", T.StringType()),
    ("start_day_of_week_use", T.StringType()),
    ("end_date", T.DateType()),
    ("end_day_use", T.IntegerType()),
    ("end_month_use", T.IntegerType()),
    ("end_year_use", T.IntegerType()),
    ("end_time_use", T.StringType()),
    ("end_day_of_week_use", T.StringType()),
]
HISTORY_FIELDS: list[tuple[str, T.DataType]] = [
    (n, CLEAN_TYPES[n]) for n in EXPORT_COLUMNS if n not in SPECIES_COLUMNS
] + DERIVED_FIELDS
HISTORY_COLUMNS = [n for n, _ in HISTORY_FIELDS]
HISTORY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HISTORY_FIELDS])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("regulation_id", T.LongType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("last_modified", T.TimestampType(), True),
    T.StructField("column", T.StringType(), True),
    T.StructField("raw_value", T.StringType(), True),
])

# Weekday names in calendar order, Monday first, as the export spells them.
WEEKDAYS = ["MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY"]

# Management statuses that mark a recurring rule.
RECURRING_STATUSES = ["SEASONAL", "WEEKLY RECURRING", "MONTHLY RECURRING", "DAILY"]

# Boundary times: a start at 11:59 PM counts from the next day, an end at 12:01 AM until the day before.
LATE_START_TIME = "11:59:00 PM"
EARLY_END_TIME = "12:01:00 AM"

# Sectors that an 'ALL' record covers, and the category that keeps 'ALL' as it is.
ALL_SECTORS_TEXT = "RECREATIONAL,COMMERCIAL"
KNOWN_SECTORS = ["RECREATIONAL", "COMMERCIAL", "ALL"]
CATCH_LIMITS = "CATCH LIMITS"

# Default sector separator: any run of characters other than letters, digits and '.'.
SECTOR_SEPARATOR = r"[^\p{L}\p{Nd}.]+"

# Names the species columns carry as spp_type once unpivoted.
SPECIES_TYPES = ["COMMON_NAME", "SPECIES_AGGREGATE", "SPECIES_GROUP"]
