"""When each rule is in force: start and end dates and the adjusted day, month, year, time and weekday.

A rule that starts at 11:59 PM counts from the next day; one that ends at 12:01 AM counts until the
day before. Null comparisons are not true, as in SQL CASE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import date_from_parts, exact_weekday, shift_weekday
from tidemark.schema import EARLY_END_TIME, LATE_START_TIME, RECURRING_STATUSES

START_KEYS = ["management_status", "effective_date", "start_year", "start_month", "start_day",
              "start_time", "start_day_of_week"]
END_KEYS = ["management_status", "ineffective_date", "end_year", "end_month", "end_day",
            "end_time", "end_day_of_week"]


def _one_time():
    status = F.col("management_status")
    return status.isNull() | (status == "ONCE")


def with_start_fields(df: DataFrame) -> DataFrame:
    """Adds start_weekday, start_date, start_day_use, start_time_use and start_day_of_week_use."""
    late = F.col("start_time") == LATE_START_TIME
    late_days = F.when(late, 1).otherwise(0)
    eff = F.col("effective_date")
    has_parts = F.col("start_day").isNotNull() & F.col("start_month").isNotNull() & F.col("start_year").isNotNull()
    base = F.when(_one_time() & has_parts,
                  date_from_parts(F.col("start_year"), F.col("start_month"), F.col("start_day"))).otherwise(eff)
    raised = F.when(base < eff, eff).otherwise(base)
    weekday = exact_weekday(F.col("start_day_of_week"))
    return df.withColumns({
        "start_weekday": weekday,
        "start_date": F.date_add(raised, late_days),
        "start_day_use": (F.col("start_day") + late_days).cast("int"),
        "start_time_use": F.when(~late, F.col("start_time")),
        "start_day_of_week_use": shift_weekday(weekday, late_days),
    })


def with_end_fields(df: DataFrame) -> DataFrame:
    """Adds end_weekday, end_date, end_day_use, end_month_use, end_year_use, end_time_use and
    end_day_of_week_use."""
    early = F.col("end_time") == EARLY_END_TIME
    ineff = F.col("ineffective_date")
    has_parts = F.col("end_day").isNotNull() & F.col("end_month").isNotNull() & F.col("end_year").isNotNull()
    from_parts = date_from_parts(F.col("end_year"), F.col("end_month"), F.col("end_day"))
    capped = F.when(from_parts > ineff, ineff).otherwise(from_parts)
    base = F.when(_one_time() & has_parts, capped).otherwise(ineff)
    end_date = F.date_sub(base, F.when(early, 1).otherwise(0))
    staged = df.withColumn("end_date", end_date)
    shifted = early & F.col("end_date").isNotNull()
    recurring = F.col("management_status").isin(*RECURRING_STATUSES)
    weekday = exact_weekday(F.col("end_day_of_week"))
    end_time_use = (
        F.when(early & recurring & (F.col("end_day") == 1), F.col("end_time"))
        .when(~F.col("end_time").isin(EARLY_END_TIME, LATE_START_TIME), F.col("end_time"))
    )
    return staged.withColumns({
        "end_weekday": weekday,
        "end_day_use": F.when(shifted, F.dayofmonth("end_date")).otherwise(F.col("end_day")).cast("int"),
        "end_month_use": F.when(shifted, F.month("end_date")).otherwise(F.col("end_month")).cast("int"),
        "end_year_use": (
            F.when(early & (F.col("end_month") == 1) & (F.col("end_day") == 1), F.col("end_year") - 1)
            .otherwise(F.col("end_year")).cast("int")
        ),
        "end_time_use": end_time_use,
        "end_day_of_week_use": shift_weekday(
            weekday, F.when(early & (F.col("end_day") != 1), -1).otherwise(0)
        ),
    })


def start_table(clean: DataFrame) -> DataFrame:
    """The start fields of each distinct combination of the columns they depend on."""
    keys = clean.select(*START_KEYS).distinct()
    return with_start_fields(keys).select(
        *START_KEYS, "start_weekday", "start_date", "start_day_use", "start_time_use", "start_day_of_week_use"
    )


def end_table(clean: DataFrame) -> DataFrame:
    """The end fields of each distinct combination of the columns they depend on."""
    keys = clean.select(*END_KEYS).distinct()
    return with_end_fields(keys).select(
        *END_KEYS, "end_weekday", "end_date", "end_day_use", "end_month_use", "end_year_use",
        "end_time_use", "end_day_of_week_use",
    )
