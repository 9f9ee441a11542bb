"""Column expressions for dates: export date text, dates from day/month/year parts, weekdays, UTC days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schema import WEEKDAYS

# The leading month/day/year of a date text: one or two digit month and day, four digit year.
MDY_PREFIX = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"

MICROS_PER_DAY = 86_400_000_000


def parse_export_date(c: Column) -> Column:
    """Reads the leading M/D/YYYY of a text as a date, ignoring what follows ('1/2/2020 0:00').

    No such prefix, or an impossible date such as 2/30/1999, gives null.
    """
    prefix = F.regexp_extract(c, MDY_PREFIX, 1)
    return F.when(prefix != "", F.try_to_date(prefix, "M/d/yyyy"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of integer parts, null when any is null or they form no date (30 February)."""
    ts = F.call_function("try_make_timestamp_ntz", year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def is_impossible_date(year: Column, month: Column, day: Column) -> Column:
    """True when all three parts are present and form no calendar date."""
    return year.isNotNull() & month.isNotNull() & day.isNotNull() & date_from_parts(year, month, day).isNull()


def _weekday_array() -> Column:
    return F.array(*[F.lit(d) for d in WEEKDAYS])


def weekday_number(c: Column) -> Column:
    """1 for MONDAY … 7 for SUNDAY; null for null or any other text ('Sunday', 'MON')."""
    pos = F.array_position(_weekday_array(), c)
    return F.when(pos > 0, pos.cast("int"))


def exact_weekday(c: Column) -> Column:
    """The text itself when it is exactly one of MONDAY … SUNDAY, else null."""
    return F.when(weekday_number(c).isNotNull(), c)


def shift_weekday(c: Column, days: Column) -> Column:
    """Weekday `days` after (or before, when negative) an exact weekday, wrapping around the week."""
    n = weekday_number(c)
    idx = (F.pmod(n - 1 + days, F.lit(7)) + 1).cast("int")
    return F.when(n.isNotNull(), F.try_element_at(_weekday_array(), idx))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_timestamp_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant given as an aware datetime or ISO text, read as UTC when naive."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
