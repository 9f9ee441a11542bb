"""Recurring rules in calendar time: their dated occurrences per year, and the days each plan,
sector and species is closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import date_from_parts
from tidemark.schema import EARLY_END_TIME, LATE_START_TIME, WEEKDAYS
from tidemark.session import written

ID = "regulation_id"
# A weekly rule can have thousands of occurrences, all worked out by one task.
RULES_PER_TASK = 5_000


def _day_in_month(month_start: Column, day: Column) -> Column:
    """The day'th day of a month, or its last day where the month is shorter."""
    return F.least(F.date_add(month_start, (F.greatest(day, F.lit(1)) - 1).cast("int")), F.last_day(month_start))


def calendar_years(history: DataFrame) -> tuple[int, int]:
    """The years that a history covers: from its earliest start to its latest export."""
    first, exported, last = history.agg(F.min(F.year("start_date")), F.max(F.year("exported_at")), F.max(F.year("start_date"))).first()
    return first or 1, exported or last or 1


def _rules_and_years(history: DataFrame, rules: Column, columns: list[str], first_year: int | None,
                     last_year: int | None) -> tuple[DataFrame, int, int]:
    """Distinct `columns` of the rows for which `rules` is true, and the years to report on.

    Without years, those of the whole history count (see `calendar_years`), which is read only once: of
    all other rows, only what their years depend on is kept.
    """
    if first_year is not None and last_year is not None:
        return history.where(rules).select(*columns).distinct(), first_year, last_year
    is_rule = F.coalesce(rules, F.lit(False))
    year_start = F.trunc("start_date", "year")
    kept = [F.when(is_rule, F.col(c)).otherwise(year_start if c == "start_date" else None).alias(c) for c in columns]
    rows = written(history.select(is_rule.alias("_rule"), F.trunc("exported_at", "year").alias("exported_at"), *kept).distinct(), "rules")
    first, last = calendar_years(rows)
    return rows.where("_rule").select(*columns).distinct(), first_year or first, last_year or last


def _periods(rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    lo, hi = F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.make_date(F.lit(last_year), F.lit(12), F.lit(31))
    start = F.greatest(F.col("start_date"), lo)
    end = F.least(F.coalesce(F.col("end_date"), hi), hi)
    return rules.withColumns({"_lo": start, "_hi": end}).where(F.col("_lo") <= F.col("_hi"))


TIMING_COLUMNS = ["management_status", "start_date", "end_date", "start_month", "start_day", "start_time", "end_month", "end_day",
                  "end_time", "start_day_of_week_use", "end_day_of_week_use"]


def dated_occurrences(rules: DataFrame, first_year: int, last_year: int, once: Column | None = None) -> DataFrame:
    """Every row of recurring `rules` once per occurrence, with occurrence_start and occurrence_end.

    `rules` needs TIMING_COLUMNS; a row without start_date has no occurrences. Rows for which `once` is
    true apply from start to end date instead. See `recurring_occurrences` for what recurs when. The
    rows stay in their partitions.
    """
    columns = rules.columns
    rules = _periods(rules.where(F.col("start_date").isNotNull()), first_year, last_year)
    status = F.col("management_status")
    once = F.lit(False) if once is None else F.coalesce(once, F.lit(False))
    seasonal, monthly, daily, weekly = (~once & (status == s) for s in ("SEASONAL", "MONTHLY RECURRING", "DAILY", "WEEKLY RECURRING"))
    none = F.lit(None).cast("int")

    # Seasons, months and years (of daily rules) run from a day of one month to a day of another, counted
    # from year 0, every so many months. One can begin before the first day and reach into it.
    def month(day: str) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    valid = F.col("start_month").between(1, 12) & F.col("end_month").between(1, 12)
    january = (F.year("_lo") - 1) * 12
    months = (F.when(seasonal & valid, F.sequence(january + F.col("start_month") - 1, F.year("_hi") * 12 + F.col("start_month") - 1, F.lit(12)))
              .when(monthly, F.sequence(month("_lo") - 1, month("_hi"))).when(daily, F.sequence(january + 12, F.year("_hi") * 12, F.lit(12))))
    first_day, last_day = F.coalesce("start_day", F.lit(1)), F.coalesce("end_day", F.lit(31))
    # Weeks run from one weekday to another, all else from the first day to the last.
    monday = F.unix_date("_lo") - F.pmod(F.dayofweek("_lo") + 5, F.lit(7)) - 7
    days = F.when(weekly, F.sequence(monday, F.unix_date("_hi"), F.lit(7))).when(once, F.array(F.unix_date("_lo")))
    weekdays = F.array(*map(F.lit, WEEKDAYS))
    sw, ew = (F.nullif(F.array_position(weekdays, F.col(c)).cast("int"), F.lit(0)) for c in ("start_day_of_week_use", "end_day_of_week_use"))
    sw, ew = F.coalesce(sw, F.lit(1)) - 1, F.coalesce(ew, F.lit(7)) - 1
    # worked out once per rule: the rows of each number only add and compare
    timed = rules.select(
        *columns, "_lo", "_hi", F.coalesce(seasonal | monthly | daily, F.lit(False)).alias("_by_month"),
        F.when(daily, 1).when(seasonal | monthly, first_day).when(weekly, sw).otherwise(0).cast("int").alias("_from"),
        F.when(daily, 31).when(seasonal | monthly, last_day).when(weekly, F.when(ew < sw, ew + 7).otherwise(ew))
        .otherwise(F.datediff("_hi", "_lo")).cast("int").alias("_to"),
        F.when(seasonal, F.col("end_month") - F.col("start_month")).when(daily, 11).when(monthly, 0).otherwise(none).cast("int").alias("_months"),
        F.when(monthly, 1).otherwise(12).alias("_every"),
        F.when((seasonal | monthly) & (F.col("start_time") == LATE_START_TIME), 1).otherwise(0).alias("_late"),
        F.when((seasonal | monthly) & (F.col("end_time") == EARLY_END_TIME), 1).otherwise(0).alias("_early"),
        F.coalesce(months, days).alias("_numbers"))
    each = timed.withColumn("_n", F.explode("_numbers"))

    def day_of(number: Column, day: str) -> Column:
        return _day_in_month(F.make_date(F.floor(number / 12).cast("int"), F.pmod(number, F.lit(12)) + 1, F.lit(1)), F.col(day))

    n, by_month = F.col("_n"), F.col("_by_month")
    start, end = day_of(n, "_from"), day_of(n + F.col("_months"), "_to")
    end = F.when(end < start, day_of(n + F.col("_months") + F.col("_every"), "_to")).otherwise(end)
    start = F.when(by_month, F.date_add(start, F.col("_late"))).otherwise(F.date_from_unix_date(n + F.col("_from")))
    end = F.when(by_month, F.date_sub(end, F.col("_early"))).otherwise(F.date_from_unix_date(n + F.col("_to")))
    return each.select(*columns, F.greatest(start, "_lo").alias("occurrence_start"), F.least(end, "_hi").alias("occurrence_end")).where(
        F.col("occurrence_start") <= F.col("occurrence_end"))


def recurring_occurrences(history: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """One row per occurrence of each recurring rule within its period of force and the years given.

    Without years, all that the history covers count (see `calendar_years`). Seasonal rules recur
    once a year from their start month and day to their end month and day (into the next year when
    the end comes first); monthly rules each month between their start and end days; weekly rules
    each week between their start and end weekdays; daily rules every day, reported as one span per
    year. Missing days or weekdays take the whole month or week, and a day that a month lacks is
    its last day. A start at 11:59 PM counts from the next day, an end at 12:01 AM until the day
    before. A season without a valid start and end month gives no rows.

    Rows that can give the same occurrence are dealt to one task before they are expanded, so
    occurrences never leave the task that works them out.
    """
    named = [ID, "fmp", "sector_use", "spp_name", "management_type_use", "value"]
    recurs = (F.col("status_type") == "RECURRING") & F.col(ID).isNotNull() & F.col("start_date").isNotNull()
    rules, first_year, last_year = _rules_and_years(history, recurs, [*named, *TIMING_COLUMNS], first_year, last_year)
    rules = written(rules, "recurring")
    dealt = rules.repartition(max(1, rules.count() // RULES_PER_TASK), *named)
    return dated_occurrences(dealt, first_year, last_year).select(
        *named, "management_status", F.year("occurrence_start").alias("year"), "occurrence_start", "occurrence_end",
        (F.datediff("occurrence_end", "occurrence_start") + 1).cast("int").alias("days")).distinct()


GROUP = ["fmp", "sector_use", "spp_name"]


def closed_days_per_year(history: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Days of each year on which a plan, sector and species is closed.

    Without years, all that the history covers count (see `calendar_years`).

    Closures (value CLOSE) and reopenings (value OPEN) give periods: one-time rules their period of
    force, seasonal ones their yearly seasons. A day is closed when a closure covers it and no
    reopening does. Computed as a sweep over period boundaries, never day by day: +1/−1 events per
    kind are summed per day and run through in date order, with each year's first day added as a
    boundary so that every segment lies in one year.
    """
    closures = ((F.col("management_type_use") == "CLOSURE") & F.col("value").isin("CLOSE", "OPEN")
                & F.col(ID).isNotNull() & F.col("start_date").isNotNull())
    for c in GROUP:
        closures &= F.col(c).isNotNull()
    columns = [*GROUP, ID, "management_type_use", "value", "status_type", *TIMING_COLUMNS]
    rows, first_year, last_year = _rules_and_years(history, closures, columns, first_year, last_year)
    once = _periods(rows.where(F.col("status_type") != "RECURRING")
                    .select(*GROUP, ID, "value", "start_date", "end_date").distinct(), first_year, last_year)
    once = once.select(*GROUP, "value", F.col("_lo").alias("s"), F.col("_hi").alias("e"))
    seasons = recurring_occurrences(rows.where(F.col("management_status") == "SEASONAL"), first_year, last_year)
    seasons = seasons.select(*GROUP, "value", F.col("occurrence_start").alias("s"), F.col("occurrence_end").alias("e"))
    periods = once.unionByName(seasons)
    closing = F.col("value") == "CLOSE"
    events = periods.select(*GROUP, F.inline(F.array(
        F.struct(F.col("s").alias("day"), F.when(closing, 1).otherwise(0).alias("dc"),
                 F.when(closing, 0).otherwise(1).alias("do")),
        F.struct(F.date_add("e", 1).alias("day"), F.when(closing, -1).otherwise(0).alias("dc"),
                 F.when(closing, 0).otherwise(-1).alias("do")))))
    groups = periods.select(*GROUP).distinct()
    bounds = groups.select(*GROUP, F.explode(F.sequence(F.lit(first_year), F.lit(last_year + 1))).alias("_y")).select(
        *GROUP, F.make_date("_y", F.lit(1), F.lit(1)).alias("day"), F.lit(0).alias("dc"), F.lit(0).alias("do"))
    per_day = events.unionByName(bounds).groupBy(*GROUP, "day").agg(F.sum("dc").alias("dc"), F.sum("do").alias("do"))
    w = Window.partitionBy(*GROUP).orderBy("day")
    running = per_day.select(
        *GROUP, "day",
        F.sum("dc").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("closures"),
        F.sum("do").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("reopenings"),
        F.lead("day").over(w).alias("_next"))
    closed = running.where((F.col("closures") > 0) & (F.col("reopenings") == 0) & F.col("_next").isNotNull()
                           & (F.year("day") <= last_year))
    return closed.groupBy(*GROUP, F.year("day").alias("year")).agg(
        F.sum(F.datediff("_next", "day")).cast("int").alias("closed_days"))
