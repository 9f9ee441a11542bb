"""Who governs when: overlapping periods of force turned into timelines without overlaps.

Where periods overlap, the one that began last rules, and an older one returns when it ends. The rules
of a group are dealt to one task before their periods are worked out, so the many periods of recurring
rules never leave it. They pass in the order in which they begin. A period is forgotten once newer ones
outlast it, so what a task remembers is bounded by the days of a timeline, not by the rules of a group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.recurring import TIMING_COLUMNS, dated_occurrences
from tidemark.session import written

ID = "regulation_id"
CALENDAR_GROUP = ["fmp", "sector_use", "spp_type", "spp_name"]
RULE_GROUP = ["fmp", "sector_use", "spp_type", "spp_name", "zone_use", "management_type_use", "value_type", "value_rate"]
# Statuses of rules that apply during their dated occurrences only, not all through their period of force.
OCCURRING = ["SEASONAL", "MONTHLY RECURRING", "WEEKLY RECURRING"]
RULES_PER_TASK = 20_000
PERIODS_AT_ONCE = 50_000


def last_day_of(export: DataFrame) -> dt.date:
    """Where timelines end: the last day of the year of the latest export."""
    year = export.agg(F.max(F.year("exported_at"))).first()[0]
    return dt.date(year or 1970, 12, 31)


def rule_spans(rows: DataFrame, columns: list[str], last_day: dt.date) -> DataFrame:
    """Days on which rules apply, up to `last_day`: `columns`, first and last; repeated rows repeat theirs.

    Recurring closures and limits apply during each occurrence, all others from start to end date.
    Rules without a start date and spans without days are left out.
    """
    rows = rows.where(F.col("start_date").isNotNull() & (F.col("start_date") <= F.lit(last_day)))
    occurring = F.coalesce(F.col("management_status").isin(OCCURRING), F.lit(False))
    rows = rows.select(*dict.fromkeys([*columns, *TIMING_COLUMNS])).withColumn(
        "end_date", F.when(occurring, F.col("end_date")).otherwise(F.least(F.coalesce("end_date", F.lit(last_day)), F.lit(last_day))))
    return dated_occurrences(rows, 1, last_day.year, once=~occurring).select(
        *columns, F.col("occurrence_start").alias("first"), F.col("occurrence_end").alias("last"))


def _key(columns: list[str]) -> tuple[Column, Column]:
    """Two hashes that stand for one combination of the columns; nulls are equal."""
    text = F.to_json(F.struct(*columns))
    return F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")


def _spans_in_order(rows: DataFrame, columns: list[str], last_day: dt.date) -> DataFrame:
    """Spans of the rules of each group (a, b), all in one task, by the rest of `columns`, where `first` is
    the day on which a span begins. Days are numbers."""
    tasks = max(1, rows.count() // RULES_PER_TASK)
    kept = [c for c in columns if c != "first"]
    dealt = rows.select(*dict.fromkeys(["a", "b", *kept, *TIMING_COLUMNS])).repartition(tasks, "a", "b")
    spans = rule_spans(dealt, ["a", "b", *kept], last_day).select(
        "a", "b", *[F.unix_date("first").alias(c) if c == "first" else c for c in columns], F.unix_date("last").alias("last"))
    return spans.sortWithinPartitions("a", "b", *columns)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns), strict=True) for batch in batches)


def _ruling(spans: Iterator[tuple], ranks: int = 1) -> Iterator[tuple]:
    """Who rules when: (group, rule, next rule, first day, last day) without overlaps, in order.

    `spans` gives (group, first, rule, last) by group, first day and rule: a later span goes before
    those before it. With `ranks` of 2, the next rule is the one that would rule without the first, or
    None. Neighbouring days with the same rules can come in several pieces.
    """
    group, day, line = None, 0, []  # in line: [rule, last day, a newer rule that lasts as long]
    for new_group, first, rule, last in chain(spans, [(None, 0, None, 0)]):
        while line and (new_group != group or day < first):
            top = line[-1]
            if top[1] < day:
                line.pop()
                continue
            end, following = top[1] if new_group != group else min(top[1], first - 1), None
            at = len(line) - 2
            while ranks > 1 and at >= 0 and following is None:
                if line[at][1] < day:
                    del line[at]
                elif line[at][0] != top[0]:
                    following, end = line[at][0], min(end, line[at][1])
                at -= 1
            yield group, top[0], following, day, end
            day = end + 1
        group, day = new_group, first
        # spans that newer ones of enough rules outlast never count again
        at, longer = len(line) - 1, set()
        while at >= 0:
            other = line[at]
            if other[1] > last:
                longer.add(other[0])
                if len(longer) == ranks:
                    break
            elif ranks == 1 or other[0] == rule or other[2] not in (None, rule):
                del line[at]
            else:
                other[2] = rule
            at -= 1
        line.append([rule, last, None])


def _joined(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Joins neighbouring pieces (group, status, first day, last day) of one group and status."""
    run = None
    for group, status, first, last in pieces:
        if run and run[0] == group and run[1] == status and run[3] + 1 == first:
            run[3] = last
            continue
        if run:
            yield tuple(run)
        run = [group, status, first, last]
    if run:
        yield tuple(run)


def _packed(periods: Iterator[tuple], status: str, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows a, b, status, starts and ends: the periods ((a, b), status, first, last) in a few lists for each."""
    for some in batched(periods, PERIODS_AT_ONCE):
        found: dict[tuple, tuple[list, list]] = {}
        for group, value, first, last in some:
            starts, ends = found.setdefault((*group, value), ([], []))
            starts.append(first)
            ends.append(last)
        offsets = pa.array(np.cumsum([0, *(len(starts) for starts, _ in found.values())]), pa.int32())
        days = [pa.array(list(chain.from_iterable(x[k] for x in found.values())), pa.int32()).cast(pa.date32()) for k in (0, 1)]
        a, b, values = zip(*found, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(values, kind),
                                          *(pa.ListArray.from_arrays(offsets, d) for d in days)], ["a", "b", status, "starts", "ends"])


def _unpacked(periods: DataFrame, columns: list[str], others: list[str]) -> DataFrame:
    """One row per period of the lists that `_packed` makes."""
    return periods.select(*columns, *others, F.inline(F.arrays_zip(F.col("starts").alias("period_start"), F.col("ends").alias("period_end")))).select(
        *columns, "period_start", "period_end", *others)


def _rules(history: DataFrame) -> DataFrame:
    """Rows of the rules that govern a group other than closures."""
    rows = history.where((F.col("reg_removed") == 0) & F.col(ID).isNotNull() & (F.col("management_type_use") != "CLOSURE"))
    return written(rows.select(*_key(RULE_GROUP), *RULE_GROUP, ID, "value", "value_units", "adjustment", *TIMING_COLUMNS).distinct(), "rules")


def governing_rule_timeline(history: DataFrame, last_day: dt.date) -> DataFrame:
    """Which regulation governs each plan, sector, species, zone and type of limit at any time.

    Takes the merged history (one version per regulation). Closures and regulations switched off don't
    count; see `rule_spans` for when a rule applies. Of those that apply on a day, the one whose span
    began last governs, on a tie the greatest regulation_id: an adjustment suspends an older rule while it
    applies. One row per longest run of days governed by one regulation, both ends included; days
    without a rule have none. Nulls in a group's columns are equal.
    """
    rows = _rules(history)

    def governing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = (((a, b), first, rule, last) for a, b, first, rule, last in _rows(batches))
        pieces = ((group, rule, first, last) for group, rule, _, first, last in _ruling(spans))
        return _packed(_joined(pieces), ID, pa.int64())

    periods = _spans_in_order(rows, ["first", ID], last_day).mapInArrow(governing, f"a long, b long, {ID} long, starts array<date>, ends array<date>")
    named = rows.select("a", "b", *RULE_GROUP, ID, "value", "value_units").distinct()
    return _unpacked(periods.join(named, ["a", "b", ID]), RULE_GROUP, [ID, "value", "value_units"])


def redundant_rules(history: DataFrame, last_day: dt.date) -> DataFrame:
    """Regulations without which the same values would be in force on every day up to `last_day`.

    Takes groups, spans and the governing rule from `governing_rule_timeline`. Wherever a regulation
    governs, the next in line must have the same value and units; a regulation that never governs is
    redundant too. Each is judged alone, so two equal rules are both redundant. Adjustments never are.
    Returns regulation_id, fmp, management_type_use, value, value_units and governs.
    """
    rows = _rules(history)

    def in_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each rule that applies, as `next` of none; each that governs, with the next in line at the time."""
        applying: set[int] = set()

        def seen(spans: Iterator[tuple]) -> Iterator[tuple]:
            for a, b, first, rule, last in spans:
                applying.add(rule)
                yield (a, b), first, rule, last

        for some in batched(_ruling(seen(_rows(batches)), ranks=2), PERIODS_AT_ONCE):
            found = [(*group, rule, following, True) for group, rule, following in dict.fromkeys(x[:3] for x in some)]
            found += [(None, None, rule, None, False) for rule in applying]
            applying.clear()
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.bool_() if k == 4 else pa.int64()) for k, c in enumerate(zip(*found, strict=True))],
                                             ["a", "b", ID, "next", "rules"])

    met = written(_spans_in_order(rows, ["first", ID], last_day).mapInArrow(in_line, f"a long, b long, {ID} long, next long, rules boolean"), "in-line")
    pairs = met.where("rules").drop("rules").distinct()
    values = rows.select("a", "b", ID, F.struct("value", "value_units").alias("gives")).distinct()
    compared = pairs.join(values, ["a", "b", ID]).join(
        values.select("a", "b", F.col(ID).alias("next"), F.col("gives").alias("next_gives")), ["a", "b", "next"], "left")
    governing = compared.groupBy(ID).agg(F.max(F.col("next_gives").isNull() | (F.to_json("gives") != F.to_json("next_gives"))).alias("needed"))
    applying = met.select(ID).distinct().join(
        rows.where("adjustment is null or adjustment <> 1").select(ID, "fmp", "management_type_use", "value", "value_units").distinct(), ID)
    return applying.join(governing, ID, "left").where("needed is null or not needed").select(
        ID, "fmp", "management_type_use", "value", "value_units", F.col("needed").isNotNull().alias("governs"))


def closure_calendar(history: DataFrame, last_day: dt.date) -> DataFrame:
    """Open and closed periods of each plan, sector and species, from its first closure rule to `last_day`.

    Takes the merged history's closures and reopenings. In each zone the rule whose span began last
    decides, on a tie the closure; the group is closed on days when any of its zones is. Periods
    alternate without gaps, both ends included. Nulls in a group's columns are equal.
    """
    rows = history.where((F.col("reg_removed") == 0) & F.col(ID).isNotNull() & (F.col("management_type_use") == "CLOSURE")
                         & F.col("value").isin("CLOSE", "OPEN"))
    rows = written(rows.select(*_key(CALENDAR_GROUP), F.xxhash64(F.to_json(F.struct("zone_use"))).alias("zone"), *CALENDAR_GROUP,
                               (F.col("value") == "CLOSE").alias("closed"), *TIMING_COLUMNS).distinct(), "closures")
    end = (last_day - dt.date(1970, 1, 1)).days

    def calendar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = (((a, b, zone), first, closed, last) for a, b, zone, first, closed, last in _rows(batches))
        return _packed(_closed_or_open(_ruling(spans), end), "closed", pa.bool_())

    periods = _spans_in_order(rows, ["zone", "first", "closed"], last_day).mapInArrow(
        calendar, "a long, b long, closed boolean, starts array<date>, ends array<date>")
    named = periods.join(rows.select("a", "b", *CALENDAR_GROUP).distinct(), ["a", "b"])
    return _unpacked(named.withColumn("status", F.when(F.col("closed"), "CLOSE").otherwise("OPEN")), CALENDAR_GROUP, ["status"])


def _closed_or_open(pieces: Iterator[tuple], end: int) -> Iterator[tuple]:
    """Alternating periods ((a, b), closed, first day, last day) from a group's first span to the day `end`.

    `pieces` says for each zone in turn when it is open or closed; one closed zone closes the group.
    """
    def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        out: list[tuple[int, int]] = []
        for first, last in sorted(spans):
            if out and first <= out[-1][1] + 1:
                out[-1] = out[-1][0], max(last, out[-1][1])
            else:
                out.append((first, last))
        return out

    for group, own in groupby(pieces, lambda piece: piece[0][:2]):
        begin, closed, limit = end, [], PERIODS_AT_ONCE
        for _, is_closed, _, first, last in own:
            begin = min(begin, first)
            if is_closed:
                closed.append((first, last))
            if len(closed) > limit:
                closed = merged(closed)
                limit = 2 * len(closed) + PERIODS_AT_ONCE
        for first, last in merged(closed):
            if begin < first:
                yield group, False, begin, first - 1
            yield group, True, first, last
            begin = last + 1
        if begin <= end:
            yield group, False, begin, end


def _daily(landings: DataFrame, group: list[str]) -> DataFrame:
    """Landings and catch per group and day; a and b stand for the group's columns."""
    return landings.select(*_key(group), "day", "catch").groupBy("a", "b", "day").agg(
        F.count("*").alias("landings"), F.sum(F.coalesce("catch", F.lit(0.0))).alias("catch"))


def landings_in_closures(landings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Landings and catch per plan, sector and year, and how much of both fell in closed periods.

    `landings` has the columns of CALENDAR_GROUP, day and catch (null counts 0), one row per landing;
    `calendar` is a `closure_calendar`. Days that it doesn't cover are open. Landings are summed per day
    before they meet the calendar, where each day takes the status of the period that began last. A
    group's names stay behind until its days are summed per year.
    """
    daily = _daily(landings, CALENDAR_GROUP)
    starts = calendar.select(*_key(CALENDAR_GROUP), F.col("period_start").alias("day"), "status", F.lit(0).alias("order"))
    both = starts.unionByName(daily.withColumn("order", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy("a", "b").orderBy("day", "order").rowsBetween(Window.unboundedPreceding, 0)
    closed = F.col("status_then") == "CLOSE"
    met = both.withColumn("status_then", F.last("status", ignorenulls=True).over(so_far)).where("landings is not null")
    per_group = met.groupBy("a", "b", F.year("day").alias("year")).agg(
        F.sum("landings").alias("landings"),
        F.sum(F.when(closed, F.col("landings")).otherwise(0)).alias("closed_landings"),
        F.sum(F.when(closed, F.col("catch")).otherwise(0.0)).alias("closed_catch"))
    named = landings.select(*_key(CALENDAR_GROUP), "fmp", "sector_use").distinct()
    return per_group.join(named, ["a", "b"]).groupBy("fmp", "sector_use", "year").agg(
        *[F.sum(c).alias(c) for c in ("landings", "closed_landings", "closed_catch")])


def catch_limits(timeline: DataFrame, mgmt_types: DataFrame) -> DataFrame:
    """Periods of a `governing_rule_timeline` in which a catch limit in pounds governs, with its `limit`.

    A limit is a rule of a type that the type lookup lists under Catch Limits, with a plain number as value.
    """
    types = mgmt_types.where(F.col("management_category") == "Catch Limits").select(F.col("management_type").alias("management_type_use")).distinct()
    number = F.replace("value", F.lit(","), F.lit(""))
    limits = timeline.where((F.col("value_units") == "POUNDS") & number.rlike(r"^[0-9]+(\.[0-9]+)?$"))
    return limits.join(types, "management_type_use", "left_semi").select(
        *RULE_GROUP, "period_start", "period_end", number.cast("double").alias("limit"))


def catch_against_limits(landings: DataFrame, limits: DataFrame) -> DataFrame:
    """Catch under each limit per year, and the day on which the limit was reached.

    `landings` has the columns of RULE_GROUP, day and catch (null counts 0), one row per landing; `limits`
    comes from `catch_limits`. A landing counts if a limit of its group governs on its day. reached_on is
    the first landing day on which the catch since 1 January is at least the limit governing that day,
    and catch_after what was landed on later days of that year. Landings are summed per day first, so a
    group has at most one row per day, however many landings it has. Its names are added at the end.
    """
    daily = _daily(landings, RULE_GROUP)
    starts = limits.select(*_key(RULE_GROUP), F.col("period_start").alias("day"), F.struct("period_end", "limit").alias("rule"), F.lit(0).alias("order"))
    both = starts.unionByName(daily.withColumn("order", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy("a", "b").orderBy("day", "order").rowsBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("rule", F.last("rule", ignorenulls=True).over(so_far)).where(
        F.col("landings").isNotNull() & (F.col("day") <= F.col("rule.period_end"))).withColumn("year", F.year("day"))
    in_year = Window.partitionBy("a", "b", "year")
    total = F.sum("catch").over(in_year.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    reached = met.withColumn("total", total).withColumn(
        "reached_on", F.min(F.when(F.col("total") >= F.col("rule.limit"), F.col("day"))).over(in_year))
    per_year = reached.groupBy("a", "b", "year").agg(
        F.sum("landings").alias("landings"), F.sum("catch").alias("catch"), F.first("reached_on").alias("reached_on"),
        F.sum(F.when(F.col("day") > F.col("reached_on"), F.col("catch")).otherwise(0.0)).alias("catch_after"))
    named = limits.select(*_key(RULE_GROUP), *RULE_GROUP).distinct()
    return per_year.join(named, ["a", "b"]).select(*RULE_GROUP, "year", "landings", "catch", "reached_on", "catch_after")
