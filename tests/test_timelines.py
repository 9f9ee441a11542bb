"""Timelines of overlapping rules against a count of every single day, and the version archive
against time travel."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rows import export_rows
from tidemark.operators import timeline, versions
from tidemark.plans import jobs

LAST = dt.date(2024, 12, 31)
DAY = dt.timedelta(days=1)


def days_of(first: dt.date, last: dt.date):
    while first <= last:
        yield first
        first += DAY


@pytest.fixture(scope="module")
def odd_history(spark, data_dir):
    return jobs.current_history(spark, f"{data_dir}/odd").cache()


def spans_of(history, columns: list[str]) -> set[tuple]:
    return {tuple(r) for r in timeline.rule_spans(history, columns, LAST).collect()}


def runs(status: dict[dt.date, object]) -> list[tuple]:
    """Longest runs of days with one status."""
    out: list[list] = []
    for day in sorted(status):
        if out and out[-1][2] == status[day] and out[-1][1] + DAY == day:
            out[-1][1] = day
        else:
            out.append([day, day, status[day]])
    return [tuple(r) for r in out]


def check_calendar(history) -> int:
    rows = history.where("reg_removed = 0 and regulation_id is not null and management_type_use = 'CLOSURE' and value in ('CLOSE', 'OPEN')")
    deciding: dict = defaultdict(dict)
    for *group, zone, value, first, last in spans_of(rows, [*timeline.CALENDAR_GROUP, "zone_use", "value"]):
        for day in days_of(first, last):
            claim = deciding[tuple(group)].setdefault(day, {})
            claim[zone] = max(claim.get(zone, (dt.date.min, False)), (first, value == "CLOSE"))
    want = set()
    for group, days in deciding.items():
        status = {d: "CLOSE" if any(closed for _, closed in days.get(d, {}).values()) else "OPEN" for d in days_of(min(days), LAST)}
        want |= {(*group, *run) for run in runs(status)}
    found = [tuple(r) for r in timeline.closure_calendar(history, LAST).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    return len(found)


def check_timeline(history) -> int:
    rows = history.where("reg_removed = 0 and regulation_id is not null and management_type_use <> 'CLOSURE'")
    governs: dict = defaultdict(dict)
    for *group, rule, value, units, first, last in spans_of(rows, [*timeline.RULE_GROUP, "regulation_id", "value", "value_units"]):
        for day in days_of(first, last):
            claim = governs[tuple(group)].get(day)
            if claim is None or (first, rule) > claim[:2]:
                governs[tuple(group)][day] = (first, rule, value, units)
    want = {(*group, *run[:2], *run[2]) for group, days in governs.items() for run in runs({d: c[1:] for d, c in days.items()})}
    found = [tuple(r) for r in timeline.governing_rule_timeline(history, LAST).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    return len(found)


def test_timelines_of_the_tables_equal_a_count_of_every_day(odd_history):
    some = odd_history.where("pmod(hash(fmp, spp_name), 16) = 0").cache()
    assert check_calendar(some) > 10
    assert check_timeline(some) > 10


def made_up(spark, rows: list[dict], **common):
    """History rows made up for the test: each dict gives some columns, the rest are null."""
    columns = {**dict.fromkeys([*timeline.RULE_GROUP, "value", "value_units", *timeline.TIMING_COLUMNS, "regulation_id"]), "reg_removed": 0, "adjustment": 0}
    kinds = {"regulation_id": "long", "reg_removed": "int", "adjustment": "int", "start_date": "date", "end_date": "date", "start_month": "int",
             "start_day": "int", "end_month": "int", "end_day": "int"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple((columns | common | {"regulation_id": i} | r).values()) for i, r in enumerate(rows)], schema)


def test_an_older_rule_returns_when_a_newer_one_ends(spark):
    D = dt.date
    rows = [dict(start_date=D(2020, 1, 1), value="10"), dict(start_date=D(2020, 3, 1), end_date=D(2020, 3, 31), value="5"),
            dict(start_date=D(2020, 3, 1), end_date=D(2020, 3, 10), value="4"), dict(start_date=D(2021, 1, 1), end_date=D(2020, 1, 1)),
            dict(start_date=D(2025, 1, 1)), dict(start_date=D(2020, 2, 1), end_date=D(2020, 2, 9), reg_removed=1)]
    history = made_up(spark, rows, management_type_use="TRIP LIMIT")
    found = timeline.governing_rule_timeline(history, LAST).select("period_start", "period_end", "regulation_id", "value").collect()
    assert sorted(map(tuple, found)) == [
        (D(2020, 1, 1), D(2020, 2, 29), 0, "10"), (D(2020, 3, 1), D(2020, 3, 10), 2, "4"),
        (D(2020, 3, 11), D(2020, 3, 31), 1, "5"), (D(2020, 4, 1), LAST, 0, "10")]
    assert timeline.governing_rule_timeline(history.limit(0), LAST).count() == 0
    assert timeline.closure_calendar(history, LAST).count() == 0


def test_timelines_of_one_very_large_group(spark):
    rows = [dict(start_date=dt.date(2010, 1, 1) + i * 7 % 5000 * DAY, end_date=dt.date(2010, 1, 1) + (i * 7 % 5000 + i * 31 % 9 - 3) * DAY,
                 value="CLOSE" if i % 3 else "OPEN", zone_use=f"Z{i % 5}" if i % 5 else None) for i in range(3000)]
    weekly = dict(start_date=dt.date(2024, 1, 1), end_date=dt.date(2024, 2, 20), management_status="WEEKLY RECURRING",
                  start_day_of_week_use="SATURDAY", end_day_of_week_use="MONDAY", value="CLOSE", zone_use="Z9")
    assert check_calendar(made_up(spark, [*rows, weekly], management_type_use="CLOSURE")) > 1
    for row in rows[::7]:
        row["end_date"] += 700 * DAY
    assert check_timeline(made_up(spark, rows, management_type_use="BAG LIMIT", zone_use=None)) > 100


def test_redundant_rules_equal_a_count_without_each_rule(spark):
    draw = random.Random(3)
    rows = []
    for i in range(160):
        start = dt.date(2024, 1, 1) + draw.randrange(200) * DAY
        rows.append(dict(start_date=start, end_date=start + draw.randrange(-1, 90) * DAY, value=draw.choice(["1", "1", "2", None]),
                         spp_name=f"S{i % 12}", adjustment=int(i % 9 == 0), management_type_use="BAG LIMIT"))
    history = made_up(spark, rows)

    def governed(spans) -> dict:
        best: dict = {}
        for group, rule, value, first, last in spans:
            for day in days_of(first, last):
                best[group, day] = max(best.get((group, day), (dt.date.min, -1, None)), (first, rule, value), key=lambda c: c[:2])
        return best

    spans = [(r["spp_name"], i, r["value"], r["start_date"], r["end_date"]) for i, r in enumerate(rows) if r["end_date"] >= r["start_date"]]
    full = governed(spans)
    want = set()
    for _, rule, *_ in spans:
        without = governed([s for s in spans if s[1] != rule])
        if rows[rule]["adjustment"] == 0 and all(k in without and without[k][2] == c[2] for k, c in full.items()):
            want.add((rule, rows[rule]["value"], any(c[1] == rule for c in full.values())))
    found = timeline.redundant_rules(history, LAST).select("regulation_id", "value", "governs").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 3 and {w[2] for w in want} == {True, False}


def test_landings_meet_the_period_of_their_day(spark):
    D = dt.date
    calendar = spark.createDataFrame([("P", None, None, "S", D(2020, 1, 10), D(2020, 1, 20), "CLOSE"), ("P", None, None, "S", D(2020, 1, 21), LAST, "OPEN")],
                                     "fmp string, sector_use string, spp_type string, spp_name string, period_start date, period_end date, status string")
    days = [(D(2019, 5, 1), 1.0), (D(2020, 1, 9), 2.0), (D(2020, 1, 10), 4.0), (D(2020, 1, 10), 4.0), (D(2020, 1, 20), None), (D(2020, 1, 21), 8.0)]
    landings = spark.createDataFrame([("P", None, None, "S", *d) for d in days] + [("Q", "R", None, "S", D(2020, 1, 15), 1.0)],
                                     "fmp string, sector_use string, spp_type string, spp_name string, day date, catch double")
    assert sorted(map(tuple, timeline.landings_in_closures(landings, calendar).collect()), key=str) == [
        ("P", None, 2019, 1, 0, 0.0), ("P", None, 2020, 5, 3, 8.0), ("Q", "R", 2020, 1, 0, 0.0)]


def test_catch_counts_against_the_limit_of_its_day(spark):
    D = dt.date
    periods = [(D(2020, 1, 1), D(2020, 6, 30), "1,000", "POUNDS", "QUOTA"), (D(2020, 7, 1), D(2020, 12, 1), "50.5", "POUNDS", "QUOTA"),
               (D(2020, 1, 1), LAST, "5", "POUNDS", "SIZE LIMIT"), (D(2021, 1, 1), LAST, "NONE", "POUNDS", "QUOTA")]
    group = "fmp string, sector_use string, spp_type string, spp_name string, zone_use string, management_type_use string, value_type string, value_rate string"
    timelines = spark.createDataFrame([("P", None, None, "S", None, kind, None, None, a, b, value, units) for a, b, value, units, kind in periods],
                                      f"{group}, period_start date, period_end date, value string, value_units string")
    types = spark.createDataFrame([("QUOTA", "Catch Limits"), ("QUOTA", "Catch Limits"), ("SIZE LIMIT", "Other")], "management_type string, management_category string")
    limits = timeline.catch_limits(timelines, types)
    assert sorted(r.limit for r in limits.collect()) == [50.5, 1000.0]
    days = [(D(2019, 12, 31), 9.0), (D(2020, 2, 1), 40.0), (D(2020, 2, 1), None), (D(2020, 7, 2), 20.0), (D(2020, 8, 1), 3.0), (D(2020, 12, 2), 7.0)]
    landings = spark.createDataFrame([("P", None, None, "S", None, "QUOTA", None, None, *d) for d in days], f"{group}, day date, catch double")
    found = timeline.catch_against_limits(landings, limits).select("year", "landings", "catch", "reached_on", "catch_after").collect()
    assert [tuple(r) for r in found] == [(2020, 4, 63.0, D(2020, 7, 2), 3.0)]


def test_the_archive_knows_what_time_travel_finds(spark, data_dir):
    export = jobs._export(spark, f"{data_dir}/odd")
    archive = versions.version_archive(export).cache()
    times = [r[0] for r in export.select("exported_at").distinct().orderBy("exported_at").collect()]
    for at in (times[0], times[20], times[55], times[-1]):
        known = archive.where((F.col("exported_at") <= F.lit(at)) & (F.col("superseded_at").isNull() | (F.col("superseded_at") > F.lit(at))))
        want = versions.export_as_of(export, at.replace(tzinfo=dt.timezone.utc))
        assert sorted(map(tuple, known.drop("superseded_at").collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_the_archive_skips_late_versions_and_repeats_redelivered_ones(spark):
    at = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    rows = [(1, at[3], at[3]), (1, at[1], at[4]), (1, at[3], at[5]), (2, None, at[3]), (2, None, at[4]), (2, at[0], at[5]), (2, None, at[6])]
    export = export_rows(spark, [dict(regulation_id=i, last_modified=m, exported_at=e) for i, m, e in rows] * 2)
    found = versions.version_archive(export).select("regulation_id", "exported_at", "superseded_at").collect()
    assert sorted(map(tuple, found)) == [(1, at[3], at[5]), (1, at[5], None), (2, at[3], at[4]), (2, at[4], at[5]), (2, at[5], None)]


def test_a_span_that_newer_rules_outlast_is_forgotten():
    """Days are numbers here; all rules are made up for the test."""
    spans = [("G", 0, 1, 9), ("G", 2, 2, 3), ("G", 4, 3, 20), ("G", 4, 4, 5), ("H", 1, 5, 1)]
    assert list(timeline._ruling(iter(spans))) == [
        ("G", 1, None, 0, 1), ("G", 2, None, 2, 3), ("G", 4, None, 4, 5), ("G", 3, None, 6, 20), ("H", 5, None, 1, 1)]
    assert [piece[1:3] for piece in timeline._ruling(iter(spans), ranks=2)] == [(1, None), (2, 1), (4, 3), (3, 1), (3, None), (5, None)]


def _exchanged_rows(df) -> int:
    """Rows of the largest exchange that a finished DataFrame's plan holds."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    found, waiting = 0, [plan]
    while waiting:
        node = waiting.pop()
        if "Exchange" in node.nodeName() and node.metrics().contains("shuffleRecordsWritten"):
            found = max(found, node.metrics().apply("shuffleRecordsWritten").value())
        if "QueryStage" in node.nodeName():
            waiting.append(node.plan())
        waiting += [node.children().apply(k) for k in range(node.children().size())]
    return found


@pytest.mark.parametrize("kind", ["CLOSURE", "TRIP LIMIT"])
def test_occurrences_of_a_weekly_rule_are_not_exchanged(spark, kind):
    weekly = dict(start_date=dt.date(2010, 1, 1), management_status="WEEKLY RECURRING", start_day_of_week_use="MONDAY",
                  end_day_of_week_use="FRIDAY", value="CLOSE")
    history = made_up(spark, [weekly | {"spp_name": f"S{i}"} for i in range(5)], management_type_use=kind)
    found = (timeline.closure_calendar if kind == "CLOSURE" else timeline.governing_rule_timeline)(history, LAST)
    assert found.where("status = 'CLOSE'" if kind == "CLOSURE" else "true").count() == 5 * 784
    assert 0 < _exchanged_rows(found) <= 20
