"""Queries whose result SQL cannot state simply: checked against brute force, tolerances of their
sketches, held-out accuracy, and the merge guarantees of the merged history."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rows import empty_fixes, export_rows, type_lookup, zone_lookup
from tidemark.operators import audit, families, predict, recurring, summary
from tidemark.plans import jobs
from tidemark.plans.build import build_history
from tidemark.sources.tables import read_tables


@pytest.fixture(scope="module")
def odd_history(spark, data_dir):
    return jobs.current_history(spark, f"{data_dir}/odd").cache()


def test_rule_families_match_union_find(spark, odd_history):
    rows = odd_history.where(F.col("regulation_id").isNotNull()).select(
        "regulation_id", "cluster", "fr_citation", "effective_date", "fmp").distinct().collect()
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_of: dict[tuple, int] = {}
    for r in rows:
        find(r.regulation_id)
        keys = []
        if r.cluster is not None:
            keys.append(("c", r.cluster))
        if r.fr_citation is not None and r.effective_date is not None and r.fmp is not None:
            keys.append(("r", r.fr_citation, r.effective_date, r.fmp))
        for k in keys:
            if k in first_of:
                union(first_of[k], r.regulation_id)
            else:
                first_of[k] = r.regulation_id
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r[0]: (r[1], r[2]) for r in families.rule_families(odd_history).collect()}
    assert got == want


def test_approx_distinct_is_close(spark, odd_history):
    exact = {(r[0], r[1]): r[2] for r in odd_history.groupBy("fmp", "management_category")
             .agg(F.count_distinct("regulation_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in summary.approx_distinct_by_plan(odd_history).collect()}
    assert approx.keys() == exact.keys()
    close = [abs(approx[k] - n) <= (5 if n < 100 else 0.05 * n) for k, n in exact.items()]
    assert sum(close) >= 0.95 * len(close)


def test_approx_duration_quantiles_rank_error(spark, odd_history):
    spans = defaultdict(list)
    for r in summary.durations(odd_history).collect():
        spans[r["management_category"]].append(r["days"])
    for r in summary.approx_duration_quantiles(odd_history).collect():
        days = sorted(spans[r["management_category"]])
        n = len(days)
        assert r["regulations"] == n
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(days) if d == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_frequent_zones_bounds(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/odd")
    clean_rows = jobs._clean(t)
    n = clean_rows.count()
    exact = {r[0]: r[1] for r in clean_rows.groupBy("zone").count().collect() if r[0] is not None}
    got = {r[0]: r[1] for r in audit.approx_frequent_zones(clean_rows).collect()}
    for z, c in exact.items():
        if c > 0.01 * n:
            assert z in got
        if c < 0.009 * n:
            assert z not in got
    for z, c in got.items():
        assert abs(c - exact[z]) <= 0.001 * n


def _days(a: dt.date, b: dt.date):
    d = a
    while d <= b:
        yield d
        d += dt.timedelta(days=1)


def test_closed_days_match_day_by_day_count(spark):
    # made-up closures, a reopening inside one, and a seasonal closure
    rows = [
        dict(fmp="P", sector="COMMERCIAL", management_type="CLOSURE", management_status="ONCE",
             effective_date="3/1/2020", ineffective_date="6/30/2020"),
        dict(fmp="P", sector="COMMERCIAL", management_type="REOPENING", management_status="ONCE",
             effective_date="4/1/2020", ineffective_date="4/10/2020"),
        dict(fmp="P", sector="COMMERCIAL", management_type="CLOSURE", management_status="SEASONAL",
             effective_date="1/1/2019", ineffective_date="12/31/2021", start_month="12", start_day="15",
             end_month="1", end_day="15"),
        dict(fmp="P", sector="RECREATIONAL", management_type="CLOSURE", management_status="ONCE",
             effective_date="12/20/2023"),
    ]
    history = build_history(export_rows(spark, rows), empty_fixes(spark), type_lookup(spark), zone_lookup(spark))
    got = {(r["sector_use"], r["year"]): r["closed_days"]
           for r in recurring.closed_days_per_year(history, 2019, 2024).collect()}
    closed = defaultdict(set)
    reopened = defaultdict(set)
    for d in _days(dt.date(2020, 3, 1), dt.date(2020, 6, 30)):
        closed["COMMERCIAL"].add(d)
    for d in _days(dt.date(2020, 4, 1), dt.date(2020, 4, 10)):
        reopened["COMMERCIAL"].add(d)
    for y in range(2018, 2022):
        for d in _days(dt.date(y, 12, 15), dt.date(y + 1, 1, 15)):
            if dt.date(2019, 1, 1) <= d <= dt.date(2021, 12, 31):
                closed["COMMERCIAL"].add(d)
    for d in _days(dt.date(2023, 12, 20), dt.date(2024, 12, 31)):
        closed["RECREATIONAL"].add(d)
    want = Counter()
    for sector, days in closed.items():
        for d in days - reopened[sector]:
            want[(sector, d.year)] += 1
    assert got == dict(want)


def test_recurring_occurrences_cover_each_period(spark):
    # made-up recurring rules of each kind
    rows = [
        dict(management_status="SEASONAL", effective_date="6/1/2020", ineffective_date="5/31/2022", start_month="11",
             start_day="1", end_month="2", end_day="28"),
        dict(management_status="MONTHLY RECURRING", effective_date="1/1/2024", ineffective_date="3/31/2024",
             start_day="10", end_day="12"),
        dict(management_status="WEEKLY RECURRING", effective_date="1/1/2024", ineffective_date="1/21/2024",
             start_day_of_week="SATURDAY", end_day_of_week="SUNDAY"),
        dict(management_status="DAILY", effective_date="11/1/2023", ineffective_date="2/1/2024"),
        dict(management_status="WEEKLY RECURRING", effective_date="1/1/2024", ineffective_date="1/8/2024",
             start_day_of_week="SATURDAY", end_day_of_week="MONDAY"),
    ]
    history = build_history(export_rows(spark, rows), empty_fixes(spark), type_lookup(spark), zone_lookup(spark))
    got = sorted((r["regulation_id"], r["occurrence_start"], r["occurrence_end"])
                 for r in recurring.recurring_occurrences(history, 2019, 2024).collect())
    D = dt.date
    want = sorted([
        (1, D(2020, 11, 1), D(2021, 2, 28)),
        (1, D(2021, 11, 1), D(2022, 2, 28)),
        (2, D(2024, 1, 10), D(2024, 1, 12)), (2, D(2024, 2, 10), D(2024, 2, 12)), (2, D(2024, 3, 10), D(2024, 3, 12)),
        (3, D(2024, 1, 6), D(2024, 1, 7)), (3, D(2024, 1, 13), D(2024, 1, 14)), (3, D(2024, 1, 20), D(2024, 1, 21)),
        (4, D(2023, 11, 1), D(2023, 12, 31)), (4, D(2024, 1, 1), D(2024, 2, 1)),
        (5, D(2024, 1, 1), D(2024, 1, 1)), (5, D(2024, 1, 6), D(2024, 1, 8)),
    ])
    assert got == want


def test_category_prediction_held_out_accuracy(spark, odd_history):
    assert predict.held_out_accuracy(odd_history) >= 0.8
    out = predict.predict_missing_category(odd_history)
    blank = odd_history.where(F.col("management_category").isNull() & F.col("regulation_id").isNotNull()) \
        .select("regulation_id").distinct().count()
    assert out.select("regulation_id").distinct().count() == blank
    assert out.where(F.col("predicted_category").isNull()).count() == 0


def _sorted_rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


def test_change_log_of_one_regulation_spread_over_all_tasks(spark):
    # made-up: one regulation with 400 versions (values cycle, some null) plus two small ones
    base = dt.datetime(2020, 1, 1)
    rows = [dict(regulation_id=7, last_modified=base + dt.timedelta(hours=i),
                 value=None if i % 5 == 0 else str(i % 3), notes=str(i // 7)) for i in range(400)]
    rows += [dict(regulation_id=3, last_modified=base, value="A"), dict(regulation_id=3, last_modified=base
                                                                     + dt.timedelta(days=1), value="B"),
             dict(regulation_id=9, last_modified=base, value="X")]
    from tidemark.operators.versions import field_changes
    export = export_rows(spark, rows)
    got = sorted((r[0], r[1], r[2], r[3], r[4]) for r in field_changes(export, ["value", "notes"]).collect())
    want = []
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["regulation_id"]].append(r)
    for rid, versions in by_id.items():
        versions.sort(key=lambda r: r["last_modified"])
        for old, new in zip(versions, versions[1:]):
            for f in ("value", "notes"):
                if old.get(f) != new.get(f):
                    want.append((rid, new["last_modified"], f, old.get(f), new.get(f)))
    assert got == sorted(want, key=lambda t: (t[0], t[1], t[2], str(t[3]), str(t[4])))


def test_sessions_of_one_regulation_spread_over_all_tasks(spark):
    # made-up: one regulation saved 300 times with gaps of 1 to 11 days, plus one other regulation
    from tidemark.operators.versions import edit_sessions
    base = dt.datetime(2020, 1, 1)
    times, t = [], base
    for i in range(300):
        t += dt.timedelta(days=1 + (i * 7) % 11)
        times.append(t)
    rows = [dict(regulation_id=5, last_modified=x) for x in times] + [dict(regulation_id=6, last_modified=base)]
    got = sorted(tuple(r) for r in edit_sessions(export_rows(spark, rows)).collect())
    want, start, prev, n = [], times[0], times[0], 1
    for x in times[1:]:
        if (x - prev).total_seconds() > 7 * 24 * 3600:
            want.append((5, start, prev, n))
            start, n = x, 0
        prev, n = x, n + 1
    want.append((5, start, prev, n))
    want.append((6, base, base, 1))
    assert got == sorted(want)


def test_recurring_seasons_keep_to_the_calendar(spark):
    # made-up rules: an early end, day 31 in a short month, a month 13, a rule of the latest year
    rows = [
        dict(management_status="SEASONAL", effective_date="6/1/2020", ineffective_date="8/10/2021", start_month="11",
             start_day="1", end_month="5", end_day="15", end_time="12:01:00 AM"),
        dict(management_status="SEASONAL", effective_date="1/1/2021", ineffective_date="12/31/2021", start_month="2",
             start_day="1", end_month="4", end_day="31"),
        dict(management_status="SEASONAL", effective_date="1/1/2021", start_month="13", start_day="1", end_month="4",
             end_day="1"),
        dict(management_status="DAILY", effective_date="1/15/2025", ineffective_date="1/20/2025"),
    ]
    exported = dict(exported_at=dt.datetime(2025, 2, 1))
    history = build_history(export_rows(spark, [r | exported for r in rows]), empty_fixes(spark), type_lookup(spark),
                            zone_lookup(spark))
    got = sorted((r["regulation_id"], r["occurrence_start"], r["occurrence_end"])
                 for r in recurring.recurring_occurrences(history).collect())
    D = dt.date
    assert got == [(1, D(2020, 11, 1), D(2021, 5, 14)), (2, D(2021, 2, 1), D(2021, 4, 30)),
                   (4, D(2025, 1, 15), D(2025, 1, 20))]


def test_components_join_nodes_with_several_links(spark):
    links = [(4, 1), (5, 2), (4, 3), (5, 3)]
    found = families.connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(n, 1) for n in range(1, 6)}
