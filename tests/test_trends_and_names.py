"""Change points against all splits, type sequences against direct counts, sketches against exact
counts and name matches against a comparison of all names."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from itertools import combinations
from math import log

import numpy as np
import pytest

from tidemark.operators import name_matches, trends
from tidemark.plans import jobs


def cost(counts: np.ndarray) -> float:
    n = counts.sum(axis=0)
    return sum(c * log(n.sum() / c) for c in n if c)


def test_best_runs_equal_exhaustive_search():
    draw = np.random.default_rng(1)
    for _ in range(30):
        counts = draw.integers(0, 4, (8, 3)) + np.eye(3, dtype=int)[[0] * 8]
        counts[4:, 2] += draw.integers(0, 12)
        splits = [[*zip((0, *cut), (*cut, 8), strict=True)] for k in range(8) for cut in combinations(range(1, 8), k)]
        totals = [sum(cost(counts[a:b]) for a, b in runs) + 3.0 * (len(runs) - 1) for runs in splits]
        found = trends.best_runs(counts, 3.0)
        assert abs(sum(cost(counts[a:b]) for a, b in found) + 3.0 * (len(found) - 1) - min(totals)) < 1e-9


def test_a_planted_shift_is_found(spark):
    # made-up plan: 30 weeks of mostly A, then 30 weeks of mostly B
    monday = dt.date(2020, 1, 6)
    rows = [("P", 100 * w + i, "AB"[(w >= 30) ^ (i == 0)], monday + dt.timedelta(days=7 * w + i % 7)) for w in range(60) for i in range(10)]
    history = spark.createDataFrame([*rows, *rows[:50], ("P", None, "A", monday), ("Q", 1, "A", monday), (None, 2, "A", monday)],
                                    "fmp string, regulation_id long, management_category string, start_date date")
    found = sorted(tuple(r) for r in trends.share_change_points(history).collect())
    half = dt.timedelta(weeks=30)
    week = dt.timedelta(weeks=1)
    assert found == [("P", monday, monday + half - week, "A", 270, 0.9), ("P", monday, monday + half - week, "B", 30, 0.1),
                     ("P", monday + half, monday + 2 * half - week, "A", 30, 0.1), ("P", monday + half, monday + 2 * half - week, "B", 270, 0.9),
                     ("Q", monday, monday, "A", 1, 1.0)]
    assert trends.share_change_points(history.limit(0)).count() == 0


def test_sequences_equal_direct_counts(spark):
    draw = random.Random(2)
    day = dt.date(2020, 1, 1)
    rows = [(c, i, draw.choice("ABC"), day + dt.timedelta(days=draw.randrange(6))) for c in range(60) for i in range(draw.randrange(1, 7))]
    history = spark.createDataFrame([*rows, (None, 1, "A", day), (99, None, "A", day), (98, 1, None, day)],
                                    "cluster long, regulation_id long, management_type_use string, start_date date")
    held = defaultdict(set)
    for c in {r[0] for r in rows}:
        own = sorted((d, t) for k, _, t, d in rows if k == c)
        for n in range(2, 7):
            for some in combinations(own, n):
                if all(a[0] < b[0] for a, b in zip(some, some[1:])):
                    held[" > ".join(t for _, t in some)].add(c)
    want = {(s, s.count(">") + 1, len(c), len(c) / 60) for s, c in held.items() if len(c) >= 10}
    assert {tuple(r) for r in trends.rule_type_sequences(history).collect()} == want and len(want) > 5
    assert trends.rule_type_sequences(history.limit(0)).count() == 0


def test_sketches_stay_close_to_exact_counts(spark, data_dir):
    history = jobs.build_history(spark, f"{data_dir}/odd")
    seen = defaultdict(set)
    for fmp, at, rule in history.where("regulation_id is not null").select("fmp", "exported_at", "regulation_id").distinct().collect():
        seen[fmp, at].add(rule)
    found = jobs.share_sketches(spark, f"{data_dir}/odd").collect()
    assert {(r.fmp, r.exported_at) for r in found} == set(seen) and len(found) == len(seen)
    span, close = dt.timedelta(days=91), 0
    for r in found:
        now, before = set(), set()
        for (fmp, at), rules in seen.items():
            if fmp == r.fmp:
                now |= rules if r.exported_at - span < at <= r.exported_at else set()
                before |= rules if r.exported_at - 2 * span < at <= r.exported_at - span else set()
        allowed = max(5, 0.05 * len(now | before))
        close += abs(r.regulations - len(now)) <= allowed and abs(r.newly_exported - len(now - before)) <= allowed
    assert close >= 0.95 * len(found)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def check_matches(unknown: list[tuple], known: list[str | None], found: list) -> None:
    def plain(name: str) -> str:
        return re.sub(" +", " ", name.upper()).strip(" ")

    want = set()
    for zone, rows in unknown:
        near = {(edits(plain(zone), plain(k)), k) for k in known if k not in (None, "", "NA")}
        near = {(d, k) for d, k in near if 5 * d <= max(len(plain(zone)), len(plain(k)))}
        want |= {(zone, k, d, rows) for d, k in near if d == min(near)[0]}
    assert sorted(map(tuple, found)) == sorted(want) and want


@pytest.mark.parametrize("seed", [1, 2])
def test_name_matches_equal_a_comparison_of_all_names(spark, seed):
    draw = random.Random(seed)
    known = ["".join(draw.choices("AB —É", k=draw.randrange(1, 25))) for _ in range(150)]
    unknown = []
    for i, name in enumerate(known[:120]):
        letters = list(name)
        for _ in range(draw.randrange(1, 5)):
            letters[draw.randrange(len(letters)):][:1] = []
            letters.insert(draw.randrange(len(letters) + 1), draw.choice("AB x"))
        unknown.append(("".join(letters) + " " * (i % 2), i))
    unknown = list({z: n for z, n in unknown}.items())
    names = spark.createDataFrame([(k,) for k in [*known, known[0], None, "", "NA"]], "zone string")
    found = name_matches.zone_name_matches(spark.createDataFrame(unknown, "zone string, rows long"), names).collect()
    check_matches(unknown, known, found)


def test_name_matches_of_the_tables(spark, data_dir):
    unknown = [(r.zone, r.rows) for r in jobs.unknown_zones(spark, f"{data_dir}/odd").collect()]
    known = [r.zone for r in spark.read.parquet(f"{data_dir}/odd/zone_names.parquet").collect()]
    check_matches(unknown, known, jobs.zone_name_matches(spark, f"{data_dir}/odd").collect())
