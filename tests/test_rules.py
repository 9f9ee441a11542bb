"""Hand-worked cases for the cleaning, classification, validity and share rules, on rows the tests
build (including odd ones: nulls, impossible dates, lower-case weekdays, repeated keys)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import empty_fixes, export_rows, type_lookup, zone_lookup
from tidemark.operators import classify, clean, lookups, reshape, validity
from tidemark.plans.build import build_history, with_citation_parts

D = dt.date


def _clean(spark, rows):
    return clean.clean_export(export_rows(spark, rows), empty_fixes(spark))


def test_classification_cases(spark):
    cases = [
        # category, type, status, value, effective, ineffective -> expected flags
        (dict(management_category="CATCH LIMITS", management_type="ACL ADJUSTMENT", value="100",
              effective_date="1/10/2020"), (1, "ACL", "100", "ONCE", "SIMPLE", 0, 0, 0)),
        (dict(management_category="TEMPORAL CONTROLS", management_type="REOPENING", management_status="ONCE",
              effective_date="1/10/2020", ineffective_date="6/1/2020"), (1, "CLOSURE", "OPEN", "ONCE", "SIMPLE", 0, 0, 0)),
        (dict(management_category="TEMPORAL CONTROLS", management_type="REOPENING", management_status="ONCE",
              effective_date="1/10/2020", ineffective_date="12/31/2020"), (0, "CLOSURE", "OPEN", "ONCE", "SIMPLE", 0, 0, 0)),
        (dict(management_category="TEMPORAL CONTROLS", management_type="REOPENING", management_status="ONCE",
              effective_date="1/10/2020"), (0, "CLOSURE", "OPEN", "ONCE", "SIMPLE", 0, 0, 0)),
        (dict(management_category="TEMPORAL CONTROLS", management_type="CLOSURE", management_status="SEASONAL",
              value="5", effective_date="1/10/2020", ineffective_date="1/10/2020"),
         (0, "CLOSURE", "CLOSE", "SEASONAL", "RECURRING", 1, 0, 0)),
        (dict(management_category="OTHER", management_type="DEFINITION"), (0, "DEFINITION", None, "ONCE", "SIMPLE", 0, 1, 0)),
        (dict(management_status="IRREGULAR", effective_date="1/10/2020"), (0, None, None, "IRREGULAR", "COMPLEX", 0, 0, 1)),
    ]
    df = classify.with_classification(_clean(spark, [c for c, _ in cases]))
    got = {r["regulation_id"]: tuple(r[1:]) for r in df.select(
        "regulation_id", "adjustment", "management_type_use", "value_use", "management_status_use", "status_type",
        "reg_removed", "general", "complex").collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i + 1] == want, (i, got[i + 1], want)


def test_start_cases(spark):
    cases = [
        (dict(effective_date="1/10/2020", start_year="2020", start_month="3", start_day="1"), (D(2020, 3, 1), 1, None, None)),
        (dict(management_status="ONCE", effective_date="1/10/2020", start_year="2020", start_month="1", start_day="5"),
         (D(2020, 1, 10), 5, None, None)),
        (dict(management_status="ONCE", effective_date="1/10/2020", start_year="2020", start_month="1", start_day="5",
              start_time="11:59:00 PM"), (D(2020, 1, 11), 6, None, None)),
        (dict(management_status="ONCE", effective_date="1/10/2020", start_year="2020", start_month="2", start_day="30"),
         (None, 30, None, None)),
        (dict(management_status="ONCE", effective_date="1/10/2020", start_year="2020", start_month="1", start_day="31",
              start_time="11:59:00 PM", start_day_of_week="SUNDAY"), (D(2020, 2, 1), 32, None, "MONDAY")),
        (dict(management_status="ONCE", effective_date="1/10/2020", start_month="3", start_day="1",
              start_time="11:59:00 PM", start_day_of_week="Sunday"), (D(2020, 1, 11), 2, None, None)),
        (dict(management_status="ONCE", start_year="2020", start_month="3", start_day="1"), (D(2020, 3, 1), 1, None, None)),
        (dict(management_status="SEASONAL", effective_date="1/10/2020", start_year="2020", start_month="3",
              start_day="1", start_time="06:00:00 AM", start_day_of_week="FRIDAY"),
         (D(2020, 1, 10), 1, "06:00:00 AM", "FRIDAY")),
    ]
    df = validity.with_start_fields(_clean(spark, [c for c, _ in cases]))
    got = {r[0]: tuple(r[1:]) for r in df.select(
        "regulation_id", "start_date", "start_day_use", "start_time_use", "start_day_of_week_use").collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i + 1] == want, (i, got[i + 1], want)


def test_end_cases(spark):
    cases = [
        (dict(management_status="ONCE", end_year="2020", end_month="3", end_day="1", end_time="12:01:00 AM"),
         (D(2020, 2, 29), 2020, 2, 29, None, None)),
        (dict(management_status="ONCE", end_year="2021", end_month="1", end_day="1", end_time="12:01:00 AM",
              end_day_of_week="MONDAY"), (D(2020, 12, 31), 2020, 12, 31, None, "MONDAY")),
        (dict(management_status="ONCE", ineffective_date="6/1/2020", end_year="2020", end_month="7", end_day="15"),
         (D(2020, 6, 1), 2020, 7, 15, None, None)),
        (dict(management_status="ONCE", ineffective_date="6/1/2020", end_year="2020", end_month="2", end_day="30"),
         (None, 2020, 2, 30, None, None)),
        (dict(management_status="ONCE", ineffective_date="6/1/2020", end_time="11:59:00 PM", end_day_of_week="FRIDAY"),
         (D(2020, 6, 1), None, None, None, None, "FRIDAY")),
        (dict(management_status="SEASONAL", end_month="5", end_day="1", end_time="12:01:00 AM"),
         (None, None, 5, 1, "12:01:00 AM", None)),
        (dict(management_status="SEASONAL", ineffective_date="8/10/2022", end_month="5", end_day="15",
              end_time="12:01:00 AM", end_day_of_week="MONDAY"), (D(2022, 8, 9), None, 8, 9, None, "SUNDAY")),
        (dict(management_status="WEEKLY RECURRING", end_time="12:01:00 AM", end_day_of_week="MONDAY"),
         (None, None, None, None, None, "MONDAY")),
        (dict(management_status="DAILY", ineffective_date="6/1/2020", end_time="06:00:00 PM"),
         (D(2020, 6, 1), None, None, None, "06:00:00 PM", None)),
    ]
    df = validity.with_end_fields(_clean(spark, [c for c, _ in cases]))
    got = {r[0]: tuple(r[1:]) for r in df.select(
        "regulation_id", "end_date", "end_year_use", "end_month_use", "end_day_use", "end_time_use",
        "end_day_of_week_use").collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i + 1] == want, (i, got[i + 1], want)


def test_text_cleaning_and_citations(spark):
    rows = [
        dict(species_itis='="0123"', fr_citation="85 FR 12 A", effective_date="1/2/2020"),
        dict(species_itis="\t123", fr_citation="85 FR 12 A B", effective_date="01/02/2020 0:00"),
        dict(species_itis='=""', fr_citation="PENDING", effective_date="2/30/2020"),
        dict(species_itis="=5", fr_citation="123", effective_date="", value=" "),
        dict(fr_citation="1 FR 2 AND 3", value="NA", effective_date="NA"),
    ]
    df = with_citation_parts(_clean(spark, rows))
    got = {r[0]: tuple(r[1:]) for r in df.select("regulation_id", "species_itis", "fr_citation", "vol", "page",
                                                 "effective_date", "value").collect()}
    assert got[1] == ("0123", "85 FR 12", 85.0, 12.0, D(2020, 1, 2), None)
    assert got[2] == ("123", "85 FR 12 B", 85.0, None, D(2020, 1, 2), None)
    assert got[3] == (None, "PENDING", None, None, None, None)
    assert got[4] == ("=5", "123", 123.0, 123.0, None, " ")
    assert got[5] == (None, "1 FR 2ND 3", 1.0, None, None, None)


def test_validation_quarantines_unreadable_parts(spark):
    export = export_rows(spark, [dict(start_day="TBD"), dict(end_year="7.0"), dict(end_day="7.5", start_month="x"),
                                 dict(start_day=" 12 ", end_month="NA")])
    failures = sorted((r["regulation_id"], r["column"], r["raw_value"]) for r in clean.validate_export(export).collect())
    assert failures == [(1, "start_day", "TBD"), (3, "end_day", "7.5"), (3, "start_month", "x")]
    kept = clean.clean_export(export, empty_fixes(spark))
    assert sorted((r["regulation_id"], r["end_year"], r["start_day"]) for r in kept.collect()) == [
        (2, 7, None), (4, None, 12)]


def test_zone_fixes_take_the_latest_correction(spark):
    export = export_rows(spark, [dict(regulation_id=7, zone="OLD"), dict(regulation_id=8, zone="KEEP"),
                                 dict(regulation_id=None, zone="NONE")])
    fixes = spark.createDataFrame(
        [(7, "FIRST", dt.datetime(2024, 1, 1)), (7, "SECOND", dt.datetime(2024, 2, 1))],
        "regulation_id bigint, zone string, fixed_at timestamp")
    got = {r[0]: r[1] for r in clean.clean_export(export, fixes).select("regulation_id", "zone").collect()}
    assert got == {7: "SECOND", 8: "KEEP", None: "NONE"}


def test_sectors_species_and_lookups(spark):
    rows = [
        dict(sector="ALL", management_category="OTHER", management_type="REOPENING", zone="ZONE 0"),
        dict(sector="ALL", management_category="CATCH LIMITS", management_type="UNLISTED", zone="ZONE 1"),
        dict(sector="ALL", management_type=None, zone="ZONE 2"),
        dict(sector=None, zone="ZONE 3"),
        dict(sector="FOR-HIRE", zone=None, common_name="A", species_aggregate="B", species_group="C"),
        dict(sector="COMMERCIAL", common_name=None),
    ]
    clean_rows = _clean(spark, rows)
    sectors = sorted((r[0], r[1]) for r in reshape.expand_sectors(clean_rows).select("regulation_id", "sector_use")
                     .collect())
    assert sectors == [(1, "COMMERCIAL"), (1, "RECREATIONAL"), (2, "ALL"), (3, "ALL"), (4, None), (5, "FOR"),
                       (5, "HIRE"), (6, "COMMERCIAL")]
    species = reshape.unpivot_species(clean_rows).groupBy("regulation_id").count()
    assert {r[0]: r[1] for r in species.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 3}
    detail = {r[0]: r[1] for r in lookups.join_type_detail(clean_rows, type_lookup(spark))
              .select("regulation_id", "detailed").collect()}
    assert detail[1] == "YES" and detail[2] is None and detail[3] is None
    zones = {r[0]: r[1] for r in lookups.resolve_zones(clean_rows, zone_lookup(spark))
             .select("regulation_id", "zone_use").collect()}
    assert zones == {1: "NORTH", 2: "ZONE 1", 3: None, 4: None, 5: "UNZONED", 6: "UNZONED"}


def test_repeated_lookup_key_multiplies_rows(spark):
    history = build_history(export_rows(spark, [dict(zone="ZONE 9", management_type="CLOSURE")]), empty_fixes(spark),
                            type_lookup(spark, [("CLOSURE", "x", "YES"), ("CLOSURE", "x", "NO")]),
                            zone_lookup(spark, [("ZONE 9", "A"), ("ZONE 9", "B")]))
    assert history.count() == 4


def test_percent_label_ties_go_to_even(spark):
    from tidemark.functions.text import percent_label
    pairs = [(1, 16), (3, 16), (1, 3), (2, 3), (1, 2), (1, 8), (1, 2000), (3, 2000), (1, 1)]
    df = spark.createDataFrame(pairs, "n long, t long").select(percent_label(F.col("n"), F.col("t")).alias("l"))
    assert [r[0] for r in df.collect()] == ["6.2%", "18.8%", "33.3%", "66.7%", "50%", "12.5%", "0%", "0.2%", "100%"]
