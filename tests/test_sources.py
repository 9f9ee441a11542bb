"""Readers and the published table: a Windows-1252 CSV export read back exactly, and the history
table written partitioned by plan reading back with its columns, types and rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests.rows import empty_fixes, type_lookup, zone_lookup
from tidemark.plans.build import build_history
from tidemark.schema import EXPORT_COLUMNS, EXPORT_SCHEMA
from tidemark.sources.csv_exports import load_exports, read_exports
from tidemark.sources.tables import read_export_csv, read_type_lookup_csv, read_zone_lookup_csv


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(text.encode("cp1252"))
    return path


def test_windows_1252_export_reads_back(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(c.upper() for c in EXPORT_COLUMNS if c not in ("last_modified", "exported_at", "source_file"))
    # made-up rows: an em dash stored as byte 0x97, a quoted comma, quote and newline, blanks and NA
    values = {c: "" for c in header.split(",")}
    values.update({"REGULATION_ID": "11", "SPECIES_GROUP": "SNAPPERS — DEEP", "VALUE": '"1,000 ""LBS""\nNET"',
                   "ZONE": "NA", "START_DAY": "7.0"})
    row = ",".join(values[c] for c in header.split(","))
    path = _write(folder, "export.csv", f"{header}\n{row}\n")
    df = read_export_csv(spark, path, exported_at="2024-12-16 06:00:00")
    r = df.collect()[0]
    assert df.columns == EXPORT_COLUMNS
    assert r["regulation_id"] == 11 and r["species_group"] == "SNAPPERS — DEEP"
    assert r["value"] == '1,000 "LBS"\nNET'
    assert r["zone"] == "NA" and r["notes"] == "" and r["start_day"] == "7.0"
    assert r["source_file"] == "export.csv"


def test_lookup_csvs_keep_blank_apart_from_na(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    types = read_type_lookup_csv(spark, _write(folder, "types.csv", 'MANAGEMENT_CATEGORY,MANAGEMENT_TYPE,DETAILED\n'
                                                                     'Gear Rules,"GEAR MARKING, TRAPS",YES\n'))
    assert [tuple(r) for r in types.collect()] == [("Gear Rules", "GEAR MARKING, TRAPS", "YES")]
    zones = read_zone_lookup_csv(spark, _write(folder, "zones.csv", "ZONE,NEW_ZONE_NAME\nA,\nNA,B\n"))
    assert sorted(tuple(r) for r in zones.collect()) == [("A", ""), ("NA", "B")]


def _record(header: list[str], **values: str) -> str:
    return ",".join(values.get(c.lower(), "") for c in header)


def test_exports_of_different_column_order_load_and_damaged_records_are_set_aside(spark):
    # made-up records: one file in reverse order with an unknown column, and damaged ones in the other
    folder = tempfile.mkdtemp(prefix="csv-")
    header = [c.upper() for c in EXPORT_COLUMNS]
    other = ["Extra", *EXPORT_COLUMNS[::-1]]
    good = dict(regulation_id="11", value='" 1,000 ""LBS""\r\nNET\t"', zone="NA", notes="NA ", common_name="", species_group="DEEP \u2014 SEA",
                last_modified="2024-01-02 03:04:05.123456", exported_at="2024-01-08 06:00:00", source_file="a.csv")
    short = _record(header, **good).rsplit(",", 1)[0]
    lines = [_record(header, **good), short, _record(header, **good) + ",more", _record(header, **good | dict(regulation_id="1x")),
             _record(header, **good | dict(last_modified="", regulation_id="")), _record(header, **good | dict(exported_at="soon"))]
    _write(folder, "a.csv", "\n".join([",".join(header), *lines]) + "\n")
    _write(folder, "b.csv", "\n".join([",".join(other), _record(other, extra="x", **good)]) + "\n")
    found = read_exports(spark, folder)
    assert found.rows.schema == EXPORT_SCHEMA
    rows = sorted(found.rows.collect(), key=lambda r: r.regulation_id or 0)
    assert [r.regulation_id for r in rows] == [None, 11, 11] and rows[1] == rows[2] and rows[0].last_modified is None
    r = rows[1]
    assert (r.value, r.zone, r.notes, r.species_group, r.sector) == (' 1,000 "LBS"\r\nNET\t', None, "NA ", "DEEP \u2014 SEA", None)
    assert r.last_modified == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert sorted((r.source_file, r.reason) for r in found.rejected.collect()) == [
        ("a.csv", "exported_at"), ("a.csv", "number of fields"), ("a.csv", "number of fields"), ("a.csv", "regulation_id")]
    loaded = load_exports(spark, folder, f"{folder}/tables")
    assert build_history(loaded, empty_fixes(spark), type_lookup(spark), zone_lookup(spark)).count() == 3
    with pytest.raises(ValueError, match="lacks required columns: notes"):
        _write(folder, "c.csv", ",".join(c for c in header if c != "NOTES") + "\n")
        read_exports(spark, f"{folder}/c.csv")


def test_blank_timestamps_of_an_export_file_read_as_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = list(EXPORT_COLUMNS)
    path = _write(folder, "a.csv", "\n".join([",".join(header), _record(header, regulation_id="1", last_modified="NA")]) + "\n")
    assert [(r.regulation_id, r.last_modified, r.exported_at) for r in read_export_csv(spark, path).collect()] == [(1, None, None)]
