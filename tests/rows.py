"""Builders for small export tables written by the tests themselves. All values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.schema import EXPORT_COLUMNS, EXPORT_SCHEMA

EXPORTED = dt.datetime(2024, 1, 1, 6, 0)


def export_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """An export table: each dict gives some columns, the rest are null; source file and export
    time default to one made-up weekly file."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in EXPORT_COLUMNS}
        base.update({"regulation_id": i + 1, "exported_at": EXPORTED, "source_file": "export_1.csv",
                     "common_name": "SPECIES A"})
        base.update(r)
        full.append(tuple(base[c] for c in EXPORT_COLUMNS))
    return spark.createDataFrame(full, EXPORT_SCHEMA)


def empty_fixes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "regulation_id bigint, zone string, fixed_at timestamp")


def type_lookup(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    rows = rows if rows is not None else [("REOPENING", "Temporal Controls", "YES"),
                                          ("CLOSURE", "Temporal Controls", "YES")]
    return spark.createDataFrame(rows, "management_type string, management_category string, detailed string")


def zone_lookup(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    rows = rows if rows is not None else [("ZONE 0", "NORTH"), ("ZONE 1", ""), ("ZONE 2", None), (None, "UNZONED")]
    return spark.createDataFrame(rows, "zone string, new_zone_name string")
