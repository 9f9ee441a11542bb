"""Readers for the export and its lookups: Parquet tables of a folder, or the CSV files the database exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schema import EXPORT_FIELDS

TABLE_NAMES = ["reg_export", "zone_fixes", "mgmt_types", "zone_names", "fishery_plans"]


@dataclass(frozen=True)
class Tables:
    """The regulation export and the four reference tables that go with it."""

    reg_export: DataFrame
    zone_fixes: DataFrame
    mgmt_types: DataFrame
    zone_names: DataFrame
    fishery_plans: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Reads the five project tables stored as `<name>.parquet` in one folder."""
    return Tables(*(read_table(spark, folder, n) for n in TABLE_NAMES))


def require_export_columns(export: DataFrame) -> DataFrame:
    """Checks that every export column is present by name and gives each its stored type.

    Columns are matched case-insensitively, so an upper-case CSV header binds too. Extra columns
    pass through after the known ones, unchanged.
    """
    by_lower = {c.lower(): c for c in export.columns}
    missing = [n for n, _ in EXPORT_FIELDS if n not in by_lower]
    if missing:
        raise ValueError(f"export lacks required columns: {', '.join(missing)}")
    known = []
    for name, dtype in EXPORT_FIELDS:
        src = F.col(f"`{by_lower[name]}`")
        current = export.schema[by_lower[name]].dataType
        if current == dtype:
            known.append(src.alias(name))
        elif current == T.StringType():
            # ids must be whole numbers and times must be readable; anything else fails the cast under ANSI rules
            known.append(F.when(F.trim(src).isin("", "NA"), None).otherwise(F.trim(src)).cast(dtype).alias(name))
        else:
            known.append(src.cast(dtype).alias(name))
    extras = [F.col(f"`{c}`") for c in export.columns if c.lower() not in dict(EXPORT_FIELDS)]
    return export.select(*known, *extras)


# Windows-1252 puts printable characters where ISO-8859-1 has control codes 0x80-0x9F.
_CP1252_FROM = "".join(chr(b) for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", errors="ignore"))
_CP1252_TO = "".join(bytes([b]).decode("cp1252", errors="ignore") for b in range(0x80, 0xA0))


def windows_1252_text(c: Column) -> Column:
    """Turns text read as ISO-8859-1 into the Windows-1252 characters it stands for (0x97 is an em dash)."""
    return F.translate(c, _CP1252_FROM, _CP1252_TO)


def csv_reader(spark: SparkSession, *, multiline: bool = True) -> DataFrameReader:
    """A reader for Windows-1252 CSV files with a header, read byte by byte as ISO-8859-1."""
    return (spark.read.option("header", True).option("encoding", "ISO-8859-1").option("multiLine", multiline)
            .option("escape", '"').option("inferSchema", False))


def read_csv_text(spark: SparkSession, path: str, *, multiline: bool = True) -> DataFrame:
    """Reads a Windows-1252 CSV with a header as all-text columns.

    Blank fields read as '' and 'NA' stays text, so blank and 'NA' remain apart, as the export
    delivers them. Quoted commas, quotes and newlines stay inside their field. A record with more or
    fewer fields than the header stops the read.
    `multiline` files cannot be split; turn it off for exports without embedded newlines.
    """
    raw = csv_reader(spark, multiline=multiline).option("mode", "FAILFAST").csv(path)
    # A CSV field cannot be null, only empty; Spark reads an unquoted empty field as null.
    return raw.select(*[F.coalesce(windows_1252_text(F.col(f"`{c}`")), F.lit("")).alias(c) for c in raw.columns])


def read_export_csv(spark: SparkSession, path: str, *, exported_at: str | None = None,
                    multiline: bool = True) -> DataFrame:
    """Reads an export CSV into the export's columns and types.

    The export file names `source_file`; `exported_at` is given when the file does not carry it.
    """
    df = read_csv_text(spark, path, multiline=multiline)
    lower = {c.lower() for c in df.columns}
    if "source_file" not in lower:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    if "exported_at" not in lower:
        df = df.withColumn("exported_at", F.lit(exported_at).cast("timestamp"))
    if "last_modified" not in lower:
        df = df.withColumn("last_modified", F.lit(None).cast("timestamp"))
    return require_export_columns(df)


def read_type_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the management type lookup CSV: management_type, management_category, detailed."""
    df = read_csv_text(spark, path)
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the zone rename lookup CSV: zone, new_zone_name. Blanks stay blank."""
    df = read_csv_text(spark, path)
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])
