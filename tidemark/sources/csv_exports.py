"""Loading the CSV files that the regulation database exports.

Files can differ in the order, case and number of their columns: each is read by its own header.
Records that cannot be read as their header says are set aside with the reason, so that one damaged
record neither stops a load nor slips through with its fields in the wrong places.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schema import EXPORT_COLUMNS, EXPORT_FIELDS
from tidemark.sources.tables import csv_reader, windows_1252_text

RECORD = "_unreadable_record"
WRONG_FIELD_COUNT = "number of fields"


@dataclass(frozen=True)
class LoadedExports:
    """`rows` has the export's columns and types; `rejected` has source_file, reason and record."""

    rows: DataFrame
    rejected: DataFrame


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Files under `path` by their header. A weekly export is one file, so the list stays short."""
    files = [r[0] for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    with ThreadPoolExecutor(8) as pool:  # reading a header takes only the start of a file
        headers = list(pool.map(lambda f: tuple(csv_reader(spark).csv(f).columns), files))
    found: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        found.setdefault(header, []).append(file)
    return found


def _read(spark: SparkSession, header: tuple[str, ...], files: list[str]) -> DataFrame:
    """All records of files with one header: the export's columns, `reason` and `record`."""
    at = {name.lower(): i for i, name in enumerate(header)}
    missing = [c for c in EXPORT_COLUMNS if c not in at]
    if missing:
        raise ValueError(f"{files[0]} lacks required columns: {', '.join(missing)}")
    fields = [f"_{i}" for i in range(len(header))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*fields, RECORD]])
    raw = csv_reader(spark).schema(schema).option("columnNameOfCorruptRecord", RECORD).csv(files)

    def text(name: str) -> Column:
        value = windows_1252_text(F.col(f"_{at[name]}"))
        return F.when(~value.isin("", "NA"), value)

    typed = {n: text(n) if t == T.StringType() else text(n).try_cast(t) for n, t in EXPORT_FIELDS}
    unreadable = [F.when(text(n).isNotNull() & typed[n].isNull(), F.lit(n)) for n, t in EXPORT_FIELDS if t != T.StringType()]
    reason = F.when(F.col(RECORD).isNotNull(), WRONG_FIELD_COUNT).otherwise(F.nullif(F.concat_ws(", ", *unreadable), F.lit("")))
    record = F.coalesce(RECORD, F.to_csv(F.struct(*fields)))
    return raw.select(*[typed[n].alias(n) for n in EXPORT_COLUMNS], reason.alias("reason"), windows_1252_text(record).alias("record"),
                      F.col("_metadata.file_name").alias("file"))


def read_exports(spark: SparkSession, path: str) -> LoadedExports:
    """Reads all CSV export files under `path`, encoded in Windows-1252, each with its own header.

    Columns are matched by name in any order and case; columns that the export doesn't have are
    ignored, and a file that lacks one stops the load. Empty fields and the exact text NA become null;
    all other text is kept as it is, white space and line breaks included. Records with more or fewer
    fields than their header and those with an unreadable number or timestamp go to `rejected`.

    Records can hold line breaks, so a file cannot be split: a large export loads faster as several
    files.
    """
    records = reduce(DataFrame.unionByName, [_read(spark, header, files) for header, files in _headers(spark, path).items()])
    return LoadedExports(records.where("reason is null").select(*EXPORT_COLUMNS),
                         records.where("reason is not null").select(F.col("file").alias("source_file"), "reason", "record"))


def load_exports(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Loads CSV exports into `folder` as reg_export.parquet, which all jobs read, and returns it.

    Rejected records are written beside it as rejected_records.parquet.
    """
    found = read_exports(spark, path)
    found.rows.write.parquet(f"{folder}/reg_export.parquet")
    found.rejected.write.parquet(f"{folder}/rejected_records.parquet")
    return spark.read.parquet(f"{folder}/reg_export.parquet")
