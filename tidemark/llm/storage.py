"""Written intermediate tables: they cut lineage on storage that every executor reaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tidemark.session import written

__all__ = ["read_table", "small_hashes", "written"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_hashes(df: DataFrame, hashed: Column, rows: int) -> DataFrame:
    """Rows with a small 64-bit hash `hashed`: about twice `rows`, or all of a table that has no more.

    A sample is then sorted out of these few, not out of `rows` rows of every task.
    """
    share = 2 * rows / max(df.count(), 1)
    return df if share >= 1 else df.where(hashed < int(2**64 * share) - 2**63)
