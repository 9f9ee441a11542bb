"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id of `links` (two columns of long ids, undirected).

    Returns (id, component_id), one row per id that has a link to another id. Null ends and links
    of an id to itself are ignored; an empty table gives no rows. Each step joins links with one
    minimum per id, both read from written tables, so Spark can split an id with many links.
    """
    a, b = links.columns
    edges = _stars(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a) != F.col(b)))
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                edges.select("v", "v")).distinct()
        before = state
        edges = _stars(_large_star(edges))
        edges = _stars(_small_star(edges))


def _stars(edges: DataFrame) -> DataFrame:
    return written(edges.where("u <> v").distinct(), "links")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of an id to the smallest id next to it, itself included."""
    both = edges.union(edges.select("v", "u"))
    least = written(both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "least")
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links an id and its smaller neighbours to the smallest of them."""
    least = written(edges.groupBy("u").agg(F.min("v").alias("low")), "least")
    return edges.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(least)
