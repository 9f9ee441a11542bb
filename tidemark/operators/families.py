"""Families of regulations: the connected groups of regulations linked by a shared cluster or a
shared rulemaking (same citation, effective date and plan).

Links are written as stars, each member to the smallest id of its key, so a key with k members
gives k − 1 edges rather than all pairs. Components are found by alternating large-star and
small-star rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), each a
grouped aggregate and join; every round's edges are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID = "regulation_id"


def _linking_rows(history: DataFrame) -> DataFrame:
    """The distinct (id, cluster, citation, effective date, plan) of the history: the fan-out removed."""
    return history.where(F.col(ID).isNotNull()).select(ID, "cluster", "fr_citation", "effective_date", "fmp").distinct()


def family_links(history: DataFrame) -> DataFrame:
    """Edges (src, dst), src > dst, joining each member of a cluster or rulemaking to its smallest id."""
    rows = _linking_rows(history)
    by_cluster = rows.where(F.col("cluster").isNotNull()).select(
        F.struct(F.lit("c").alias("kind"), F.col("cluster").cast("string").alias("a"),
                 F.lit(None).cast("date").alias("b"), F.lit(None).cast("string").alias("c")).alias("_key"), ID)
    making = rows.where(F.col("fr_citation").isNotNull() & F.col("effective_date").isNotNull()
                        & F.col("fmp").isNotNull())
    by_making = making.select(
        F.struct(F.lit("r").alias("kind"), F.col("fr_citation").alias("a"), F.col("effective_date").alias("b"),
                 F.col("fmp").alias("c")).alias("_key"), ID)
    members = by_cluster.unionByName(by_making).distinct()
    roots = members.groupBy("_key").agg(F.min(ID).alias("_root"))
    edges = members.join(roots, "_key").where(F.col(ID) != F.col("_root"))
    return edges.select(F.col(ID).alias("src"), F.col("_root").alias("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("_m"))
    return (both.join(low, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("_m"))
    joined = oriented.join(low, "src")
    moved = joined.select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    own = low.select("src", F.col("_m").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges`, the component named by its smallest node.

    Rounds go on until one leaves the links as they are: then every node has one link, to the
    smallest node of its component.
    """
    current, before = edges.checkpoint(), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def rule_families(history: DataFrame) -> DataFrame:
    """Each regulation with its family id (the smallest id in it) and the family's size."""
    # read twice, for the ids and for the links: materialized once
    rows = _linking_rows(history).checkpoint()
    ids = rows.select(ID).distinct()
    labels = connected_components(family_links(rows)).withColumnRenamed("node", ID)
    labelled = ids.join(labels, ID, "left").select(ID, F.coalesce("component", ID).alias("family_id"))
    sizes = labelled.groupBy("family_id").agg(F.count(F.lit(1)).alias("family_size"))
    return labelled.join(sizes, "family_id").select(ID, "family_id", "family_size")
