"""Connected components of large graphs by alternating joins and minimum aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.session import cut_lineage


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node u to the smallest of them (or u itself).

    With ``larger_only`` the neighbours above u move, else those below it and u itself.
    """
    if larger_only:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = near.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("_m", "u"))
    near = near.join(smallest, "u")
    moved = near.filter("v > u") if larger_only else near.unionByName(smallest.select("u", F.col("u").alias("v"), "_m"))
    return moved.select(F.col("v").alias("u"), F.col("_m").alias("v")).filter("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Component (smallest node that can be reached) of every node that has an edge (u, v).

    Each round ties all larger neighbours of a node, then all smaller ones, to the smallest
    neighbour, until only stars are left.  Edges never grow in number, long chains need about
    log(length) rounds, and a hot node is only ever the key of a join or of a minimum.
    """
    edges = cut_lineage(edges.select("u", "v").filter("u <> v").distinct())
    before = None
    while True:
        edges = cut_lineage(_towards_smallest(_towards_smallest(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
