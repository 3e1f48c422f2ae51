"""Connected components of a link table by alternating star contraction.

Every round points each node at the smallest neighbour, first for larger neighbours, then for
smaller ones, until only stars are left; the rounds grow with the logarithm of a component's
size. Groups are reduced with partial aggregates and joined back, so a node with very many
links is never gathered in one task, and each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsflow.sources.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two long columns ``a, b``) but the roots.

    ``root`` is the smallest node reachable. Nulls and links of a node with itself are ignored;
    an empty table gives an empty result.
    """
    links = links.where("a <> b").selectExpr("greatest(a, b) node", "least(a, b) root").distinct()
    links, before = stage(links, "links"), None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != before:
        before = now
        links = stage(small_star(large_star(links)), "links")
    return links


def large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbours and itself."""
    both = links.union(links.select("root", "node"))
    lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
    return (both.where("root > node").join(lowest, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())


def small_star(links: DataFrame) -> DataFrame:
    """Link the smaller neighbours of a node, and the node, to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("root").alias("low"))
    others = links.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return others.union(lowest).distinct()
