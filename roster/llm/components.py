"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each linked node: ``node``, ``component`` (its smallest node).

    ``links`` has the columns ``a`` and ``b`` of one orderable type.  Each round
    moves every node's links to its smallest neighbour, first those to larger
    nodes, then those to smaller ones, until only stars around the smallest
    nodes are left; the rounds grow with the logarithm of the longest chain.
    The smallest neighbours are aggregated before they are joined to the links,
    so a node with very many links is no larger task than others.  Loops (a = b)
    and links with a null end are ignored; no links give no rows.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(moved.union(least).distinct(), "links")
