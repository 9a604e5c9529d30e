"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import stored


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``); a component is named
    by its smallest node.

    Links are rewired to ever smaller neighbours, in turn from every node to its larger
    and its smaller ones, until each component is a star around its smallest node. The
    number of steps grows with the logarithm of the number of nodes. Both sides of every
    join are shuffled, as well-compressed files hide how much a broadcast would put into
    the memory of the driver.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), name)
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("near").alias("component")).union(edges.select("near", "near").distinct())
        before = state
        both = edges.union(edges.select("near", "node"))
        low = both.groupBy("node").agg(F.min("near").alias("low")).select(F.col("node").alias("via"), F.least("node", "low").alias("low"))
        # every larger neighbour moves on to the smallest one that its neighbour knows
        larger = both.join(low.hint("merge"), both["node"] == low["via"]).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        # every smaller neighbour and the node itself move on to the node's smallest neighbour
        least = larger.groupBy("node").agg(F.min("near").alias("low"))
        linked = larger.join(least.hint("merge"), "node")
        smaller = linked.where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        edges = stored(smaller.union(least.select("node", "low")).distinct(), name)
