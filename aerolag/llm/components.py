"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node id each node is connected to: columns node and component.

    ``links`` has bigint columns a and b.  Every round hooks nodes to the
    smallest neighbour, which roughly squares the reach of a node, so long
    chains take few rounds.  Each round is written to the shared folder.
    Nodes without a link to another node do not appear.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(nearest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(nearest).distinct())
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
