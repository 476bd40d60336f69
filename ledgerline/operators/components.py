"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.workspace import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of a link to another node.

    Links are rewired in alternating star steps: first every node hands its higher
    neighbours to its smallest neighbour, then its lower ones.  Paths shrink by a
    factor in each round, so the rounds grow with the logarithm of the longest
    chain, and the loop ends only when a round changes nothing.  Each round keeps
    at most one link per link it got.  Smallest neighbours are found by an
    aggregation that combines before its shuffle; the joins that follow are plain
    equi-joins, which adaptive execution splits at a node with very many links.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = materialize(links.where("high != low").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        smallest = both.groupBy("node").agg(F.min("other").alias("smallest"))
        higher = (
            both.where("other > node")
            .join(smallest, "node")
            .select(F.col("other").alias("high"), F.least("node", "smallest").alias("low"))
            .distinct()
        )
        lowest = higher.groupBy("high").agg(F.min("low").alias("lowest"))
        lower = (
            higher.join(lowest, "high")
            .where("low != lowest")
            .select(F.col("low").alias("high"), F.col("lowest").alias("low"))
            .unionByName(lowest.select("high", F.col("lowest").alias("low")))
        )
        links = materialize(lower.distinct(), "links")
    return (
        links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
    )
