"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.tables import stored


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """``(node, component)`` for every node with an edge; ``component`` is its smallest node.

    Alternates two steps until nothing changes (Kiveris and others, "Connected Components in
    MapReduce and Beyond", 2014): each node links its larger neighbours to its smallest
    neighbour, then its smaller neighbours and itself to the smallest of them. Neighbour lists
    are never gathered: a grouped minimum is joined back to the edges, so a node with millions
    of neighbours is an ordinary, splittable join key. Edges with a null end and loops are
    ignored.
    """
    links = stored(edges.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
                   .where(f"{first} != {second}").distinct(), "links")
    mark = _fingerprint(links)
    while mark[0]:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.join(least, "node").where("other > node")
                  .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(
            F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low"))
        links = stored(smaller.where("high != low").distinct(), "links")
        before, mark = mark, _fingerprint(links)
        if before == mark:
            break
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(links.select("low", "low").distinct()))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.bit_xor(F.xxhash64("low", "high"))).first())
