"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitflow.llm.shared_tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as (node, root).

    ``edges`` has two bigint columns; direction, repeats, loops and nulls don't matter.  Only nodes
    with an edge to another node appear.  Every pass hangs each node's larger neighbours, then its
    smaller ones, on the smallest of them, until nothing changes; chains shorten by half or more a
    pass, so passes grow with the logarithm of the longest chain.  All of it runs as grouped minima
    and joins over pairs.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    before, links = None, written(links, "links")
    while (now := _state(links)) != before:
        before, links = now, written(_hang(_hang(links, both_ways=True), both_ways=False), "links")
    return links


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours on each node's smallest one: the larger neighbours if ``both_ways``, else the smaller ones and the node."""
    sides = links.select("node", F.col("root").alias("next"))
    if both_ways:
        sides = sides.union(links.select("root", "node"))
    lowest = sides.groupBy("node").agg(F.min("next").alias("low")).select("node", F.least("node", "low").alias("low"))
    near = sides.join(lowest, "node")
    if both_ways:
        moved = near.filter("next > node").select("next", "low")
    else:
        moved = near.select("next", "low").union(lowest.select("node", "low"))
    return moved.toDF("node", "root").filter("node != root").distinct()
