"""Connected components of a graph given as links, by alternating stars.

Every step is an aggregate and a join on whole tables; no neighbour list, no
component and no link is ever held as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each round links all larger neighbours of a node to its smallest one, then
    all smaller neighbours likewise, until nothing changes.  The rounds needed
    grow with the logarithm of the longest chain.  Links from a node to itself
    and repeated links are ignored; an empty table gives an empty result.
    """
    edges = stored(_larger_first(links.select("a", "b")), "links")
    size = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = _hung_on_smallest(both.toDF("node", "other"), F.col("other") > F.col("node"))
        edges = _hung_on_smallest(edges.toDF("node", "other"), F.lit(True))
        edges = stored(edges, "links")
        now = _fingerprint(edges)
        if now == size:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b"))).distinct()
        size = now


def _larger_first(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hung_on_smallest(near: DataFrame, moved) -> DataFrame:
    """Link the ``moved`` neighbours of each node, and the node, to the smallest of them all."""
    smallest = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    hung = near.where(moved).join(smallest, "node").select(F.col("other").alias("a"), F.col("root").alias("b"))
    return _larger_first(hung.union(smallest.select("node", "root")))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
