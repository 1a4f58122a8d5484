"""Graphs whose edges don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node and component.

    Nodes without an edge to another node don't appear.  Every round replaces an
    edge by edges to the smallest neighbour, first for larger and then for smaller
    nodes, until each node hangs on its component's smallest one.  Rounds grow
    with the logarithm of the longest chain, and only edges and minima are
    shuffled, never the neighbours of a node as a list.  Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(least).distinct().checkpoint()
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if after == before:
            return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
        before = after
