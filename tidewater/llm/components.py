"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import saved


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns (node, component) for nodes with at least one edge to another node.
    Each round first hangs every node's larger neighbours, then its smaller
    ones, on the smallest node it knows, until only stars are left; that takes
    a number of rounds that grows with the logarithm of the longest path.
    Rounds exchange single edges and minima, never whole neighbour lists.
    """
    both = lambda e: e.union(e.select(F.col("b"), F.col("a")))
    edges = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    state = None
    while True:
        around = both(edges)
        larger = around.where("b > a").join(_lowest(around), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        low = _lowest(larger)
        smaller = larger.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(smaller.union(low.select("a", F.col("low").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = edges.select(F.col("b").alias("a")).distinct()
    return edges.union(centres.select("a", "a")).toDF("node", "component")
