"""Connected components of a link table by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .storage import materialise


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or its smaller) neighbours to the smallest node around it."""
    around = _both_ways(edges) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = around.join(smallest, "a")
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        smallest.select("a", F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node with a link; the component is its smallest node.

    ``edges`` has long columns ``a`` and ``b``; links to oneself and repeated
    links do no harm. Every round is written to the shared location, so a lost
    executor costs one round at most. Rounds grow with the logarithm of the
    number of nodes.
    """
    now = materialise(edges.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = materialise(_stars(_stars(now, large=True).distinct(), large=False).where("a != b").distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
