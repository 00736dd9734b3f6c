"""Connected components of a link table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import stored


def _star(edges: DataFrame, towards_larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it.

    The smallest neighbours are written out before they are joined back, so both join inputs are
    plain exchanges and Spark can split a node with very many links over tasks.
    """
    if towards_larger:
        edges = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    smallest = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
    kept = edges.where("b > a") if towards_larger else edges
    linked = kept.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not towards_larger:
        linked = linked.union(smallest.select("a", F.col("root").alias("b")))
    return linked.where("a <> b").distinct()


def contracted(edges: DataFrame) -> DataFrame:
    """One round: the same components over links (a, b), a > b, that lie closer to the roots."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return stored(_star(_star(stored(edges), True), False))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b) but the roots themselves.

    The root is the smallest reachable node. The number of rounds grows with the logarithm of the
    longest chain; they end when a round changes nothing.
    """
    print_of = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    seen = None
    while True:
        edges = contracted(edges)
        now = edges.select(print_of).first()[0]
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
