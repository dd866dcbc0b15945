"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges(a, b)`` whose component has a smaller node.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node it knows; the edges shrink to one star per component in a
    logarithmic number of rounds. Minima are aggregated before they are joined
    back, so a node with very many neighbours is never gathered in one place.
    A table without edges gives an empty result; self-links and repeats are ignored.
    """
    edges = stored(edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "edges")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.selectExpr("b a", "a b"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").selectExpr("b a", "low b")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "edges")
    return edges.selectExpr("a node", "b root")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
