"""Connected components of a large graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import materialise


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connects the larger neighbours of every node to the least node around it."""
    links = edges.union(edges.select("other", "node"))
    around = _least_neighbour(links).select("node", F.least("node", "least").alias("least"))
    return links.where("other > node").join(around.hint("merge"), "node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connects every node and its smaller neighbours to the least of them."""
    least = _least_neighbour(edges)
    moved = edges.join(least.hint("merge"), "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least.select("node", F.col("least").alias("other"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its least node.

    Each round joins every node to the least node near it, until only stars around the least nodes
    are left. The rounds grow with the logarithm of the longest chain, and no node's neighbours
    are ever gathered in one row. Tables of nodes are never broadcast: their files are small, but in
    the driver's memory they are many times larger.
    """
    stars = materialise(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "components")
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == seen or now[0] == 0:
            break
        seen = now
        stars = materialise(_small_star(_large_star(stars)), "components")
    component = stars.select("node", F.col("other").alias("component"))
    return component.union(component.select("component", "component").distinct())
