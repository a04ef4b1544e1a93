"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeloom.llm.tables import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    joined = down.join(least, "a")
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges (a, b)``.

    ``component`` is the smallest node that can be reached. The edges are
    rewritten by alternating large-star and small-star steps until each
    component is a star around its smallest node; the number of steps grows
    with the logarithm of the longest path. Every step is a grouped minimum and
    a join, so a node with very many neighbours is aggregated before it is
    shuffled. An empty graph gives an empty result.
    """
    now = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    seen = None
    while True:
        count, total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, total) == seen or not count:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b")
            ).distinct()
        seen = (count, total)
        now = stored(_small_star(_large_star(now)).where("a <> b").distinct(), "edges")
