"""Connected components of a large graph, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); a component is its least node.

    Each round links every node's larger neighbours to the node's least
    neighbour, then its smaller ones (Kiveris et al., 2014).  The edges
    shrink to one star per component in a number of rounds that grows with
    the logarithm of its size.  Every round works on stored edges, and a
    node with very many neighbours is only ever a minimum and a join key.
    """
    edges = stored(edges.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.where(F.col("b") > F.col("a")).join(least, "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")))
        larger = larger.where("a != b").distinct()
        # Small star: a node and its smaller neighbours join the least of them.
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(lowest, "a")
                   .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")))
        edges = stored(smaller.where("a != b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
            .where("smaller + larger > 1").isEmpty())
