"""Connected components of very large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.common import staged


def _toward_least(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the least of them all."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return linked.union(least.select("a", F.col("root").alias("b"))).where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its least node.

    Alternates two contractions until nothing changes: each node sends its
    larger neighbours to the least node it knows, then its smaller ones. Edges
    never outgrow the input, the number of passes is logarithmic in the longest
    chain, and minima are combined before any shuffle, so a node with very many
    neighbours is safe. Self links, repeated and reversed edges are allowed;
    nodes without an edge to another node do not appear.
    """
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = staged(edges.where("a != b").select(*down).distinct(), "components")
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = staged(_toward_least(large.distinct()), "components")
        new = _state(links)
        if new == state:
            break
        state = new
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
