"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwatch.sources.store import checkpoint_root


def _lowest_neighbours(pairs: DataFrame) -> DataFrame:
    """For pairs (node, other): every pair with the node's lowest neighbour, itself included."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("lowest"))
    return pairs.join(lowest, "node").withColumn("lowest", F.least("node", "lowest"))


def connected(edges: DataFrame) -> DataFrame:
    """The lowest node that each node of `edges` (a, b) is connected to, as (node, root).

    Alternates two steps until nothing changes: link each node's higher neighbours to its lowest
    one, then its lower neighbours. Both keep the components as they are and flatten them into
    stars, in a number of steps that grows with the logarithm of the longest path. Every step is an
    aggregate and an equi-join, so a node with very many links is spread over tasks like any other
    skewed key. An empty graph gives an empty result.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
             .distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        higher = (_lowest_neighbours(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("lowest").alias("other")).distinct())
        lower = _lowest_neighbours(higher)
        links = (lower.select(F.col("other").alias("node"), F.col("lowest").alias("other"))
                 .union(lower.select("node", F.col("lowest").alias("other")))
                 .where("node != other").distinct().checkpoint())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            return links.select("node", F.col("other").alias("root"))
        before = now
