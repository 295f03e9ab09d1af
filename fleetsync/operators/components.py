"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.session import materialize


def connected_components(links: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every linked node.

    ``links`` may hold repeats, links of a node to itself (which make it a component of its
    own) and either or both directions. Nodes may be of any orderable type; null ends are ignored.

    Each round joins every node's neighbours to the smallest of them (large star, then small
    star), so the number of rounds grows with the logarithm of the longest chain. A node's
    neighbours are never gathered: the smallest is an aggregate, joined back to the links.
    """
    links = materialize(links.select(F.col(left).alias("src"), F.col(right).alias("dst")).dropna().distinct())
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    pairs, seen = materialize(_ordered(links)), None
    while (state := _state(pairs)) != seen:
        seen = state
        pairs = materialize(_small_star(_large_star(pairs)))
    return nodes.join(pairs.select(F.col("src").alias("node"), F.col("dst").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _ordered(links: DataFrame) -> DataFrame:
    return (
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("dst", "src"))
    smallest = both.groupBy("src").agg(F.min("dst").alias("hub")).withColumn("hub", F.least("src", "hub"))
    return _ordered(both.where(F.col("dst") > F.col("src")).join(smallest, "src").select(F.col("dst").alias("src"), F.col("hub").alias("dst")))


def _small_star(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("src").agg(F.min("dst").alias("hub"))
    moved = pairs.join(smallest, "src").select(F.col("dst").alias("src"), F.col("hub").alias("dst"))
    return _ordered(moved.union(smallest))


def _state(pairs: DataFrame) -> tuple:
    """Equal for equal sets of pairs."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())
