"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links`` (a, b); component is the smallest id reachable.

    Each round first ties the larger neighbours of every node to its smallest
    neighbour, then the smaller ones, which shortens all paths at once; rounds
    grow with the logarithm of the longest path.  Minima are aggregated before
    they are joined back, so that a node with very many links is no burden to
    one task.  Each round is stored, so a lost executor costs no more than one.
    """
    links = materialize(links.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialize(large.where("a <> b"), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = materialize(
            joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        # Done when every node has one link and none of their smaller ends has one of its own.
        ends = small.groupBy("a").agg(F.count("*").alias("n"))
        if not ends.where("n > 1").head(1) and not small.join(ends.select(F.col("a").alias("b")), "b").head(1):
            return small.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                small.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        links = small
