"""Connected components of a graph held in a DataFrame, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import shared_dir


def kept(df: DataFrame) -> DataFrame:
    """The same rows, computed once and stored in the cluster's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the component's smallest node.

    `links` has the node columns a and b. Each round hangs every node's larger neighbours,
    then its smaller ones, on the smallest of them. That needs only minima by node, which are
    combined before the shuffle, and equi-joins, whose hot nodes adaptive execution splits.
    The number of rounds grows with the logarithm of the longest chain.
    """
    up = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := up.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = up.union(up.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        up = kept(
            small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").union(least).distinct()
        )
    return up.select(F.col("a").alias("node"), F.col("b").alias("root"))
