"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitlake.plans.workspace import saved


def _distinct_links(a: Column, b: Column, links: DataFrame) -> DataFrame:
    """Each link once, smaller end first, without those to oneself."""
    return links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct()


def _heads(links: DataFrame, seed: int) -> DataFrame:
    """``node`` and ``head``: the first of the node and its neighbours, in a random order given by ``seed``."""

    def placed(end: str) -> Column:
        return F.struct(F.xxhash64(end, F.lit(seed)).alias("place"), F.col(end).alias("node"))

    both = links.select("a", "b").union(links.select("b", "a"))
    first = both.groupBy("a").agg(F.min(placed("b")).alias("first"))
    return first.select(F.col("a").alias("node"), F.least("first", placed("a"))["node"].alias("head"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node but the smallest of each component.

    ``links`` has two columns of ids, integers or texts, ``a`` and ``b``; order, repeats and links
    to oneself do not matter. Each round merges every node into its head and keeps only the links
    between different heads, so that rounds shrink quickly and all of them together move little more
    than the first. Every round is saved, and no node's neighbours are ever gathered into one row,
    so a node may have any number.
    """
    left, rounds = saved(_distinct_links(F.col("a"), F.col("b"), links), "links"), []
    while not rounds or not left.isEmpty():
        # An order serves two rounds: the second ends stars, and a new one then breaks up chains.
        heads = saved(_heads(left, len(rounds) // 2), "heads")
        rounds.append(heads)
        ends = left.join(heads.toDF("a", "head_a"), "a").join(heads.toDF("b", "head_b"), "b")
        left = saved(_distinct_links(F.col("head_a"), F.col("head_b"), ends), "links")
    found = rounds.pop()
    for heads in reversed(rounds):
        found = heads.join(found.toDF("head", "last"), "head", "left").select("node", F.coalesce("last", "head").alias("head"))
    found = saved(found, "heads")
    least = found.groupBy("head").agg(F.min("node").alias("component"))
    return found.join(least, "head").filter("node > component").select("node", "component")
