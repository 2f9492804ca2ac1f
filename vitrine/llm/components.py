"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans.indexing import checkpointed


def _least(links: DataFrame) -> DataFrame:
    """Per node the smaller of itself and its least neighbour; counted before the shuffle, so hubs do no harm."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _stars(links: DataFrame) -> DataFrame:
    """One contraction: larger neighbours move to a node's least neighbour, then smaller ones do."""
    both = _both_ways(links)
    large = both.filter("b > a").join(_least(both), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = _least(large)
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of every node that ``links`` (a, b) names.

    Nodes are numbers. Links may repeat and point either way; nulls and links of a node to itself
    are ignored. Each round rewrites all links in joins and aggregations and saves them in the
    shared checkpoint folder; the number of rounds grows with the logarithm of the nodes.
    """
    links = links.dropna().filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = checkpointed(links.distinct())
    before = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before:
            break
        before, links = state, checkpointed(_stars(links))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
