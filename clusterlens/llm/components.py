"""Connected components of a graph of links, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Every round hangs each node's larger neighbours on its smallest one, then
    each node and its smaller neighbours, until nothing moves. The number of
    rounds grows with the logarithm of the graph's size.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ends = larger.join(least(larger), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        pairs = ends.distinct().checkpoint()
    return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def least(pairs: DataFrame) -> DataFrame:
    """Per ``a``, the smallest of it and its neighbours."""
    return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
