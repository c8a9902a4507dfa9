"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import saved


def component_roots(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for each
    node of the pairs ``(a, b)`` that is not a root itself.

    Links are moved to smaller neighbours, from larger and from smaller nodes by
    turns, until only stars are left; the number of turns grows with the
    logarithm of the graph's size. Only minima are taken of a node's neighbours,
    so a node with very many is no burden to one task.
    """
    links = saved(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before, now = None, links.agg(*state).first()
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(links.join(least, "a").select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        moved = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        before, now = now, links.agg(*state).first()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
