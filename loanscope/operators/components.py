"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.sources.tables import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b): the smallest node that can be reached.

    Alternates two steps that link neighbours to the smallest node around them, larger
    ones first, until only stars are left. The steps grow with the logarithm of the
    graph, also for long chains, and no component is gathered in one place.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        around = _both_ways(links)
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = around.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(below, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").unionByName(below.select("a", F.col("low").alias("b")))
        now = materialize(small.distinct())
        # In stars no smallest node is linked to a smaller one, and every other node has one link.
        done = now.count() == now.select("a").distinct().count() and now.join(now.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        links = now
        if done:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
