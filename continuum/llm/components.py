"""Connected components of a graph that no single task needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from continuum.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links (a, b)`` with the smallest node it can reach.

    Returns ``node`` and ``component``; nodes without links don't appear.  Each round links the
    larger neighbours of every node to its smallest one, then the smaller ones, until every
    node hangs on its component's smallest.  Rounds grow with the logarithm of the nodes, and a
    node with very many neighbours is reduced by partial minima, never gathered.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
