"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import save


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``links``,
    which holds pairs ``a``, ``b``.

    Every round links the neighbours of a node to the smallest among them, by
    turns the larger neighbours and the others, until only stars are left; the
    number of rounds grows with the logarithm of the longest path. Minima are
    taken before rows move, so a node with many links is no burden."""
    edges, before = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                         "components"), None
    while True:
        # larger neighbours of each node go to the smallest of its neighbours and itself
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        # then the smaller neighbours of each node, and the node itself
        large = save(large, "components")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = (small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        edges = save(small, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
