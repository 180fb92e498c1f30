"""Connected components of a graph of any size, as joins and aggregates over its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.store import save_table


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for every node that is not its own root.

    ``links`` has the columns a and b. Each pass hangs the larger neighbours of every node, then the smaller ones, on
    the smallest one known, until the links are stars around the roots; passes grow with the logarithm of the longest
    path. Null ends and links from a node to itself count for nothing.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs, before = save_table(pairs, "links"), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        pairs = save_table(moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
