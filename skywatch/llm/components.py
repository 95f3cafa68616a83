"""Connected components of a link table by alternating large-star and small-star passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node of the links ``a``, ``b``.

    Each pass moves links towards the least node of a neighbourhood; the number of
    passes grows with the logarithm of the longest chain.  Only counts reach the
    driver.  Links of a node with itself are ignored; no links give an empty table.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: the greater neighbours of a node go to the least of its neighbourhood.
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        # Small star: the lesser neighbours of a node, and the node itself, go to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        links = materialize(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
