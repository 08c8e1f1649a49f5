"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream.sources.tables import shared_folder


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` (long), with the smallest node of its component.

    Each step hangs the neighbours of every node on the smallest of them, first the
    larger ones, then the smaller ones, until all nodes hang on a root. The number of
    steps grows with the logarithm of the longest chain. Every step is checkpointed.
    """
    shared_folder(links.sparkSession)
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    stars, before = ordered.distinct().checkpoint(), None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        up = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        stars = down.distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
