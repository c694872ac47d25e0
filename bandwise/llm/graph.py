"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checkpointed(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = edges.distinct().checkpoint()
    return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked to, over any number of steps, for
    every node of ``links`` (columns ``a`` and ``b``, 64-bit numbers).

    Stars are built over and over: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows.  The number of rounds grows with the
    logarithm of the longest chain, and no node's neighbours ever meet in one row."""
    edges, state = _checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("high"),
                                                              F.least("a", "b").alias("low")))
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        large = (both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .where("high != low").distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        moved = large.join(least, "high")
        small = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high != low").unionByName(
            least.select("high", F.col("least").alias("low")))
        edges, new_state = _checkpointed(small)
        if new_state == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = new_state
