"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemart.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every
    node in ``links`` (columns ``a`` and ``b``, not NULL, in any order).

    Each round links every node's larger neighbours to the smallest node next
    to it, then does the same for its smaller ones, until all links point to a
    root.  The number of rounds grows with the logarithm of the longest path.
    Only counts reach the driver, and each round is stored, so a lost executor
    costs one round at most.  A node's smallest neighbour is an aggregate and
    the join on it can be split, so a node with very many links is no hot spot.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a <> b").select(ends.alias("l")).select("l.*").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Now "a" is always the larger end; its smallest neighbour takes the others.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        links = (
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(lowest.select("a", F.col("m").alias("b")))
            .distinct()
            .checkpoint()
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
