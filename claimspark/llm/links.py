"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from claimspark.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it reaches, for nodes with a link.

    ``links`` has the columns ``a`` and ``b``.  In turns, every node's larger and
    smaller neighbours are moved to the node's least neighbour.  The number of
    turns grows with the logarithm of a component's size, and each turn is a
    grouping and a join, so a component may be of any size.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = stored(large, "large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = (joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        new = stored(small, "small")
        if new.join(new.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty() \
                and new.groupBy("a").count().where("count > 1").isEmpty():
            break
        edges = new
    return new.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        new.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
