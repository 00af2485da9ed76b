"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every end of an edge; the component is its smallest node.

    ``edges`` has the long columns ``a`` and ``b``.  Rounds of star contraction: every node
    hands its larger neighbours, and then its smaller ones, to the smallest of them, until nothing
    changes; the number of rounds grows with the logarithm of the longest path.  A hub's edges
    are joined, never gathered, so they can be split over tasks.
    """
    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == state:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        state = seen
        both_ways = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both_ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("least"))
        large = both_ways.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        large = written(large)
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = (large.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(least.select("u", F.col("least").alias("v"))))
        links = written(small.distinct())
