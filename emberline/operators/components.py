"""Distributed union-find over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.relational import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that ``links`` (two integer columns)
    connects to another; the component is its smallest node.

    Alternates two steps until nothing changes: hook each node's larger
    neighbours to its smallest neighbour, then each node and its smaller
    neighbours to the smallest of them. Every step is an aggregation and a
    join of the links, so no component is ever gathered in one place, and the
    number of steps grows with the logarithm of the longest chain. Links from
    a node to itself and links with a NULL end are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                  .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before = None
    while True:
        after = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before or after[0] == 0:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = after
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("to"))
        large = (pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
                 .join(least.withColumnRenamed("high", "node"), "node")
                 .select(F.col("other").alias("high"), F.col("to").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("to"))
        small = large.join(least, "high").select(
            F.when(F.col("low") == F.col("to"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("to").alias("low"))
        pairs = stored(small.distinct())
