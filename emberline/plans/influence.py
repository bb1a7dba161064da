"""Influence of bidders: scores passed between bidders and auctions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.relational import stored

DAMPING = 0.85
# Rounds between two looks at how much the scores still change.
ROUNDS = 4


def bidder_influence(bids: DataFrame, error: float = 0.0005) -> DataFrame:
    """``bidder, auctions, influence`` of every bidder with a finite bid above 0.

    An auction's score is 0.15 plus 0.85 times what its bidders pass on: each spreads
    its score evenly over its auctions. A bidder's score is 0.15 plus 0.85 times what
    its auctions pass on, in proportion to the highest bids in them. The scores
    average 1. Rounds go on until no score can be further off than the share
    ``error``.
    """
    valid = F.col("auctionid").isNotNull() & F.col("bidder").isNotNull() & ~F.isnan("bid") & (F.col("bid") > 0) & (F.col("bid") < float("inf"))
    parts = bids.filter(valid).groupBy("bidder", "auctionid").agg(F.max("bid").alias("high"))
    auctions = parts.groupBy("auctionid").agg(F.sum("high").alias("all"))
    bidders = parts.groupBy("bidder").agg(F.count(F.lit(1)).alias("auctions"))
    edges = stored(parts.join(auctions, "auctionid").join(bidders, "bidder").select(
        "bidder", "auctionid", (F.col("high") / F.col("all")).alias("share"), "auctions"))
    scores = stored(bidders.withColumn("influence", F.lit(1.0)))
    while True:
        after = scores
        for _ in range(ROUNDS):
            before = after
            passed = edges.join(after.select("bidder", "influence"), "bidder").groupBy("auctionid").agg(
                (1 - DAMPING + DAMPING * F.sum(F.col("influence") / F.col("auctions"))).alias("score"))
            after = edges.join(passed, "auctionid").groupBy("bidder").agg(
                F.max("auctions").alias("auctions"), (1 - DAMPING + DAMPING * F.sum(F.col("score") * F.col("share"))).alias("influence"))
        last = before.select("bidder", F.col("influence").alias("before"))
        scores = stored(after.join(last, "bidder"))
        change = scores.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0]
        scores = scores.drop("before")
        # What all further rounds can add is a geometric series.
        if change is None or change * DAMPING ** 2 / (1 - DAMPING ** 2) <= error:
            return scores
