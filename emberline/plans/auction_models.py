"""Forecasting closing prices from the first days of an auction."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.relational import stored

# Bids up to this many days after the start are known to a forecast.
KNOWN_DAYS = 3.0
FEATURES = ["log_open", "log_high", "log_rise", "log_late_rise", "log_bids", "first_bid", "last_bid", "item_log_price"]
# A rare item's average price counts as if this many auctions at the overall average were in it.
PRIOR_AUCTIONS = 10


def early_auctions(bids: DataFrame) -> DataFrame:
    """Per auction with an id: what is known after ``KNOWN_DAYS``, never the price.
    ``log_high`` is the highest bid so far, or the opening price; logarithms are of
    amounts plus 1."""
    def high(days: float):
        return F.log1p(F.greatest(F.max(F.when(F.col("bidtime") <= days, F.col("bid"))), F.min("openbid"), F.lit(0.0)))

    early = F.when(F.col("bidtime") <= KNOWN_DAYS, F.col("bidtime"))
    return (bids.filter("auctionid IS NOT NULL").groupBy("auctionid")
            .agg(F.log1p(F.greatest(F.min("openbid"), F.lit(0.0))).alias("log_open"), high(KNOWN_DAYS).alias("log_high"),
                 high(KNOWN_DAYS - 0.5).alias("log_earlier_high"), F.log1p(F.count(early)).alias("log_bids"),
                 F.coalesce(F.min(early), F.lit(KNOWN_DAYS + 1)).alias("first_bid"),
                 F.coalesce(F.max(early), F.lit(0.0)).alias("last_bid"), F.min(F.lower(F.trim("item"))).alias("item"))
            .withColumn("log_rise", F.col("log_high") - F.col("log_open"))
            .withColumn("log_late_rise", F.col("log_high") - F.col("log_earlier_high")))


def auction_price_forecast(bids: DataFrame, learn_from: str = "auctionid % 5 != 0") -> DataFrame:
    """``auctionid, forecast`` of the closing price for every auction with an id.

    A random forest learns how far the price ends above the highest bid of the
    first days. It is fitted to the auctions that ``learn_from`` selects, and only
    their prices are read. Without any price to learn from, the forecast is that
    highest bid.
    """
    auctions = stored(early_auctions(bids))
    prices = (bids.filter(f"auctionid IS NOT NULL AND {learn_from} AND price > 0")
              .groupBy("auctionid").agg(F.min("price").alias("price")))
    known = stored(auctions.join(prices, "auctionid").withColumn("left_to_rise", F.log1p("price") - F.col("log_high")))
    average = known.agg(F.avg(F.log1p("price"))).first()[0]
    if average is None:
        return auctions.select("auctionid", F.greatest(F.expm1("log_high"), F.lit(0.01)).alias("forecast"))
    items = known.groupBy("item").agg(((F.sum(F.log1p("price")) + PRIOR_AUCTIONS * average) / (
        F.count("price") + PRIOR_AUCTIONS)).alias("item_log_price"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def inputs(rows: DataFrame) -> DataFrame:
        return assemble.transform(rows.join(items, "item", "left").fillna(average, ["item_log_price"]))

    forest = RandomForestRegressor(labelCol="left_to_rise", numTrees=60, maxDepth=7, minInstancesPerNode=5, seed=1)
    rise = F.col("prediction")
    return forest.fit(inputs(known)).transform(inputs(auctions)).select(
        "auctionid", F.greatest(F.expm1(F.col("log_high") + rise), F.lit(0.01)).alias("forecast"))
