"""What kinds of items fetch at auction and in ordinary sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.plans.sales import SALES_LEDGER_SQL


def _folded(text: str) -> Column:
    return F.upper(F.trim(text))


def _median(prices: DataFrame, number: str, median: str) -> DataFrame:
    """Number and median of ``price`` per ``item``. Equal prices are counted before
    they meet, so a kind with most of the rows costs no more than its distinct prices."""
    counted = prices.groupBy("item", "price").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("item").agg(F.sum("n").alias(number), F.percentile("price", 0.5, F.col("n")).alias(median))


def auction_and_sale_prices(bids: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per kind of item in ``bids``: its auctions and sales, and the median price of each.

    Kinds ignore case and outer spaces. An auction counts once, with its lowest
    closing price. A sale (``ledger``: one row per transaction) counts if money was
    paid; it belongs to a kind if its item's name is the kind, or ends with it as
    further words: a "red road bike" is a ROAD BIKE.
    """
    rows = bids.select(_folded("item").alias("item"), "auctionid", "price")
    kinds = rows.where("item <> ''").select("item").distinct()
    closing = rows.where("auctionid IS NOT NULL").groupBy("auctionid").agg(F.min("price").alias("price")).where("price IS NOT NULL")
    auctions = rows.where("item <> ''").select("item", "auctionid").distinct().join(closing, "auctionid")

    # Every ending of a name that starts a word is looked up among the kinds; names
    # repeat, so each is taken apart once.
    paid = ledger.where("itemName IS NOT NULL AND amountPaid > 0").select(_folded("itemName").alias("name"), F.col("amountPaid").alias("price"))
    words = F.split("name", " ", -1)
    endings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda i: F.array_join(F.slice(words, i, F.size(words)), " "))
    named = paid.select("name").distinct().select("name", F.explode(endings).alias("item")).join(kinds, "item")
    sales = paid.join(named, "name")
    return (kinds.join(_median(auctions, "auctions", "auction_median"), "item", "left")
            .join(_median(sales, "sales", "sale_median"), "item", "left")
            .select("item", F.coalesce("auctions", F.lit(0)).alias("auctions"), "auction_median",
                    F.coalesce("sales", F.lit(0)).alias("sales"), "sale_median"))


# DuckDB statement over ``auction_bids`` and ``purchase_json``.
AUCTION_AND_SALE_PRICES_SQL = f"""
WITH ledger AS ({SALES_LEDGER_SQL}),
kinds AS (SELECT DISTINCT upper(trim(item, ' ')) AS item FROM auction_bids WHERE trim(item, ' ') <> ''),
closing AS (SELECT auctionid, min(price) AS price FROM auction_bids WHERE auctionid IS NOT NULL GROUP BY 1 HAVING min(price) IS NOT NULL),
held AS (
  SELECT item, count(*) AS auctions, median(price) AS auction_median
  FROM (SELECT DISTINCT upper(trim(item, ' ')) AS item, auctionid FROM auction_bids) JOIN closing USING (auctionid) GROUP BY 1
), sold AS (
  SELECT k.item, count(*) AS sales, median(amountPaid) AS sale_median
  FROM kinds k JOIN ledger l ON ends_with(' ' || upper(trim(l.itemName, ' ')), ' ' || k.item)
  WHERE amountPaid > 0 GROUP BY 1
)
SELECT item, coalesce(auctions, 0) AS auctions, auction_median, coalesce(sales, 0) AS sales, sale_median
FROM kinds LEFT JOIN held USING (item) LEFT JOIN sold USING (item)
"""
