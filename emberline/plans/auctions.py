"""Questions about auction bids.

Input: one row per bid with ``auctionid, bid, bidtime, bidder, bidderrate,
openbid, price, item``. Pairs are (auctionid, item) with NULL a value of
either; items are compared exactly (case and trailing spaces matter).
Repeated rows count as they are. One auction may hold a large share of all
bids: every answer here is a grouping with map-side partial aggregation, and
sorted raw rows are spread across sort partitions by tie-break columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.relational import distinct_count, group_count, group_size_stats, sort_spread
from emberline.operators.sketches import approx_distinct, approx_quantiles

PAIR = ["auctionid", "item"]


def by_auction() -> list:
    """Auction then item, NULL first: the order of the per-pair answers."""
    return [F.asc_nulls_first("auctionid"), F.asc_nulls_first("item")]


def auction_count(bids: DataFrame) -> DataFrame:
    """One row: distinct auction ids, NULL counting as one value."""
    return distinct_count(bids, ["auctionid"], "auctions")


def bids_per_item(bids: DataFrame) -> DataFrame:
    """Rows per (auction, item), ordered by auction (NULL first)."""
    return group_count(bids, PAIR).orderBy(*by_auction())


def bid_count_stats(bids: DataFrame) -> DataFrame:
    """Minimum, mean and maximum rows per (auction, item)."""
    return group_size_stats(bids, PAIR)


def bids_above_price(bids: DataFrame, price: float = 100) -> DataFrame:
    """Every bid row whose price is strictly above ``price``, ordered by
    auction. NULL prices fail the comparison; the filter reaches the scan."""
    above = bids.filter(F.col("price") > F.lit(price))
    spread = [F.asc_nulls_first(c) for c in ("item", "bidtime", "bid", "bidder", "bidderrate", "openbid", "price")]
    return sort_spread(above, [F.asc_nulls_first("auctionid")], spread)


def auction_bid_counts(bids: DataFrame) -> DataFrame:
    """Non-NULL bids per (auction, item) as ``BidCount``, ordered by auction."""
    return (bids.groupBy(*PAIR).agg(F.count("bid").alias("BidCount"))
            .orderBy(*by_auction()))


def auction_max_price(bids: DataFrame) -> DataFrame:
    """Highest closing price (not bid) per (auction, item) as ``MaxPrice``."""
    return (bids.groupBy(*PAIR).agg(F.max("price").alias("MaxPrice"))
            .orderBy(*by_auction()))


def auction_pairs(bids: DataFrame) -> DataFrame:
    """Per (auction, item): ``count`` rows, ``BidCount`` non-NULL bids and
    ``MaxPrice``, in one aggregation, ordered by auction."""
    return (bids.groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("count"),
                 F.count("bid").alias("BidCount"),
                 F.max("price").alias("MaxPrice"))
            .orderBy(*by_auction()))


def auction_summary(bids: DataFrame) -> DataFrame:
    """Per auction (all items together): rows, non-NULL bids, distinct
    bidders, highest bid, highest price and lowest opening bid."""
    return bids.groupBy("auctionid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("bid").alias("bids"),
        F.countDistinct("bidder").alias("bidders"),
        F.max("bid").alias("max_bid"),
        F.max("price").alias("max_price"),
        F.min("openbid").alias("min_openbid"),
    )


def bidder_activity(bids: DataFrame) -> DataFrame:
    """Per non-NULL bidder: bids placed (non-NULL bid) and distinct auctions."""
    return (bids.filter(F.col("bidder").isNotNull())
            .groupBy("bidder")
            .agg(F.count("bid").alias("bids"), F.countDistinct("auctionid").alias("auctions")))


def winning_bids(bids: DataFrame) -> DataFrame:
    """The highest bid of each auction with its bidder and time.

    Ties go to the earliest bidtime, then the bidder first in byte order with
    NULL last. Written as a minimum over an ordered struct, so it is a plain
    aggregation with partial results per task instead of a window that
    would sort a large auction in one task.
    """
    best = F.min(F.struct(
        (-F.col("bid")).alias("neg_bid"),
        F.col("bidtime"),
        F.col("bidder").isNull().alias("no_bidder"),
        F.col("bidder"),
        F.col("bid"),
    )).alias("w")
    return (bids.filter(F.col("auctionid").isNotNull() & F.col("bid").isNotNull())
            .groupBy("auctionid").agg(best)
            .select("auctionid", "w.bidder", "w.bid", "w.bidtime"))


def item_auction_counts(bids: DataFrame) -> DataFrame:
    """Per item: distinct non-NULL auctions and rows."""
    return bids.groupBy("item").agg(F.countDistinct("auctionid").alias("auctions"),
                                     F.count(F.lit(1)).alias("rows"))


def approx_auction_count(bids: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: estimated distinct non-NULL auction ids, bounded memory."""
    return bids.agg(approx_distinct("auctionid", rsd).alias("auctions"))


def approx_bid_count_quantiles(bids: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row: approximate 50th, 90th and 99th percentile of rows per
    (auction, item); each reported value is one of the pair counts."""
    q = approx_quantiles("n", [0.5, 0.9, 0.99], accuracy)
    return (group_count(bids, PAIR, "n").agg(q.alias("q"))
            .select(F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def auction_price_consistency(bids: DataFrame) -> DataFrame:
    """Auctions whose rows disagree on the closing price or on the item's
    spelling: per non-NULL auction, rows, distinct non-NULL prices, lowest
    and highest price, distinct item spellings and distinct items once case
    and surrounding spaces are folded. Only auctions with more than one
    price or more than one spelling are returned."""
    folded = F.lower(F.trim(F.col("item")))
    per_auction = (bids.filter(F.col("auctionid").isNotNull())
                   .groupBy("auctionid")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.countDistinct("price").alias("prices"),
                        F.min("price").alias("min_price"),
                        F.max("price").alias("max_price"),
                        F.countDistinct("item").alias("spellings"),
                        F.countDistinct(folded).alias("items")))
    return per_auction.filter((F.col("prices") > 1) | (F.col("spellings") > 1))


# DuckDB statements over the ``auction_bids`` table, used as oracles.
AUCTION_COUNT_SQL = "SELECT count(*) AS auctions FROM (SELECT DISTINCT auctionid FROM auction_bids)"
BIDS_PER_ITEM_SQL = """
SELECT auctionid, item, count(*) AS count FROM auction_bids GROUP BY auctionid, item
ORDER BY auctionid NULLS FIRST, item NULLS FIRST
"""
BID_COUNT_STATS_SQL = """
SELECT min(n) AS min_count, avg(n) AS avg_count, max(n) AS max_count
FROM (SELECT count(*) AS n FROM auction_bids GROUP BY auctionid, item)
"""
BIDS_ABOVE_PRICE_SQL = """
SELECT * FROM auction_bids WHERE price > 100
ORDER BY auctionid NULLS FIRST, item NULLS FIRST, bidtime NULLS FIRST, bid NULLS FIRST,
         bidder NULLS FIRST, bidderrate NULLS FIRST, openbid NULLS FIRST, price NULLS FIRST
"""
AUCTION_BID_COUNTS_SQL = """
SELECT auctionid, item, count(bid) AS BidCount FROM auction_bids GROUP BY auctionid, item
ORDER BY auctionid NULLS FIRST, item NULLS FIRST
"""
AUCTION_MAX_PRICE_SQL = """
SELECT auctionid, item, max(price) AS MaxPrice FROM auction_bids GROUP BY auctionid, item
ORDER BY auctionid NULLS FIRST, item NULLS FIRST
"""
AUCTION_SUMMARY_SQL = """
SELECT auctionid, count(*) AS rows, count(bid) AS bids, count(DISTINCT bidder) AS bidders,
       max(bid) AS max_bid, max(price) AS max_price, min(openbid) AS min_openbid
FROM auction_bids GROUP BY auctionid
"""
BIDDER_ACTIVITY_SQL = """
SELECT bidder, count(bid) AS bids, count(DISTINCT auctionid) AS auctions
FROM auction_bids WHERE bidder IS NOT NULL GROUP BY bidder
"""
WINNING_BIDS_SQL = """
SELECT auctionid, bidder, bid, bidtime FROM (
  SELECT *, row_number() OVER (PARTITION BY auctionid
                               ORDER BY bid DESC, bidtime, bidder NULLS LAST) AS rn
  FROM auction_bids WHERE auctionid IS NOT NULL AND bid IS NOT NULL)
WHERE rn = 1
"""
ITEM_AUCTION_COUNTS_SQL = """
SELECT item, count(DISTINCT auctionid) AS auctions, count(*) AS rows FROM auction_bids GROUP BY item
"""
READ_CSV_INFERRED_SQL = "SELECT * FROM auction_bids"
AUCTION_CSV_JOB_SQL = """
SELECT auctionid, item, count(*) AS count, count(bid) AS BidCount, max(price) AS MaxPrice
FROM auction_bids GROUP BY auctionid, item ORDER BY auctionid NULLS FIRST, item NULLS FIRST
"""
AUCTION_PRICE_CONSISTENCY_SQL = """
SELECT auctionid, count(*) AS rows, count(DISTINCT price) AS prices, min(price) AS min_price,
       max(price) AS max_price, count(DISTINCT item) AS spellings, count(DISTINCT lower(trim(item))) AS items
FROM auction_bids WHERE auctionid IS NOT NULL GROUP BY auctionid
HAVING count(DISTINCT price) > 1 OR count(DISTINCT item) > 1
"""
