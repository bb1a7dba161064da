import pytest

from emberline.plans import auctions
from tests.conftest import rows

SCHEMA = ("auctionid bigint, bid double, bidtime double, bidder string, bidderrate int, "
          "openbid double, price double, item string")
DATA = [
    (10, 40.0, 0.5, "ana", 3, 20.0, 100.0, "lamp"),
    (10, 55.5, 1.25, "bo", 0, 20.0, 100.0, "lamp"),
    (10, None, 1.5, "cy", 1, 20.0, 100.0, "lamp"),
    (20, 90.0, 0.75, "ana", 3, 50.0, 101.0, "desk"),
    (20, 120.0, 2.0, "di", 7, 50.0, 140.0, "desk"),
    (20, 15.0, 2.5, "bo", 0, 5.0, None, "stool"),
    (None, 8.0, 0.1, "cy", 1, 1.0, 250.0, "vase"),
]


@pytest.fixture
def bids(spark):
    return spark.createDataFrame(DATA, SCHEMA)


def test_auction_count_counts_null(bids):
    assert bids.transform(auctions.auction_count).first().auctions == 3


def test_bids_per_item_and_bid_counts(bids):
    per_item = [tuple(r) for r in auctions.bids_per_item(bids).collect()]
    assert per_item[0] == (None, "vase", 1)  # NULL auction first
    assert sorted(per_item[1:]) == [(10, "lamp", 3), (20, "desk", 2), (20, "stool", 1)]
    assert rows(auctions.auction_bid_counts(bids)) == [(None, "vase", 1), (10, "lamp", 2),
                                                        (20, "desk", 2), (20, "stool", 1)]


def test_bid_count_stats(bids):
    r = auctions.bid_count_stats(bids).first()
    assert (r.min_count, r.avg_count, r.max_count) == (1, 1.75, 3)


def test_bid_count_stats_empty(spark):
    r = auctions.bid_count_stats(spark.createDataFrame([], SCHEMA)).first()
    assert (r.min_count, r.avg_count, r.max_count) == (None, None, None)


def test_bids_above_price_strict_and_ordered(bids):
    got = [(r.auctionid, r.price) for r in auctions.bids_above_price(bids, 100).collect()]
    assert got[0] == (None, 250.0)
    assert sorted(got[1:]) == [(20, 101.0), (20, 140.0)]


def test_auction_max_price(bids):
    assert rows(auctions.auction_max_price(bids)) == [(None, "vase", 250.0), (10, "lamp", 100.0),
                                                       (20, "desk", 140.0), (20, "stool", None)]


def test_winning_bids_tie_rules(spark):
    data = [(1, 50.0, 2.0, "zed", 1, 1.0, 1.0, "x"), (1, 50.0, 1.0, "bob", 1, 1.0, 1.0, "x"),
            (1, 50.0, 1.0, None, 1, 1.0, 1.0, "x"), (1, 50.0, 1.0, "Amy", 1, 1.0, 1.0, "x"),
            (2, None, 1.0, "a", 1, 1.0, 1.0, "x"), (None, 99.0, 1.0, "a", 1, 1.0, 1.0, "x")]
    got = [tuple(r) for r in auctions.winning_bids(spark.createDataFrame(data, SCHEMA)).collect()]
    assert got == [(1, "Amy", 50.0, 1.0)]


def test_summary_bidder_and_item_counts(bids):
    summary = {r.auctionid: r for r in auctions.auction_summary(bids).collect()}
    assert (summary[10].rows, summary[10].bids, summary[10].bidders) == (3, 2, 3)
    assert summary[20].max_price == 140.0 and summary[20].min_openbid == 5.0
    activity = {r.bidder: (r.bids, r.auctions) for r in auctions.bidder_activity(bids).collect()}
    assert activity["cy"] == (1, 1)  # the NULL bid is not a bid; the NULL auction not an auction
    items = {r.item: (r.auctions, r.rows) for r in auctions.item_auction_counts(bids).collect()}
    assert items["vase"] == (0, 1)
