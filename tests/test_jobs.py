"""End-to-end jobs over small files written by the tests."""

from pyspark.sql import functions as F

from emberline.plans import jobs
from emberline.sources import csv as csv_source

# made-up bids: a NULL bid, a NULL price, a NULL auction id
BIDS_CSV = [
    "auctionid,bid,bidtime,bidder,bidderrate,openbid,price,item",
    "10,40,0.5,ana,3,20,100,lamp",
    "10,55.5,1.25,bo,0,20,100,lamp",
    "10,,1.5,cy,1,20,100,lamp",
    "20,90,0.75,ana,3,50,101,desk",
    "20,120,2.0,di,7,50,140,desk",
    "20,15,2.5,bo,0,5,,stool",
    ",8,0.1,cy,1,1,250,vase",
]

# made-up sales lines, one of them truncated
SALES = [
    '{"transactionId":1,"customerId":7,"itemId":3,"itemName":"anvil","amountPaid":10.25}',
    '{"transactionId":2,"customerId":8,"itemId":4,"itemName":"Zither","amountPaid":20.5}',
    '{"transactionId":3,"customerId":7,"itemId":5,"itemName":"Bell"}',
    '{"transactionId":4,"customerId":9,"itemId":6,"amountPaid":4}',
    '{"transactionId":5,"customerId":9,',
]

CALLS = [
    (1, "Alarm", "12/23/2016", "12/23/2016 11:59:59 PM"),
    (2, "Alarm", "12/24/2016", "12/24/2016 12:00:00 AM"),
    (3, "Medical", "12/24/2016", "12/24/2016 12:00:00 PM"),
    (4, "Medical", "12/31/2016", "12/31/2016 01:02:03 PM"),
    (5, "Medical", "12/25/2015", None),
    (6, None, "n/a", "12/31/2016 13:00:00 PM"),
    (7, "Rescue", "3/4/2016", "3/4/2016 1:02:03 AM"),
]


def write_lines(spark, path, lines):
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)


def test_auction_csv_job(spark, scratch):
    src, out = scratch("bids-in"), scratch("bids-out")
    write_lines(spark, src, BIDS_CSV)
    paths = jobs.auction_csv_job(spark, src, out)
    assert spark.read.parquet(paths["auction_count"]).first().auctions == 3
    stats = spark.read.parquet(paths["bid_count_stats"]).first()
    assert (stats.min_count, stats.avg_count, stats.max_count) == (1, 1.75, 3)
    assert sorted(r.price for r in spark.read.parquet(paths["bids_above_price"]).collect()) == [101.0, 140.0, 250.0]
    pairs = {(r.auctionid, r.item): (r["count"], r.BidCount, r.MaxPrice)
             for r in spark.read.parquet(paths["pairs"]).collect()}
    assert pairs == {(None, "vase"): (1, 1, 250.0), (10, "lamp"): (3, 2, 100.0),
                     (20, "desk"): (2, 2, 140.0), (20, "stool"): (1, 1, None)}


def test_sales_json_job(spark, scratch):
    src, out = scratch("sales-in"), scratch("sales-out")
    write_lines(spark, src, SALES)
    paths = jobs.sales_json_job(spark, src, out)
    assert spark.read.parquet(paths["total_paid"]).first().total_paid == 34.75
    listing = (spark.read.parquet(paths["by_item_name"])
               .orderBy(F.asc_nulls_first("itemName"), F.asc_nulls_first("customerId")).collect())
    assert [(r.customerId, r.itemName) for r in listing] == \
        [(None, None), (9, None), (7, "Bell"), (8, "Zither"), (7, "anvil")]


def test_fire_calls_job(spark, scratch):
    base = spark.createDataFrame(CALLS, "CallNumber int, CallType string, CallDate string, ReceivedDtTm string")
    schema = csv_source.FIRE_CALLS_SCHEMA
    full = base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema.fields])
    src, out = scratch("calls-in"), scratch("calls-out")
    header = [f"Col {i}" for i in range(len(schema.fields))]
    csv_source.write_csv(full, src, header=header)
    paths = jobs.fire_calls_job(spark, src, out)
    assert [tuple(r) for r in spark.read.parquet(paths["per_day"]).orderBy("day_of_year").collect()] == \
        [(359, 2), (366, 1)]
    assert spark.read.parquet(paths["years"]).first().years == 3
    assert spark.read.parquet(paths["records"]).first().records == 7
    assert spark.read.parquet(paths["sample"]).count() == 5
    top = [tuple(r) for r in spark.read.parquet(paths["calls_by_type"])
           .orderBy(F.desc("count"), F.asc_nulls_first("CallType")).collect()]
    assert top == [("Medical", 3), ("Alarm", 2), (None, 1), ("Rescue", 1)]
    assert spark.read.parquet(paths["call_types"]).count() == 4
    assert spark.read.parquet(paths["with_timestamps"]).columns[:34][-1] == "AvailableDtTmTS"


def test_job_refuses_existing_output(spark, scratch):
    src, out = scratch("bids-in"), scratch("bids-out")
    write_lines(spark, src, BIDS_CSV)
    jobs.char_count_job(spark, src, out)
    try:
        jobs.char_count_job(spark, src, out)
    except Exception as err:
        assert "already exists" in str(err).lower() or "path_already_exists" in str(err).lower()
    else:
        raise AssertionError("a second run must not replace the first run's output")
