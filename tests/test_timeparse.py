import datetime as dt

from emberline.functions.timeparse import parse_date, parse_datetime


def test_dates(spark):
    cases = {
        "12/24/2016": dt.datetime(2016, 12, 24),
        "3/4/2016": dt.datetime(2016, 3, 4),
        "02/30/2016": None,
        "13/01/2016": None,
        "2016-03-04": None,
        "n/a": None,
        "": None,
        " 3/4/2016": None,
        "3/4/16": None,
        "12/25/12016": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_date("s").alias("t")).collect()}
    assert got == cases


def test_datetimes(spark):
    cases = {
        "12/23/2016 11:59:59 PM": dt.datetime(2016, 12, 23, 23, 59, 59),
        "12/24/2016 12:00:00 AM": dt.datetime(2016, 12, 24, 0, 0, 0),
        "12/24/2016 12:00:00 PM": dt.datetime(2016, 12, 24, 12, 0, 0),
        "3/4/2016 1:02:03 AM": dt.datetime(2016, 3, 4, 1, 2, 3),
        "12/31/2016 13:00:00 PM": None,
        "12/31/2016 01:02:03 pm": None,
        "12/31/2016 0:02:03 AM": None,
        "12/31/2016 1:2:03 AM": None,
        "12/31/2016": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_datetime("s").alias("t")).collect()}
    assert got == cases
