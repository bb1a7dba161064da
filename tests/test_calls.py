import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberline.plans import calls
from emberline.sources.csv import FIRE_CALLS_SCHEMA

FIXTURE = [
    (1, "Alarm", "12/23/2016", "12/23/2016 11:59:59 PM"),
    (2, "Alarm", "12/24/2016", "12/24/2016 12:00:00 AM"),
    (3, "Medical", "12/24/2016", "12/24/2016 12:00:00 PM"),
    (4, "Medical", "12/31/2016", "12/31/2016 01:02:03 PM"),
    (5, "Medical", "12/25/2015", None),
    (6, None, "n/a", "12/31/2016 13:00:00 PM"),
    (7, "Rescue", "3/4/2016", "3/4/2016 1:02:03 AM"),
]


@pytest.fixture
def fixture_calls(spark):
    base = spark.createDataFrame(FIXTURE, "CallNumber int, CallType string, CallDate string, ReceivedDtTm string")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in FIRE_CALLS_SCHEMA.fields
              if f.name not in base.columns]
    full = base.select("*", *others).withColumn("UnitID", F.lit("E1")).withColumn(
        "RowID", F.concat_ws("-", F.col("CallNumber").cast("string"), F.lit("E1")))
    return full.select(*[f.name for f in FIRE_CALLS_SCHEMA.fields])


def test_profile(fixture_calls):
    assert calls.calls_total(fixture_calls).first().records == 7
    assert sorted(calls.call_types(fixture_calls).collect(), key=lambda r: r.CallType or "") == \
        sorted([(None,), ("Alarm",), ("Medical",), ("Rescue",)], key=lambda r: r[0] or "")
    top = [tuple(r) for r in calls.calls_by_type(fixture_calls).collect()]
    assert top == [("Medical", 3), ("Alarm", 2), (None, 1), ("Rescue", 1)]


def test_timestamps(fixture_calls):
    out = calls.calls_with_timestamps(fixture_calls)
    assert out.columns[-10:] == ["CallDateTS", "WatchDateTS", "ReceivedDtTmTS", "EntryDtTmTS",
                                 "DispatchDtTmTS", "ResponseDtTmTS", "OnSceneDtTmTS", "TransportDtTmTS",
                                 "HospitalDtTmTS", "AvailableDtTmTS"]
    assert len(out.columns) == 34
    got = {r.CallNumber: r.ReceivedDtTmTS for r in out.collect()}
    assert got[1] == dt.datetime(2016, 12, 23, 23, 59, 59)
    assert got[2] == dt.datetime(2016, 12, 24, 0, 0, 0)
    assert got[4] == dt.datetime(2016, 12, 31, 13, 2, 3)
    assert got[5] is None and got[6] is None


def test_years_and_days(fixture_calls):
    assert calls.call_year_count(fixture_calls).first().years == 3
    assert [tuple(r) for r in calls.calls_per_day(fixture_calls).collect()] == [(359, 2), (366, 1)]


def test_timestamp_failures(fixture_calls):
    got = {r.source: (r.present, r.failed) for r in calls.call_timestamp_failures(fixture_calls).collect()}
    assert got["CallDate"] == (7, 1)
    assert got["ReceivedDtTm"] == (6, 1)
    assert got["WatchDate"] == (0, 0)


def test_units_per_call_sums_to_calls(spark, sf001):
    from emberline import reports
    total = reports.units_per_call(spark, sf001).agg(F.sum("calls")).first()[0]
    distinct = spark.read.parquet(f"{sf001}/fire_calls.parquet").select("CallNumber").distinct().count()
    assert total == distinct


def test_preview_rows_come_from_the_table(spark, data_root):
    from emberline import reports
    folder = f"{data_root}/odd"
    preview = reports.calls_preview(spark, folder)
    table = spark.read.parquet(f"{folder}/fire_calls.parquet")
    assert preview.count() == 5
    assert preview.exceptAll(table).count() == 0
