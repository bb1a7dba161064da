"""Held-out quality of the learned call models."""

import os
from pyspark.sql import functions as F

from emberline import reports
from emberline.functions.timeparse import parse_datetime
from emberline.operators import relational
from emberline.plans import call_models
from emberline.sources import load_table


def test_classifier_held_out_accuracy(spark, sf001):
    pred = reports.call_type_group_classifier(spark, sf001)
    calls = spark.read.parquet(f"{sf001}/fire_calls.parquet")
    assert pred.count() == calls.select("RowID").distinct().count()
    assert pred.filter(~F.col("predicted").isin(*call_models.CALL_TYPE_GROUPS)).count() == 0
    truth = (calls.filter(F.year(parse_datetime("ReceivedDtTm")) == 2017)
             .filter(F.col("CallTypeGroup").isNotNull())
             .select("RowID", "CallTypeGroup"))
    scored = truth.join(pred, "RowID")
    accuracy = scored.filter(F.col("predicted") == F.col("CallTypeGroup")).count() / scored.count()
    assert accuracy >= 0.9


def test_classifier_ignores_held_out_labels(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/fire_calls.parquet")
    is_2017 = F.coalesce(F.year(parse_datetime("ReceivedDtTm")) == 2017, F.lit(True))
    scrambled = calls.withColumn("CallTypeGroup", F.when(is_2017, F.lit("Fire")).otherwise(F.col("CallTypeGroup")))
    a = call_models.call_type_group_classifier(calls)
    b = call_models.call_type_group_classifier(scrambled)
    assert a.exceptAll(b).count() == 0


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/fire_calls.parquet")
    cutoff = "2017-11-30"
    fc = call_models.call_volume_forecast(calls, horizon=28, until=cutoff)
    assert fc.filter(F.col("forecast").isNull() | (F.col("forecast") < 0)).count() == 0
    from emberline.functions.timeparse import parse_date
    actual = (calls.select(F.to_date(parse_date("CallDate")).alias("day"),
                           F.lower(F.trim("CallType")).alias("k"), "CallNumber")
              .filter((F.col("day") > F.lit(cutoff)) & (F.col("day") <= F.date_add(F.lit(cutoff), 28)))
              .groupBy("day").agg(F.countDistinct("CallNumber").alias("actual")))
    total_fc = fc.groupBy("day").agg(F.sum("forecast").alias("forecast"))
    history = (calls.select(F.to_date(parse_date("CallDate")).alias("day"), "CallNumber")
               .filter((F.col("day") <= F.lit(cutoff)) & (F.col("day") > F.date_sub(F.lit(cutoff), 56)))
               .agg((F.countDistinct("CallNumber") / 56.0).alias("m")).first().m)
    joined = actual.join(total_fc, "day", "left").fillna(0.0, ["forecast"]).collect()
    model_err = sum(abs(r.forecast - r.actual) for r in joined)
    flat_err = sum(abs(history - r.actual) for r in joined)
    assert model_err <= flat_err


def test_bounded_broadcast_respects_the_bound(spark):
    small = spark.range(10)
    plan = small.join(relational.bounded_broadcast(small, max_rows=100), "id")
    assert "BroadcastHashJoin" in plan._jdf.queryExecution().executedPlan().toString()
    big = relational.bounded_broadcast(spark.range(1000), max_rows=100)
    joined = spark.range(1000).join(big, "id")
    joined.collect()
    assert "ResolvedHint (strategy=broadcast)" not in joined._jdf.queryExecution().analyzed().toString()


def test_forecast_covers_every_type_and_day(spark, sf001):
    calls = load_table(spark, sf001, "fire_calls")
    rows = call_models.call_volume_forecast(calls, horizon=7).collect()
    key = lambda x: None if x is None else x.strip().lower()
    types = {key(r.CallType) for r in calls.select("CallType").distinct().collect()}
    assert {key(r.CallType) for r in rows} == types
    assert len(rows) == 7 * len(types) and all(r.forecast > 0 for r in rows)


def test_forecast_after_the_holiday_peak(spark, data_root):
    calls = load_table(spark, os.path.join(data_root, "sf0.1"), "fire_calls")
    day = F.to_date(F.try_to_timestamp("CallDate", F.lit("MM/dd/yyyy")))
    errors = []
    for cutoff in ("2014-12-31", "2015-12-31", "2016-12-31"):
        forecast = call_models.call_volume_forecast(calls, 28, until=cutoff).agg(F.sum("forecast")).first()[0]
        after = F.datediff(day, F.to_date(F.lit(cutoff)))
        actual = calls.where((after > 0) & (after <= 28)).select("CallNumber").distinct().count()
        errors.append(forecast / actual - 1)
    assert abs(sum(errors) / 3) < 0.10, errors


def test_auction_price_forecast_on_held_out_auctions(spark, sf001):
    from pyspark.sql import functions as F

    from emberline.plans.auction_models import auction_price_forecast
    bids = spark.read.parquet(f"{sf001}/auction_bids.parquet")
    held_out = F.col("auctionid") % 5 == 0
    # The forecasts must not depend on the prices they are tested against.
    hidden = bids.withColumn("price", F.when(~held_out, F.col("price")))
    found = auction_price_forecast(hidden)
    assert found.filter("forecast IS NULL OR NOT forecast > 0").count() == 0
    actual = bids.filter(held_out & F.col("price").isNotNull()).groupBy("auctionid").agg(F.min("price").alias("actual"))
    error = found.join(actual, "auctionid").select(F.median(F.abs(F.col("forecast") - F.col("actual")) / F.col("actual"))).first()[0]
    assert error <= 0.35
