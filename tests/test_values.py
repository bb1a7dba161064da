"""Results that a few made-up rows settle."""

import datetime as dt

from emberline import reports
from emberline.plans import jobs
from emberline.streaming import feed


def test_epoch_seconds_and_back(spark, scratch):
    rows = [("01/02/2016 12:00:01 AM",), ("06/30/2017 1:05:00 PM",), ("13/01/2016 01:00:00 AM",), (None,)]
    folder = scratch("tables")
    spark.createDataFrame([(f"r{i}", *r) for i, r in enumerate(rows)], "RowID string, ReceivedDtTm string").write.parquet(f"{folder}/fire_calls.parquet")
    got = {r[-2]: r[-1] for r in reports.epoch_to_timestamp(spark, folder).collect()}
    assert got == {1451692801: dt.datetime(2016, 1, 2, 0, 0, 1), 1498827900: dt.datetime(2017, 6, 30, 13, 5), None: None}


def test_repeated_call_records_are_written_once(spark, scratch):
    rows = [("a", 1, None), ("a", 1, None), ("a", 1, "x"), ("b", None, None), ("b", None, None)]
    out = jobs.dedup_calls_job(spark.createDataFrame(rows, "RowID string, CallNumber int, City string"), scratch("calls"))
    assert sorted(map(str, map(tuple, spark.read.parquet(out).collect()))) == sorted(map(str, set(rows)))


def test_words_of_a_stream(spark, scratch):
    at, source, out = dt.datetime(2017, 1, 10, 9), scratch("feed"), scratch("words")
    spark.createDataFrame([(1, at, "a  b "), (2, at, ""), (3, at, "  ")], feed.FEED_SCHEMA).write.parquet(source)
    words = feed.stream_words(feed.line_stream(spark, source))
    feed.start_table_append(words, out, scratch("ckpt"), {"availableNow": True}).awaitTermination()
    assert sorted((r.seq, r.pos, r.word) for r in spark.read.parquet(out).collect()) == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, "")]


def test_sales_files_without_lines(spark, scratch):
    source = scratch("sales")
    spark.createDataFrame([("",)], "value string").write.text(source)
    out = jobs.sales_json_job(spark, source, scratch("out"))
    assert spark.read.parquet(out["total_paid"]).collect() == [(None,)]
    clean, quarantine = scratch("clean"), scratch("quarantine")
    jobs.quarantine_json_files(spark, source, clean, quarantine)
    assert spark.read.parquet(clean).count() == spark.read.text(quarantine).count() == 0
