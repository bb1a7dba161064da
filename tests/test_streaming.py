"""Per-window streaming counts: reset per batch, survive a restart."""

import datetime as dt

from pyspark.sql import functions as F

from emberline.streaming import feed

T0 = dt.datetime(2017, 1, 10, 9, 0, 0)


def stage(spark, path, batches):
    """One Parquet file per list of (seconds after T0, line)."""
    for i, lines in enumerate(batches):
        rows = [(i * 100 + j, T0 + dt.timedelta(seconds=s), v) for j, (s, v) in enumerate(lines)]
        (spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1)
         .write.mode("append").parquet(path))


def test_counts_reset_per_window_and_late_lines_merge(spark, scratch):
    src, out, ckpt = scratch("feed"), scratch("out"), scratch("ckpt")
    # second file holds a late line for the first window
    stage(spark, src, [[(1, "a b a")], [(12, "a c"), (3, "b")]])
    stream = feed.line_stream(spark, src, max_files_per_trigger=1)
    feed.start_window_word_counts(stream, out, ckpt, {"availableNow": True}, files_per_batch=1).awaitTermination()
    got = sorted(tuple(r) for r in feed.read_window_word_counts(spark, out)
                 .select(F.date_format("batch_start", "HH:mm:ss"), "word", "count").collect())
    assert got == [("09:00:00", "a", 2), ("09:00:00", "b", 2), ("09:00:10", "a", 1), ("09:00:10", "c", 1)]
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 2


def test_cumulative_counts(spark, scratch):
    src, out, ckpt = scratch("feed"), scratch("out"), scratch("ckpt")
    stage(spark, src, [[(1, "a b a")], [(12, "a c")]])
    stream = feed.line_stream(spark, src, max_files_per_trigger=1)
    feed.start_cumulative_word_count(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    got = sorted(tuple(r) for r in feed.read_cumulative_word_count(spark, out).collect())
    assert got == [("a", 3), ("b", 1), ("c", 1)]


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, scratch):
    src, out, ckpt = scratch("feed"), scratch("out"), scratch("ckpt")
    stage(spark, src, [[(1, "x y")], [(15, "x")]])
    stream = feed.line_stream(spark, src, max_files_per_trigger=1)
    feed.start_window_word_counts(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    stage(spark, src, [[(25, "y y")]])
    stream = feed.line_stream(spark, src, max_files_per_trigger=1)
    feed.start_window_word_counts(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    got = sorted(tuple(r) for r in feed.read_window_word_counts(spark, out)
                 .select(F.date_format("batch_start", "ss"), "word", "count").collect())
    assert got == [("00", "x", 1), ("00", "y", 1), ("10", "x", 1), ("20", "y", 2)]


def test_archive_is_exactly_once(spark, scratch):
    src, out, ckpt = scratch("feed"), scratch("out"), scratch("ckpt")
    stage(spark, src, [[(1, "a"), (1, "a")], [(86400, "b")]])
    stream = feed.line_stream(spark, src, max_files_per_trigger=1)
    feed.start_lines_archive(stream, out, ckpt, {"availableNow": True}, files_per_batch=1).awaitTermination()
    feed.start_lines_archive(feed.line_stream(spark, src), out, ckpt, {"availableNow": True},
                             files_per_batch=1).awaitTermination()
    back = spark.read.parquet(out)
    assert back.count() == 3
    assert sorted(str(r.arrival_date) for r in back.select("arrival_date").distinct().collect()) == \
        ["2017-01-10", "2017-01-11"]


def test_watermark_mode_writes_each_closed_window_once(spark, scratch):
    src, out, ckpt = scratch("feed"), scratch("out"), scratch("ckpt")
    stage(spark, src, [[(1, "a b a"), (12, "c")], [(2, "a")], [(100, "z")]])
    stream = feed.line_stream(spark, src, max_files_per_trigger=1)
    feed.start_window_word_counts(stream, out, ckpt, {"availableNow": True},
                                  watermark="30 seconds").awaitTermination()
    got = sorted(tuple(r) for r in feed.read_window_word_counts(spark, out)
                 .select(F.date_format("batch_start", "ss"), "word", "count").collect())
    # the window at 100 s is still open; the two early windows are complete
    assert got == [("00", "a", 3), ("00", "b", 1), ("10", "c", 1)]
    per_window = spark.read.parquet(out).groupBy("batch_start", "word").count()
    assert per_window.filter("count > 1").count() == 0


def test_compaction_merges_partials(spark, scratch):
    src, out, ckpt, target = scratch("feed"), scratch("out"), scratch("ckpt"), scratch("compact")
    stage(spark, src, [[(1, "a")], [(2, "a b")]])
    stream = feed.line_stream(spark, src, max_files_per_trigger=1)
    feed.start_window_word_counts(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    feed.compact_window_word_counts(spark, out, target)
    got = sorted((r.word, r["count"]) for r in spark.read.parquet(target).collect())
    assert got == [("a", 2), ("b", 1)]


def test_text_files_as_a_feed(spark, scratch):
    src, out, ckpt = scratch("text-feed"), scratch("out"), scratch("ckpt")
    spark.createDataFrame([("a b a",), ("",)], "value string").coalesce(1).write.text(src)
    spark.createDataFrame([("b  c",)], "value string").coalesce(1).write.mode("append").text(src)
    stream = feed.text_line_stream(spark, src, max_files_per_trigger=1)
    feed.start_window_word_counts(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    totals = (feed.read_window_word_counts(spark, out).groupBy("word").agg(F.sum("count").alias("n")))
    assert sorted(tuple(r) for r in totals.collect()) == [("", 2), ("a", 2), ("b", 2), ("c", 1)]


def test_each_micro_batch_emits_its_top_words(spark, scratch):
    src, out, top, ckpt = scratch("feed"), scratch("out"), scratch("top"), scratch("ckpt")
    stage(spark, src, [[(1, "a b a")], [(12, "c c d")]])
    stream = feed.line_stream(spark, src, max_files_per_trigger=1)
    feed.start_window_word_counts(stream, out, ckpt, {"availableNow": True}, top_output=top, k=1).awaitTermination()
    got = sorted((r.batch_id, r.word, r["count"], r["rank"]) for r in spark.read.parquet(top).collect())
    assert got == [(0, "a", 2, 1), (1, "c", 2, 1)]


def test_compaction_cutoff(spark, scratch):
    src, out, ckpt, target = scratch("feed"), scratch("out"), scratch("ckpt"), scratch("compact")
    stage(spark, src, [[(1, "a")], [(86400, "b")]])
    stream = feed.line_stream(spark, src, max_files_per_trigger=1)
    feed.start_window_word_counts(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    feed.compact_window_word_counts(spark, out, target, before="2017-01-11 00:00:00")
    assert [r.word for r in spark.read.parquet(target).collect()] == ["a"]


def test_top_words_of_a_window_split_over_micro_batches(spark, scratch):
    at = dt.datetime(2017, 1, 10, 9, 0, 1)
    source, out, top = scratch("feed"), scratch("counts"), scratch("top")
    schema = "seq long, arrived_at timestamp, value string"
    for seq, value in enumerate(["a b a", "b b", "   "]):
        spark.createDataFrame([(seq, at, value)], schema).coalesce(1).write.mode("append").parquet(source)
        feed.start_window_word_counts(feed.line_stream(spark, source), out, source + "-ckpt",
                                      {"availableNow": True}, top_output=top).awaitTermination()
    found = feed.read_window_top_words(spark, top).orderBy("rank").collect()
    assert [(r["rank"], r["word"], r["count"]) for r in found] == [(1, "b", 3), (2, "a", 2)]
