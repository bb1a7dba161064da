"""Lines that are delivered again, late lines, and bursts."""

import datetime as dt
import random

import pyarrow.parquet as pq

from emberline.streaming import feed
from emberline.streaming.deliveries import add_first_deliveries, read_first_deliveries, start_first_deliveries

T0 = dt.datetime(2017, 1, 10, 9, 0, 0)
ONCE = {"availableNow": True}


def write_feed(spark, path, files):
    """One file per list of (seq, seconds after T0)."""
    for rows in files:
        (spark.createDataFrame([(n, T0 + dt.timedelta(seconds=s), f"line {n}") for n, s in rows], feed.FEED_SCHEMA)
         .coalesce(1).write.mode("append").parquet(path))


def test_each_line_is_kept_once_across_restarts(spark, scratch):
    src, out, ckpt = scratch("feed"), scratch("archive"), scratch("ckpt")
    files = [[(1, 0), (2, 1), (2, 1), (15, 2)], [(2, 1), (3, 90_000), (1, 0)], [(40, 5), (15, 2), (4, 1)]]
    write_feed(spark, src, files[:2])
    run = lambda: start_first_deliveries(feed.line_stream(spark, src, max_files_per_trigger=1), out, ckpt, ONCE, 10).awaitTermination()
    run()
    write_feed(spark, src, files[2:])
    run()
    got = sorted((r.seq, (r.arrived_at - T0).total_seconds(), r.value) for r in read_first_deliveries(spark, out).collect())
    assert got == [(n, s, f"line {n}") for n, s in sorted({row for rows in files for row in rows})]


def test_a_replayed_batch_adds_nothing(spark, scratch):
    out = scratch("archive")
    lines = lambda *seqs: spark.createDataFrame([(n, T0, "x") for n in seqs], feed.FEED_SCHEMA)
    add_first_deliveries(lines(1, 2, 12), out, 0, 10)
    for _ in range(2):
        add_first_deliveries(lines(2, 3, 13), out, 1, 10)
    assert sorted(r.seq for r in read_first_deliveries(spark, out).collect()) == [1, 2, 3, 12, 13]


def test_only_the_blocks_of_a_batch_are_read(spark, scratch):
    """A damaged block elsewhere in the archive doesn't disturb."""
    out = scratch("archive")
    lines = lambda *seqs: spark.createDataFrame([(n, T0, "x") for n in seqs], feed.FEED_SCHEMA)
    add_first_deliveries(lines(1, 12), out, 0, 10)
    with open(f"{out}/block=1/batch_id=0/part-damaged.parquet", "w") as f:
        f.write("made up: not a Parquet file")
    add_first_deliveries(lines(1, 2), out, 1, 10)
    assert sorted(pq.read_table(f"{out}/block=0").column("seq").to_pylist()) == [1, 2]


def test_bursts_equal_a_plain_pass(spark, scratch):
    rng = random.Random(1)
    times = [0, 29.999999, 60, 90, 119.9] + [rng.uniform(0, 200_000) for _ in range(4000)]
    rng.shuffle(times)
    src, out = scratch("feed"), scratch("bursts")
    write_feed(spark, src, [list(enumerate(times[k::4])) for k in range(4)])
    feed.start_bursts(feed.line_stream(spark, src, max_files_per_trigger=1), out, scratch("ckpt"), ONCE).awaitTermination()
    want, stamps = [], sorted(T0 + dt.timedelta(seconds=t) for t in times)
    for t in stamps:
        if want and t - want[-1][1] < dt.timedelta(seconds=30):
            want[-1] = (want[-1][0], t, want[-1][2] + 1)
        else:
            want.append((t, t, 1))
    assert sorted(map(tuple, feed.read_bursts(spark, out).collect())) == want
