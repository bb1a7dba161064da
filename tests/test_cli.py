import pytest

from emberline import cli


def test_report_names_cover_the_analyses():
    names = cli.report_names()
    assert {"word_count", "calls_by_type", "winning_bids", "sales_total"} <= set(names)


def test_report_command_writes_parquet(spark, sf001, scratch):
    out = scratch("cli-report")
    cli.main(["report", "calls_by_type", sf001, out])
    assert spark.read.parquet(out).count() == 35


def test_char_count_command(spark, scratch):
    src, out = scratch("cli-in"), scratch("cli-out")
    spark.createDataFrame([("ab ab z",), ("ab",)], "value string").write.text(src)
    cli.main(["char-count", src, out])
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/char_count").collect())
    assert got == [("a", 1), ("b", 1)]


def test_unknown_report_is_rejected():
    with pytest.raises(SystemExit):
        cli.parser().parse_args(["report", "no_such_report", "x", "y"])


def test_stream_command_processes_available_files(spark, scratch):
    import datetime as dt
    from pyspark.sql import functions as F
    from emberline.streaming import feed
    src, out, ckpt = scratch("cli-feed"), scratch("cli-feed-out"), scratch("cli-feed-ckpt")
    rows = [(1, dt.datetime(2017, 1, 10, 9, 0, 1), "a b a"), (2, dt.datetime(2017, 1, 10, 9, 0, 11), "a")]
    spark.createDataFrame(rows, feed.FEED_SCHEMA).write.parquet(src)
    cli.main(["stream-word-count", src, out, ckpt, "--once"])
    got = sorted((r.word, r["count"]) for r in feed.read_window_word_counts(spark, out)
                 .filter(F.second("batch_start") == 0).collect())
    assert got == [("a", 2), ("b", 1)]


def test_readme_lists_every_report():
    import os
    readme = open(os.path.join(os.path.dirname(os.path.dirname(__file__)), "README.md")).read()
    missing = [name for name in cli.report_names() if f"| `{name}` |" not in readme]
    assert not missing, missing


def test_module_runs_as_a_program(spark, scratch, sf001):
    import os
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = scratch("cli-process")
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    subprocess.run([sys.executable, "-m", "emberline", "--master", "local[2]", "report", "winning_bids", sf001, out],
                   env=env, check=True, capture_output=True, timeout=600)
    assert spark.read.parquet(out).count() > 0
