"""Approximate answers against brute-force exact ones, within stated bounds."""

import math


import pytest

from emberline import reports
from emberline.plans import words


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_distinct_within_two_percent(spark, folder):
    bids = spark.read.parquet(f"{folder}/auction_bids.parquet")
    exact = bids.filter("auctionid IS NOT NULL").select("auctionid").distinct().count()
    assert abs(reports.approx_auction_count(spark, folder).first().auctions - exact) <= 0.02 * exact
    calls = spark.read.parquet(f"{folder}/fire_calls.parquet")
    exact = calls.filter("IncidentNumber IS NOT NULL").select("IncidentNumber").distinct().count()
    assert abs(reports.approx_distinct_incidents(spark, folder).first().incidents - exact) <= 0.02 * exact
    exact = reports.word_count(spark, folder).count()
    assert abs(reports.approx_distinct_words(spark, folder).first().distinct_words - exact) <= 0.02 * exact


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_approx_bid_count_quantiles(spark, folder):
    bids = spark.read.parquet(f"{folder}/auction_bids.parquet")
    sizes = sorted(r[0] for r in bids.groupBy("auctionid", "item").count().select("count").collect())
    got = reports.approx_bid_count_quantiles(spark, folder).first()
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert _rank_ok(sizes, v, q)


def test_response_time_percentiles(spark, folder):
    pct = {r.CallType: r for r in reports.response_time_percentiles(spark, folder).collect()}
    calls = spark.read.parquet(f"{folder}/fire_calls.parquet")
    from emberline.functions.timeparse import parse_datetime, seconds_between
    secs = (calls.select("CallType", "RowID", seconds_between(parse_datetime("ReceivedDtTm"),
                                                              parse_datetime("OnSceneDtTm")).alias("s"))
            .filter("s >= 0").dropDuplicates(["RowID"]))
    groups = {}
    for r in secs.collect():
        groups.setdefault(r.CallType, []).append(r.s)
    assert set(groups) == set(pct)
    for key, values in groups.items():
        values.sort()
        assert _rank_ok(values, pct[key].p50, 0.5) and _rank_ok(values, pct[key].p90, 0.9)


def test_approx_top_words_bounds(spark, folder):
    lines = words.corpus_lines(spark.read.parquet(f"{folder}/corpus_lines.parquet"))
    exact = {r.word: r["count"] for r in words.word_count(lines).collect()}
    n = sum(exact.values())
    got = {r.word: r["count"] for r in words.approx_top_words(lines).collect()}
    assert len(got) == min(35, len(exact))
    for w, c in got.items():
        assert abs(c - exact.get(w, 0)) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[34]
    for w, c in exact.items():
        if c > kth + 0.002 * n:
            assert w in got


def test_approx_queries_read_whole_tables(spark, sf001):
    plan = reports.approx_top_words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Limit" not in plan and "Sample" not in plan
