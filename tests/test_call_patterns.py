"""Hotspots, levels and incident summaries of calls, and influence of bidders. All
records are made up, or read from the given tables where a test says so."""

import datetime as dt
import itertools
import math

import duckdb
import numpy as np
import pytest

from emberline import reports
from emberline.plans import hotspots, incidents
from emberline.plans.influence import bidder_influence
from emberline.plans.volume_breaks import best_periods, call_volume_breaks
from emberline.sources import load_table


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW fire_calls AS SELECT * FROM '{folder}/fire_calls.parquet'")
    return folder, con


def test_hotspots_match_duckdb(spark, tables):
    folder, con = tables
    got, want = ([tuple(map(float, r)) for r in sorted(rows)] for rows in (
        map(tuple, reports.call_hotspots(spark, folder).collect()), con.execute(hotspots.CALL_HOTSPOTS_SQL).fetchall()))
    assert len(got) == len(want) > 0 and np.allclose(got, want, rtol=1e-12)


def test_hotspot_edges(spark):
    rows = [("a", "(0.0009, -0.001)"), ("a", "(0.0009, -0.001)"), ("b", "(-0.0001, -0.0001)"), ("c", "(5.0, 5.0)"), ("d", "5.0, 5.0"), ("e", None)]
    got = hotspots.call_hotspots(spark.createDataFrame(rows, "RowID string, Location string"), share=2).collect()
    assert [tuple(r) for r in got] == [(-1, -1, 2, 2, pytest.approx(0.0004), pytest.approx(-0.00055))]
    assert hotspots.call_hotspots(spark.createDataFrame([], "RowID string, Location string")).collect() == []


def test_incidents_of_periods_are_within_two_percent(spark, tables):
    folder, con = tables
    got = {(r.first_month, r.last_month): r.incidents for r in reports.incidents_in_period(spark, folder).collect()}
    want = {(a, b): n for a, b, n in con.execute(incidents.INCIDENTS_IN_PERIODS_SQL).fetchall()}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.02 * n for k, n in want.items())


def test_summaries_of_later_days_can_be_added(spark, scratch):
    calls = lambda *rows: spark.createDataFrame(rows, "CallDate string, IncidentNumber int")
    first, later = scratch("summaries"), scratch("summaries")
    incidents.write_daily_incidents(calls(("1/31/2017", 1), ("02/30/2017", 9), ("3/1/2017", 1), ("3/1/2017", None)), first)
    incidents.write_daily_incidents(calls(("3/2/2017", 2), ("3/2/2017", 2)), later)
    spark.read.parquet(later).write.mode("append").parquet(first)
    months = [dt.date(2017, 1, 1), dt.date(2017, 3, 1)]
    got = sorted((r.first_month, r.last_month, round(r.incidents)) for r in incidents.incidents_in_periods(spark, first).collect())
    assert got == [(months[0], months[0], 1), (months[0], months[1], 2), (months[1], months[1], 2)]


def cost(calls, cuts):
    total = 0
    for a, b in zip(cuts[:-1], cuts[1:]):
        s = sum(calls[a:b])
        total += 2 * math.log(len(calls)) - (s * math.log(s / (b - a)) if s else 0)
    return total


def test_periods_are_the_cheapest():
    rng = np.random.default_rng(4)
    for _ in range(30):
        calls = rng.poisson(rng.choice([0, 1, 9], 9)).tolist()
        inner = range(1, len(calls))
        best = min(cost(calls, [0, *cuts, len(calls)]) for n in range(len(calls)) for cuts in itertools.combinations(inner, n))
        assert cost(calls, [*best_periods(np.array(calls)), len(calls)]) == pytest.approx(best)


def test_planted_level_shift(spark):
    rng = np.random.default_rng(5)
    day = lambda i: dt.date(2016, 1, 1) + dt.timedelta(days=i)
    rows, number = [], 0
    for i in range(300):
        for kind, level in ((" Alarm", 5 if i < 120 else 15), ("fire", 4)):
            for _ in range(rng.poisson(level)):
                number += 1
                rows += [(kind if number % 2 else kind.upper(), f"{day(i):%m/%d/%Y}", number)] * (1 + number % 2)
    rows += [(None, "01/01/2016", 1), ("x", "n/a", 2)]
    got = call_volume_breaks(spark.createDataFrame(rows, "CallType string, CallDate string, CallNumber int")).orderBy("CallType", "from_day").collect()
    assert [r.CallType for r in got] == ["ALARM", "ALARM", "FIRE"]
    assert abs((got[1].from_day - day(120)).days) <= 3 and got[0].to_day == got[1].from_day - dt.timedelta(days=1)
    assert got[0].calls_per_day == pytest.approx(5, abs=1) and got[1].calls_per_day == pytest.approx(15, abs=1)


def test_influence_solves_its_equations(spark, data_root):
    """Against a dense solution over the given bids."""
    bids = load_table(spark, f"{data_root}/odd", "auction_bids")
    high = {}
    for r in bids.select("bidder", "auctionid", "bid").collect():
        if None not in tuple(r) and math.isfinite(r.bid) and r.bid > 0:
            high[r.bidder, r.auctionid] = max(high.get((r.bidder, r.auctionid), 0), r.bid)
    names, auctions = ({x: i for i, x in enumerate(sorted({k[side] for k in high}))} for side in (0, 1))
    h = np.zeros((len(names), len(auctions)))
    for (b, a), bid in high.items():
        h[names[b], auctions[a]] = bid
    spread = (h > 0) / (h > 0).sum(axis=1, keepdims=True)
    share = h / h.sum(axis=0)
    want = np.linalg.solve(np.eye(len(names)) - 0.85 ** 2 * share @ spread.T, 0.15 + 0.85 * 0.15 * share.sum(axis=1))
    got = bidder_influence(bids).collect()
    assert len(got) == len(names)
    assert all(abs(r.influence - want[names[r.bidder]]) <= 0.001 * want[names[r.bidder]] for r in got)
    assert all(r.auctions == (h[names[r.bidder]] > 0).sum() for r in got)
    assert bidder_influence(bids.filter("false")).collect() == []
