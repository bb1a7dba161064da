"""Unit occupancy and call groups against plain loops over small made-up records."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from emberline.plans.call_groups import call_events, call_timelines
from emberline.plans.occupancy import peak_units_busy, unit_busy_time

START = datetime(2015, 12, 31, 22)
SCHEMA = ("CallNumber int, UnitID string, IncidentNumber int, Address string, ReceivedDtTm string, "
          "DispatchDtTm string, OnSceneDtTm string, AvailableDtTm string")


def made_records():
    rng = random.Random(4)

    def time(most):
        return rng.choice([None, START + timedelta(minutes=rng.randrange(most))] + [START + timedelta(minutes=rng.randrange(most))] * 8)

    rows = [(rng.randrange(60), rng.choice("ABCD"), rng.choice([None, *range(80)]), rng.choice([None, "a", "b", "c", "A"]),
             time(9000), time(3000), time(9000), time(3200)) for _ in range(90)]
    long = (99, "E", None, None, None, START, None, START + timedelta(days=40))
    return rows + rows[:20] + [long]


@pytest.fixture(scope="module")
def records(spark):
    def text(x):
        return x.strftime("%m/%d/%Y %I:%M:%S %p") if isinstance(x, datetime) else x

    rows = made_records()
    odd = [(100, "F", None, "a", "13/45/2015 01:00:00 AM", "n/a", "", "12/31/2015 11:00:00 PM")]
    return rows + [(100, "F", None, "a", None, None, None, datetime(2015, 12, 31, 23))], spark.createDataFrame(
        [tuple(map(text, r)) for r in rows] + odd, SCHEMA)


def busy_minutes(rows):
    """Times here are whole minutes, so minutes tell everything."""
    out = set()
    for r in rows:
        if r[5] and r[7]:
            out |= {(r[1], r[5] + timedelta(minutes=m)) for m in range(int((r[7] - r[5]).total_seconds() // 60))}
    return out


def test_unit_busy_time(records):
    rows, table = records
    expected = {}
    for unit, at in busy_minutes(rows):
        key = (unit, at.year, at.month)
        expected[key] = expected.get(key, 0) + 60
    found = unit_busy_time(table).collect()
    assert {tuple(r)[:3]: r.busy_seconds for r in found} == expected
    january = next(r for r in found if (r.UnitID, r.year, r.month) == ("E", 2016, 1))
    assert january.busy_share == 1.0


def test_peak_units_busy(records):
    rows, table = records
    at_once = {}
    for _, at in busy_minutes(rows):
        at_once[at] = at_once.get(at, 0) + 1
    expected = {}
    for at in sorted(at_once):
        if at_once[at] > expected.get(at.date(), (0,))[0]:
            expected[at.date()] = (at_once[at], int(at.replace(tzinfo=timezone.utc).timestamp()))
    found = peak_units_busy(table).selectExpr("day", "peak_units", "unix_timestamp(peak_at) AS at").collect()
    assert {r.day: (r.peak_units, r["at"]) for r in found} == expected


def test_call_timelines(records):
    rows, table = records
    expected = {}
    for call in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == call]
        received = min((r[4] for r in own if r[4]), default=None)
        scene = min(((r[6], r[1]) for r in own if received and r[6] and r[6] >= received), default=(None, None))
        expected[call] = (len({r[1] for r in own}), scene[1], (scene[0] - received).total_seconds() if scene[0] else None)
    found = call_timelines(table).collect()
    assert {r.CallNumber: (r.units, r.first_unit, r.response_seconds) for r in found} == expected


def test_call_events(records):
    rows, table = records
    event = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                linked = a[2] is not None and a[2] == b[2] or (
                    a[3] and a[3] == b[3] and a[4] and b[4] and abs(a[4] - b[4]) <= timedelta(seconds=1800))
                if linked and event[a[0]] < event[b[0]]:
                    event[b[0]], changed = event[a[0]], True
    sizes = {e: list(event.values()).count(e) for e in event.values()}
    found = call_events(table).collect()
    assert len(found) == len(event) and max(sizes.values()) < len(event)
    assert {r.CallNumber: (r.event_id, r.calls) for r in found} == {c: (e, sizes[e]) for c, e in event.items()}
