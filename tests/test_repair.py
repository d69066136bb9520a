"""Estimated times against a trip-by-trip calculation."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from headway.operators.repair import REPAIRED, estimate_times, judge_trips, read_calls
from headway.plans.repair import repair_stop_times
from headway.sources.store import TableStore


def number(text, parts):
    """Value of ``parts`` colon-separated integers, None if empty, 'bad' if unreadable."""
    if not text:
        return None
    try:
        values = [int(x) for x in text.split(":")]
    except ValueError:
        return "bad"
    return "bad" if len(values) != parts else values[0] if parts == 1 else 3600 * values[0] + 60 * values[1] + values[2]


def repaired(rows):
    trips, out = defaultdict(set), set()
    for r in rows:
        seq, arrival, departure = number(r["stop_sequence"], 1), number(r["arrival_time"], 3), number(r["departure_time"], 3)
        trips[r["trip_id"]].add((seq, r["stop_id"], departure if arrival is None else arrival, arrival if departure is None else departure))
    for trip, calls in trips.items():
        if any(x in (None, "bad") for x, *_ in calls) or any("bad" in c[2:] for c in calls) or len({c[0] for c in calls}) < len(calls):
            continue
        calls = sorted(calls, key=lambda c: c[0])
        times = [t for c in calls if c[2] is not None for t in c[2:]]
        if times != sorted(times):
            continue
        timed = [k for k, c in enumerate(calls) if c[2] is not None]
        for k, (seq, stop, arrival, departure) in enumerate(calls):
            before, after = [x for x in timed if x < k], [x for x in timed if x > k]
            guess = arrival is None and bool(before and after)
            if guess:
                a, b = before[-1], after[0]
                arrival = departure = calls[a][3] + (k - a) * (calls[b][2] - calls[a][3]) // (b - a)
            out.add((trip, seq, stop, arrival, departure, guess))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_tables(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = [tuple(r) for r in repair_stop_times(spark, base).collect()]
    assert len(got) == len(set(got))
    assert set(got) == repaired(r.asDict() for r in spark.read.parquet(f"{base}/stop_times.parquet").collect())
    assert any(r[-1] for r in got)
    quarantine = TableStore.for_job(spark, "repair_stop_times", scope=base).read("quarantine")
    assert not {r["trip_id"] for r in quarantine.collect()} & {r[0] for r in got}


def test_reasons_and_estimates(spark):
    rows = [  # made up for this test
        ("ok", "1", "a", "8:00:00", None), ("ok", "2", "b", "", ""), ("ok", "5", "c", None, None), ("ok", "9", "d", "8:00:10", "8:01:00"), ("ok", "10", "e", None, None),
        ("ok", "1", "a", "8:00:00", "08:00:00"), ("none", None, "a", "8:00:00", None), ("text", "1", "a", "soon", None), ("text", "x", "a", None, None),
        ("twice", "1", "a", None, None), ("twice", "1", "b", None, None), ("back", "1", "a", "9:00:00", None), ("back", "2", "a", None, None), ("back", "3", "a", "8:59:59", None),
        ("stay", "1", "a", "9:00:00", "8:00:00"),
    ]
    names = "trip_id string, stop_sequence string, stop_id string, arrival_time string, departure_time string"
    judged = judge_trips(read_calls(spark.createDataFrame(rows, names)))
    assert {(r["trip_id"], r["reason"]) for r in judged.collect()} == {
        ("ok", None), ("none", "missing_sequence"), ("text", "unreadable_value"), ("twice", "repeated_sequence"), ("back", "decreasing_time"), ("stay", "decreasing_time"),
    }
    found = estimate_times(judged.where("reason IS NULL").select(*REPAIRED)).orderBy("stop_sequence").collect()
    assert [(r["arrival_seconds"], r["estimated"]) for r in found] == [(28800, False), (28803, True), (28806, True), (28810, False), (None, False)]
    assert estimate_times(judged.where("false").select(*REPAIRED)).count() == 0
