"""Places against a search that compares all pairs of stops."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from headway.functions.rd import rd_xy
from headway.operators.places import connected, stop_places
from headway.operators.staging import clean_stops
from headway.plans.passengers import service_by_stop_place
from headway.plans.service import departure_events, service_level_by_stop
from pyspark.sql import functions as F


def groups(nodes, links):
    """Smallest member of each node's group, by walking all links."""
    near, root = defaultdict(set), {}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo.extend(near[node])
    return root


def expected(spark, stops):
    """place per stop_id for typed boarding stops."""
    x, y = rd_xy(F.col("stop_longitude"), F.col("stop_latitude"))
    rows = stops.select("stop_id", "parent_station_id", "stop_latitude", "stop_longitude", x.alias("x"), y.alias("y")).distinct().collect()
    usable = lambda r: None not in (r.x, r.y) and 50.7 <= r.stop_latitude <= 53.6 and 3.3 <= r.stop_longitude <= 7.3
    links = [
        (a.stop_id, b.stop_id) for i, a in enumerate(rows) for b in rows[:i]
        if (a.parent_station_id and a.parent_station_id == b.parent_station_id)
        or (usable(a) and usable(b) and (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 2500)
    ]
    return groups({r.stop_id for r in rows}, links)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_tables(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    places = expected(spark, clean_stops(spark.read.parquet(f"{base}/stops.parquet")))
    weekly = {r.stop_id: r.departures_per_week for r in service_level_by_stop(spark, base).collect()}
    routes = defaultdict(set)
    for r in departure_events(spark, base).select("stop_id", "route_id").distinct().collect():
        if r.stop_id in places:
            routes[places[r.stop_id]].add(r.route_id)
    members = defaultdict(list)
    for stop, place in places.items():
        members[place].append(stop)
    found = {r.place_id: (r.stops, round(r.departures_per_week, 2), r.routes) for r in service_by_stop_place(spark, base).collect()}
    assert found == {p: (len(m), round(sum(weekly[s] for s in m), 2), len(routes[p])) for p, m in members.items()}


def test_scattered_stops(spark):
    """About 600 stops on two square kilometres, some with two positions, a shared parent or an impossible place."""
    dice = random.Random(5)
    rows = [(f"{dice.randrange(10**6)}", None, 52.0 + dice.random() * 0.012, 5.0 + dice.random() * 0.018) for _ in range(600)]
    rows += [(stop, dice.choice([None, "P", "Q"]), 52.1, 5.1 + k / 100) for k, (stop, *_) in enumerate(rows[:12])]
    rows += [("null island 1", None, 0.0, 0.0), ("null island 2", None, 0.0, 0.0), ("nowhere", None, None, None), ("P", None, None, 5.0), rows[0]]
    stops = spark.createDataFrame(rows, "stop_id string, parent_station_id string, stop_latitude double, stop_longitude double")
    found = [tuple(r) for r in stop_places(stops).collect()]
    assert len(found) == len(dict(found))
    assert dict(found) == expected(spark, stops)
    assert stop_places(stops.limit(0)).count() == 0


def test_long_chain(spark):
    """A chain is the worst case for walking link by link."""
    order = [f"{i:04}" for i in range(400)]
    random.Random(3).shuffle(order)
    links = list(zip(order, order[1:])) + [("x", "y"), ("y", "x"), ("z", "z")]
    found = dict(tuple(r) for r in connected(spark.createDataFrame(links, "a string, b string")).collect())
    assert found == {**dict.fromkeys(order, "0000"), "x": "x", "y": "x"}
