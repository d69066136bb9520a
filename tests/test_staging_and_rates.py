"""Strict parsing, staging rules and the exact weekly rate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.functions.parse import service_seconds
from headway.operators import service as svc
from headway.operators import staging


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_service_seconds(spark):
    assert _one(spark, ["24:40:00", "8:05:00", "30:00:00", "30:00:01", None], service_seconds) == [
        88800, 29100, 108000, 108001, None]


@pytest.mark.parametrize("bad", ["08:30", "8:05:xx", "1:2:3:4", ""])
def test_service_seconds_rejects_other_text(spark, bad):
    with pytest.raises(Exception, match="cannot read departure_time"):
        _one(spark, [bad], service_seconds)


def _stops(spark, rows):
    schema = "stop_id string, stop_name string, stop_lat string, stop_lon string, location_type string, parent_station string"
    return spark.createDataFrame(rows, schema)


def test_clean_stops_keeps_boarding_stops(spark):
    rows = [("a", "A", "52.1", "4.9", None, ""), ("b", "B", "52.1", "4.9", "", "p"),
            ("c", "C", "52.1", "4.9", "1", None), ("d", "D", "52.1", "4.9", "2", None),
            ("e", "E", None, None, "0", None), ("f", "F", "52.1", "4.9", " 0", None)]
    got = {r["stop_id"]: r for r in staging.clean_stops(_stops(spark, rows)).collect()}
    assert set(got) == {"a", "b", "e"}
    assert got["a"]["location_type"] == "0" and got["b"]["location_type"] == "0"
    assert got["a"]["parent_station_id"] is None and got["b"]["parent_station_id"] == "p"
    assert got["e"]["stop_latitude"] is None


def test_clean_stops_fails_on_bad_coordinates(spark):
    with pytest.raises(Exception, match="cannot read stop_lat"):
        staging.clean_stops(_stops(spark, [("a", "A", "north", "4.9", "0", None)])).collect()


def test_route_categories(spark):
    routes = spark.createDataFrame([("r", "s", "l", t) for t in ["2", "3", "0", "700", None]],
                                   "route_id string, route_short_name string, route_long_name string, route_type string")
    assert [r["route_category"] for r in staging.classify_routes(routes).collect()] == [
        "rail", "bus", "other", "other", "other"]
    bad = spark.createDataFrame([("r", "s", "l", "bus")], routes.schema)
    with pytest.raises(Exception, match="cannot read route_type"):
        staging.classify_routes(bad).collect()


def test_blank_headsign_is_null(spark):
    trips = spark.createDataFrame([("t", "r", "s", ""), ("u", "r", "s", "  ")],
                                  "trip_id string, route_id string, service_id string, trip_headsign string")
    assert [r["trip_headsign"] for r in staging.clean_trips(trips).collect()] == [None, "  "]


def _calendar(spark, rows):
    return spark.createDataFrame(rows, "service_id string, date string, exception_type string")


def _dates(start, n, step=1):
    d = dt.date.fromisoformat(start)
    return [(d + dt.timedelta(days=i * step)).strftime("%Y%m%d") for i in range(n)]


def test_weekly_rates(spark):
    rows = [("one", d, "1") for d in _dates("2026-01-05", 1)]
    rows += [("seven", d, "1") for d in _dates("2026-01-05", 7)]
    rows += [("eight", d, "1") for d in _dates("2026-01-05", 8)]
    nineteen = _dates("2026-01-05", 40)[:18] + [_dates("2026-01-05", 41)[40]]  # 19 dates, 40-day span
    rows += [("nineteen", d, "1") for d in nineteen]
    weekdays = [d for d in _dates("2026-09-07", 54) if dt.datetime.strptime(d, "%Y%m%d").weekday() < 5][:40]
    rows += [("weekdays", d, "1") for d in weekdays]
    rows += [("twice", "20260105", "1"), ("twice", "20260105", "1"), ("removed", "20260105", "2"),
             ("one", "20260301", "2")]
    cal = svc.service_calendar(staging.active_service_dates(_calendar(spark, rows)))
    got = {r["service_id"]: r for r in cal.collect()}
    assert got["one"]["days_per_week"] == 1.0
    assert got["seven"]["days_per_week"] == 7.0
    assert got["eight"]["days_per_week"] == 8.0
    assert got["nineteen"]["days_per_week"] == 3.33
    assert got["weekdays"]["days_per_week"] == 5.28
    assert got["twice"]["total_service_days"] == 2 and got["twice"]["days_per_week"] == 2.0
    assert "removed" not in got
    assert got["one"]["service_end_date"] == dt.date(2026, 1, 5)  # removals never move the span


def test_bad_active_date_fails(spark):
    with pytest.raises(Exception, match="cannot read calendar date"):
        staging.active_service_dates(_calendar(spark, [("s", "2026-01-05", "1")])).collect()
    assert staging.active_service_dates(_calendar(spark, [("s", "junk", "2")])).count() == 0


def test_bbox_filter_keeps_bounds_and_drops_junk(spark):
    rows = [("edge", "E", "52.20", "5.35", "0", None), ("junk", "J", "north", "4.9", "0", None),
            ("null", "N", None, "4.9", "0", None), ("out", "O", "53.0", "4.9", "0", None),
            ("in", "I", "52.5", "4.9", "1", None)]
    df = _stops(spark, rows)
    once = staging.filter_bbox(df)
    assert sorted(r["stop_id"] for r in once.collect()) == ["edge", "in"]
    assert sorted(once.collect()) == sorted(staging.filter_bbox(once).collect())
    assert once.schema == df.schema


def test_unserved_stop_gets_zeros(spark):
    stops = spark.createDataFrame([("a", "A", 52.0, 4.9), ("b", "B", 52.1, 4.9)],
                                  "stop_id string, stop_name string, stop_latitude double, stop_longitude double")
    facts = spark.createDataFrame([("a", "wd", "bus", 5.28, 3, 2, 15.84)],
                                  "stop_id string, service_id string, route_category string, days_per_week double, "
                                  "departures_per_service_day bigint, distinct_routes bigint, departures_per_week double")
    got = {r["stop_id"]: (r["departures_per_week"], r["routes_serving_stop"])
           for r in svc.service_level_by_stop(facts, stops).collect()}
    assert got == {"a": (15.84, 2), "b": (0.0, 0)}
    assert [r["stop_id"] for r in svc.unserved_boarding_stops(facts, stops).collect()] == ["b"]


def test_dates_are_listed_where_all_services_of_a_stop_are(spark):
    events = spark.createDataFrame([("a", "w"), ("a", "w"), ("a", "x"), ("b", "x"), ("station", "x"), (None, "x")], "stop_id string, service_id string")
    days = [dt.date(2027, 1, 4), dt.date(2027, 1, 5)]
    dates = spark.createDataFrame([("w", days[0]), ("w", days[0]), ("w", None), ("x", days[0]), ("x", days[1])], "service_id string, service_date date")
    stops = spark.createDataFrame([("a",), ("a",), ("b",)], "stop_id string")
    found = svc.departures_by_stop_and_date(events, dates, stops)
    assert sorted(tuple(r) for r in found.collect()) == [(days[0], "a", 3), (days[0], "b", 1), (days[1], "a", 1), (days[1], "b", 1)]
    # a task finishes the sums of its stops: none are shuffled once more by date
    assert "hashpartitioning(service_date" not in found._jdf.queryExecution().executedPlan().toString()


def test_zone_population_filter(spark):
    from headway.operators import geo

    rows = [(i, f"BU{i}", "n", "WK", "GM", "g", pop, None) for i, pop in enumerate([-99997, None, 0, 12])]
    zones = spark.createDataFrame(rows, "fid long, buurtcode string, buurtnaam string, wijkcode string, "
                                        "gemeentecode string, gemeentenaam string, aantal_inwoners int, geometry binary")
    assert sorted(r["aantal_inwoners"] for r in geo.clean_zones(zones).collect()) == [0, 12]


def test_staging_reads_only_needed_columns(spark, tiny_dir):
    from headway.plans.models import Models
    from headway.sources.tables import read_feed

    plan = Models(read_feed(spark, tiny_dir)).facts._jdf.queryExecution().executedPlan().toString()
    assert "stop_headsign" not in plan and "shape_dist_traveled" not in plan
    assert "IsNotNull(departure_time)" in plan  # the untimed-call filter reaches the scan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
