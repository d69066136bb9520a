"""End to end on the hand-made sample feed: load, build, test and reconcile."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import sample_feed
from headway.operators import geo
from headway.operators import service as svc
from headway.plans import build
from headway.sources.feed import load_feed
from headway.sources.store import TableStore
from headway.sources.tables import FEED_TABLES, Feed


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    folder = sample_feed.write_feed(str(tmp_path_factory.mktemp("feed")))
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    audit = load_feed(spark, folder, store)
    feed = Feed(**{n: store.read(n) for n in FEED_TABLES})
    centres = spark.createDataFrame(sample_feed.zone_centres())
    zones = store.write("raw_zones", geo.square_zones(centres))
    tables = build.build(feed, zones, store)
    return {"store": store, "audit": audit, "feed": feed, "tables": tables}


def test_load_reports_row_counts(sample):
    counts = {r["table_name"]: (r["present"], r["row_count"]) for r in sample["audit"].collect()}
    assert counts == {
        "stops": (True, 12),
        "stop_times": (True, 436),
        "trips": (True, 109),
        "routes": (True, 4),
        "calendar_dates": (True, 56),
    }


def test_csv_is_decoded(sample):
    names = {r["stop_name"] for r in sample["feed"].stops.collect()}
    assert 'Halte A, "Plein"' in names
    assert "stop_id" in sample["feed"].stops.columns  # the byte-order mark is not part of the name


def test_per_stop_values(sample):
    by_stop = {r["stop_id"]: r for r in sample["tables"]["mart_service_level_by_stop"].collect()}
    for code in "BCDEFGL":
        assert by_stop[f"s{code}"]["departures_per_week"] == pytest.approx(88.74)
        assert by_stop[f"s{code}"]["routes_serving_stop"] == 1
    assert by_stop["sK"]["departures_per_week"] == pytest.approx(94.02)
    assert by_stop["sH"]["departures_per_week"] == pytest.approx(177.48)
    assert by_stop["sH"]["routes_serving_stop"] == 1  # one bus and one rail route: a lower bound
    for code in "AIJ":
        assert by_stop[f"s{code}"]["departures_per_week"] == pytest.approx(182.76)
    assert by_stop["sI"]["routes_serving_stop"] == 2


def test_calendar_rates(sample):
    rates = {r["service_id"]: r["days_per_week"] for r in sample["tables"]["stg_calendar"].collect()}
    assert rates == {"wd": 5.28, "sat": 1.14, "sun": 1.14}


def test_night_trip_stays_on_its_service_day(sample):
    calls = sample["tables"]["stg_stop_times"].filter(F.col("trip_id") == "rail1-night")
    assert sorted(r["departure_seconds"] for r in calls.collect()) == [88800, 89220, 89640, 90060]


def test_each_stop_in_its_own_zone(sample):
    t = sample["tables"]
    pairs = t["int_stop_buurt"].collect()
    assert len(pairs) == 12
    assert len({r["buurtcode"] for r in pairs}) == 12
    by_zone = t["mart_service_level_by_buurt"]
    assert by_zone.count() == 12
    assert by_zone.agg(F.sum("stops_in_buurt")).first()[0] == 12
    assert by_zone.agg(F.sum("departures_per_week")).first()[0] == pytest.approx(1440.96)


def test_all_36_rules_pass(sample):
    results = sample["store"].read("test_results")
    declared = results.filter(F.col("check_name") != "not_empty")
    assert declared.count() == 36
    assert results.filter(~F.col("passed")).count() == 0
    report = {r["model"]: r["status"] for r in sample["store"].read("build_report").collect()}
    assert {name for name, status in report.items() if status == "published"} == set(build.STORED)
    assert "held back" not in report.values()


def test_rerun_gives_identical_tables(spark, sample, tmp_path):
    store = TableStore(spark, str(tmp_path / "again"))
    zones = store.write("raw_zones", geo.square_zones(spark.createDataFrame(sample_feed.zone_centres())))
    again = build.build(sample["feed"], zones, store)
    for name in ("fct_departures", "mart_service_level_by_stop", "mart_service_level_by_buurt"):
        a = sample["tables"][name]
        b = again[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failing_test_blocks_dependents(spark, sample, tmp_path):
    feed = sample["feed"]
    doubled = Feed(**{**feed.tables(), "stops": feed.stops.unionByName(feed.stops.limit(1))})
    store = TableStore(spark, str(tmp_path / "blocked"))
    zones = store.write("raw_zones", geo.square_zones(spark.createDataFrame(sample_feed.zone_centres())))
    store.write("mart_service_level_by_stop", earlier := spark.range(3))
    tables = build.build(doubled, zones, store)
    results = store.read("test_results").filter(F.col("check_name") != "not_empty")
    assert results.count() == 36 and results.filter("status = 'fail'").count() > 0
    report = {r["model"]: (r["status"], r["reason"]) for r in store.read("build_report").collect()}
    assert report["stg_stops"] == ("built", None)
    assert report["int_stop_buurt"][0] == "held back" and "stop_id:unique" in report["int_stop_buurt"][1]
    assert report["mart_service_level_by_stop"][0] == "held back"
    assert report["fct_departures"] == ("published", None)
    assert tables["mart_service_level_by_stop"].count() == 13  # built all the same
    assert store.read("mart_service_level_by_stop").count() == earlier.count()


def test_missing_input_is_reported(spark, tmp_path):
    folder = sample_feed.write_feed(str(tmp_path / "feed"))
    os.remove(os.path.join(folder, "routes.txt"))  # a file this test wrote itself
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("routes", spark.createDataFrame([("old",)], "route_id string"))
    audit = {r["table_name"]: (r["present"], r["row_count"]) for r in load_feed(spark, folder, store).collect()}
    assert audit["routes"] == (False, None)
    assert not store.exists("routes")  # the earlier load's table is not left in place


def test_co_located_build_matches_and_skips_the_call_shuffle(spark, sample, tmp_path):
    store = TableStore(spark, str(tmp_path / "co"))
    zones = store.write("raw_zones", geo.square_zones(spark.createDataFrame(sample_feed.zone_centres())))
    tables = build.build(sample["feed"], zones, store, buckets=4)
    a, b = tables["fct_departures"], sample["tables"]["fct_departures"]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    events = svc.departure_events(tables["stg_stop_times"], tables["stg_trips"], tables["stg_calendar"],
                                  tables["stg_routes"])
    plan = events._jdf.queryExecution().executedPlan().toString()
    join = plan[plan.index("SortMergeJoin"):]
    assert "Bucketed: true" in join
    assert "hashpartitioning(trip_id" not in plan
