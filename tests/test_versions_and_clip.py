"""Merging and snapshotting a stored stop table; clipping laws; the table store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from headway.operators.clip import clip_feed
from headway.plans import versions
from headway.sources.store import TableStore
from headway.sources.tables import read_feed

SCHEMA = ("stop_id string, stop_name string, stop_latitude double, stop_longitude double, "
          "departures_per_week double, routes_serving_stop bigint")


def _levels(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_inserts_updates_deletes_and_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    v1 = _levels(spark, [("a", "A", 52.0, 4.0, 10.0, 1), ("b", "B", 52.0, 4.0, 5.0, 1), ("d", "D", 52.0, 4.0, 1.0, 1)])
    _same(versions.merge_service_levels(store, "t", v1), v1)
    v2 = _levels(spark, [("a", "A", 52.0, 4.0, 12.0, 2), ("b", "B", 52.0, 4.0, 5.0, 1), ("c", "C", 52.0, 4.0, 0.0, 0),
                         ("c", "C2", 52.0, 4.0, 0.0, 0), (None, "N", None, None, 0.0, 0)])
    merged = versions.merge_service_levels(store, "t", v2)
    _same(merged, v2)
    log = store.read("t_merge_log").first()
    assert (log["inserted"], log["updated"], log["deleted"]) == (2, 1, 1)
    before = store.versions("t")
    _same(versions.merge_service_levels(store, "t", v2), v2)
    assert store.versions("t") == before


def test_snapshot_keeps_history(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    cal1 = spark.createDataFrame([("s", "20260105", "1")], "service_id string, date string, exception_type string")
    cal2 = spark.createDataFrame([("s", "20260301", "1")], cal1.schema)
    v1 = _levels(spark, [("a", "A", 52.0, 4.0, 10.0, 1), ("b", "B", 52.0, 4.0, 5.0, 1)])
    v2 = _levels(spark, [("a", "A", 52.0, 4.0, 12.0, 1), ("c", "C", 52.0, 4.0, 3.0, 1), ("b", "B", 52.0, 4.0, 5.0, 1)])
    versions.snapshot(store, "h", v1, versions.feed_version(cal1))
    history = versions.snapshot(store, "h", v2, versions.feed_version(cal2))
    rows = {(r["stop_id"], r["departures_per_week"]): r for r in history.collect()}
    assert len(rows) == 4
    assert rows[("a", 10.0)]["valid_to"] == dt.date(2026, 3, 1) and not rows[("a", 10.0)]["is_current"]
    assert rows[("a", 12.0)]["is_current"] and rows[("a", 12.0)]["valid_from"] == dt.date(2026, 3, 1)
    assert rows[("b", 5.0)]["is_current"] and rows[("b", 5.0)]["valid_from"] == dt.date(2026, 1, 5)
    again = versions.snapshot(store, "h", v2, versions.feed_version(cal2))
    _same(again, history)


def test_clipping_twice_equals_once(spark, tiny_dir):
    once = clip_feed(read_feed(spark, tiny_dir))
    twice = clip_feed(once)
    for name in ("stops", "stop_times", "trips"):
        _same(getattr(once, name), getattr(twice, name))
    assert once.stop_times.count() < read_feed(spark, tiny_dir).stop_times.count()


def test_store_versions_and_tombstones(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not store.exists("x")
    store.write("x", spark.range(3))
    first = store.versions("x")
    store.write("x", spark.range(5))
    assert store.read("x").count() == 5 and store.versions("x") != first
    store.mark_absent("x")
    assert not store.exists("x")
    store.write("x", spark.range(1).select(F.lit("again").alias("v")))
    assert store.read("x").first()["v"] == "again"


def test_salted_join_equals_plain_join(spark):
    from headway.operators.skew import salted_join

    # One hot key holding most rows, a null key, and a repeated small-side key.
    large = spark.createDataFrame([("hot", i) for i in range(200)] + [("cold", 1), (None, 2), ("gone", 3)],
                                  "k string, v int")
    small = spark.createDataFrame([("hot", "a"), ("cold", "b"), ("cold", "c"), (None, "d")], "k string, w string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = salted_join(large, small, ["k"], how, salts=7)
        want = large.join(small, ["k"], how)
        _same(got.select(*want.columns), want)


def test_storage_root_comes_from_the_session(spark):
    from headway.sources.store import storage_root

    root = storage_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a = TableStore.for_job(spark, "job", scope="/data/a")
    b = TableStore.for_job(spark, "job", scope="/data/b")
    assert a.root.startswith(root) and a.root != b.root


def test_clip_join_is_salted_when_not_broadcast(spark, tiny_dir):
    from headway.operators.clip import clipped_stop_times
    from headway.operators.staging import filter_bbox

    feed = read_feed(spark, tiny_dir)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clipped = clipped_stop_times(feed.stop_times, filter_bbox(feed.stops))
        plan = clipped._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(stop_id" in plan and "__salt" in plan
        assert clipped.count() == feed.stop_times.join(filter_bbox(feed.stops).select("stop_id"), "stop_id",
                                                        "left_semi").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
