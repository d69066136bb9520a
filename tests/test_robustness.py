"""Odd values, interrupted commits and folders at URIs."""

import datetime
import shutil
import os

import pytest
from pyspark.sql import functions as F

from headway.functions.parse import decimal_or_null
from headway.operators.service import approx_distinct_routes_per_stop
from headway.plans import versions
from headway.sources.csv import scan_text_csv
from headway.sources.store import ChangeLog, TableStore
from headway.streaming.calendar import stream_service_calendar
from headway.streaming.facts import stream_departure_facts


@pytest.fixture(scope="module")
def split_feed(spark, tmp_path_factory):
    """The smallest shared feed as folders of several part files, named by URI."""
    folder = tmp_path_factory.mktemp("split")
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("stops", "stop_times", "trips", "routes", "calendar_dates"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return source, f"file://{folder}"


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_interrupted_commit_loses_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(50))
    for stopped in ("00000002-whole-a", "00000003-changes-b"):  # what jobs stopped during a write leave behind
        (tmp_path / "store/t" / stopped).mkdir()
        shutil.copy(next((tmp_path / "store/t").glob("00000001*/part*")), tmp_path / "store/t" / stopped)
    assert store.read("t").count() == 50
    assert store.write("t", spark.range(60)).count() == store.read("t").count() == 60


def test_changes_replace_groups_and_may_be_repeated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("headway.sources.store.MOST_CHANGES", 3)
    log = ChangeLog(TableStore(spark, str(tmp_path / "store")), "t", ["k"])
    table = lambda rows: spark.createDataFrame(rows, "k string, v int")
    log.apply(table([("a", 1), ("a", 2), ("b", 1), (None, 1)]))
    want = [(None, 7), ("a", 3), ("c", None)]
    for _ in range(4):  # enough to write the table whole in between
        log.apply(table([("a", 3), ("c", None), (None, 7)]), removed=table([("b", 0)]))
        assert sorted(map(tuple, log.read().collect()), key=str) == sorted(want, key=str)
    assert len(log.store.versions("t")) < 4
    log.apply(table([("b", 5)]))
    assert log.read().count() == 4


def test_only_plain_decimals_are_numbers(spark):
    texts = ["52.3", "-4.", ".5", "52.3d", "52.3f", "NaN", "Infinity", " 1", "1e3", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_or_null(F.col("t")).alias("x"))
    assert [row["x"] for row in df.collect()] == [52.3, -4.0, 0.5] + [None] * 8


def test_files_with_other_headers_are_not_mixed(spark, tmp_path):
    (tmp_path / "a.txt").write_text("stop_id,stop_name\n1,North\n")
    (tmp_path / "b.txt").write_text("stop_name,stop_id\nSouth,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        scan_text_csv(spark, str(tmp_path)).collect()


def test_route_estimates_hold_for_small_groups(spark):
    events = spark.range(30_000).select((F.col("id") % 3000).cast("string").alias("stop_id"), F.concat(F.lit("r"), "id").alias("route_id"))
    assert approx_distinct_routes_per_stop(events).where("abs(routes_estimate - 10) > 0.5").isEmpty()


def test_reissued_and_late_feeds(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    version = lambda day: spark.createDataFrame([(f"202701{day:02d}", datetime.date(2027, 1, day))], "feed_version string, valid_from date")
    feed = lambda **weekly: spark.createDataFrame(list(weekly.items()), "stop_id string, departures_per_week int")
    versions.snapshot(store, "h", feed(a=1, b=1), version(4))
    history = versions.snapshot(store, "h", feed(a=2, b=1, c=5), version(4))
    live = {row["stop_id"]: (row["departures_per_week"], row["feed_version"]) for row in history.where("is_current").collect()}
    assert live == {"a": (2, "20270104.2"), "b": (1, "20270104"), "c": (5, "20270104.2")}
    with pytest.raises(ValueError):
        versions.snapshot(store, "h", feed(a=1), version(3))
