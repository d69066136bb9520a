"""Ingest jobs: raw feed loads, clipping to a regional box, row-count audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import staging
from headway.operators.audit import table_row_counts
from headway.operators.clip import clipped_stop_times as clip_calls, clipped_trips as clip_trips
from headway.plans.sql_parts import inside_box_sql
from headway.sources.feed import as_text, load_feed
from headway.sources.store import TableStore
from headway.sources.tables import FEED_TABLES, read_feed, read_table


def feed_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the six raw input tables."""
    names = (*FEED_TABLES, "zones")
    return table_row_counts({name: read_table(spark, base, name) for name in names})


FEED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("stops", "stop_times", "trips", "routes", "calendar_dates", "zones")
)


def clipped_stop_times(spark: SparkSession, base: str) -> DataFrame:
    """Raw calls at stops inside the default regional box."""
    feed = read_feed(spark, base)
    return clip_calls(feed.stop_times, staging.filter_bbox(feed.stops))


CLIPPED_STOP_TIMES_SQL = f"""
SELECT * FROM stop_times st
WHERE st.stop_id IN (SELECT stop_id FROM stops WHERE {inside_box_sql('stop_lat', 'stop_lon')})
"""


def clipped_trips(spark: SparkSession, base: str) -> DataFrame:
    """Raw trips with at least one call at a stop inside the default regional box."""
    feed = read_feed(spark, base)
    calls = clip_calls(feed.stop_times, staging.filter_bbox(feed.stops))
    return clip_trips(feed.trips, calls)


CLIPPED_TRIPS_SQL = f"""
SELECT * FROM trips t
WHERE t.trip_id IN (
    SELECT st.trip_id FROM stop_times st
    WHERE st.stop_id IN (SELECT stop_id FROM stops WHERE {inside_box_sql('stop_lat', 'stop_lon')}))
"""

def filter_stops_bbox(spark: SparkSession, base: str) -> DataFrame:
    """Raw stops inside the default regional box, all columns as text."""
    return staging.filter_bbox(read_feed(spark, base).stops)


FILTER_STOPS_BBOX_SQL = f"SELECT * FROM stops WHERE {inside_box_sql('stop_lat', 'stop_lon')}"


def load_raw_feed(spark: SparkSession, base: str) -> DataFrame:
    """Load the five raw tables into the store, replacing the previous load."""
    store = TableStore.for_job(spark, "load_raw_feed", scope=base)
    return load_feed(spark, base, store)


LOAD_RAW_FEED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, true AS present, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in FEED_TABLES
)


def load_clipped_feed_into(spark: SparkSession, base: str, store: TableStore) -> DataFrame:
    """Load all five tables, of stops, calls and trips only what the regional box keeps.

    The national calls are read once to be clipped and once to be counted, but
    never stored.
    """
    raw = {name: as_text(table) for name, table in read_feed(spark, base).tables().items()}
    store.write("load_audit", table_row_counts(raw))
    # Each clipped table is written before the next is derived from it.
    stops = store.write("stops", staging.filter_bbox(raw["stops"]))
    stop_times = store.write("stop_times", clip_calls(raw["stop_times"], stops))
    trips = store.write("trips", clip_trips(raw["trips"], stop_times))
    whole = {name: store.write(name, raw[name]) for name in ("routes", "calendar_dates")}
    return store.write("clip_audit", table_row_counts({"stops": stops, "stop_times": stop_times, "trips": trips, **whole}))


def load_clipped_feed(spark: SparkSession, base: str) -> DataFrame:
    """Load the national feed and clip it to the regional box; row counts after clipping."""
    return load_clipped_feed_into(spark, base, TableStore.for_job(spark, "load_clipped_feed", scope=base))


_INSIDE = inside_box_sql("stop_lat", "stop_lon")
LOAD_CLIPPED_FEED_SQL = f"""
WITH s AS (SELECT * FROM stops WHERE {_INSIDE}),
st AS (SELECT * FROM stop_times WHERE stop_id IN (SELECT stop_id FROM s)),
t AS (SELECT * FROM trips WHERE trip_id IN (SELECT trip_id FROM st))
SELECT 'stops' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM s
UNION ALL SELECT 'stop_times', CAST(count(*) AS BIGINT) FROM st
UNION ALL SELECT 'trips', CAST(count(*) AS BIGINT) FROM t
UNION ALL SELECT 'routes', CAST(count(*) AS BIGINT) FROM routes
UNION ALL SELECT 'calendar_dates', CAST(count(*) AS BIGINT) FROM calendar_dates
"""
