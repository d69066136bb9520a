"""What passengers notice of a timetable: changed trips, waits for the train, places with several stops."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from headway.operators.changes import timetable_changes, trip_patterns, trips_on_days
from headway.operators.connections import station_calls, train_connections
from headway.operators.places import service_by_place, stop_places
from headway.plans.models import Models
from headway.sources.store import settle
from headway.sources.tables import read_feed

OLD_TIMETABLE, NEW_TIMETABLE = datetime.date(2026, 12, 15), datetime.date(2027, 2, 16)
WEEKDAY = datetime.date(2027, 1, 12)


def timetable_changes_by_route(
    spark: SparkSession, base: str, before: datetime.date = OLD_TIMETABLE, after: datetime.date = NEW_TIMETABLE
) -> DataFrame:
    """Trips unchanged, retimed, dropped and added per route between two weekdays."""
    feed = read_feed(spark, base)
    trips = trips_on_days(feed, before, after)
    calls = feed.stop_times.join(trips.select("trip_id"), "trip_id", "left_semi")
    return timetable_changes(trips, trip_patterns(calls))


TIMETABLE_CHANGES_BY_ROUTE_SQL = """
WITH days AS (
    SELECT service_id, date FROM calendar_dates WHERE exception_type = '1' AND date IN ('20261215', '20270216')
),
running AS (SELECT DISTINCT route_id, trip_id, date FROM trips JOIN days USING (service_id)),
calls AS (
    SELECT DISTINCT trip_id, CAST(nullif(stop_sequence, '') AS INTEGER) AS seq, coalesce(stop_id, '-') AS stop,
           CAST(split_part(nullif(departure_time, ''), ':', 1) AS INTEGER) * 3600
           + CAST(split_part(nullif(departure_time, ''), ':', 2) AS INTEGER) * 60
           + CAST(split_part(nullif(departure_time, ''), ':', 3) AS INTEGER) AS departure
    FROM stop_times
),
described AS (
    SELECT trip_id, string_agg(stop, '|' ORDER BY seq NULLS FIRST, stop, departure NULLS FIRST) AS stops,
           string_agg(coalesce(CAST(departure AS VARCHAR), '-'), '|' ORDER BY seq NULLS FIRST, stop, departure NULLS FIRST) AS times
    FROM calls GROUP BY trip_id
),
-- the n-th of several equal trips before meets the n-th after
numbered AS (
    SELECT coalesce(route_id, '-') AS route, date, stops, times,
           row_number() OVER (PARTITION BY route_id, date, stops, times) AS n
    FROM running JOIN described USING (trip_id)
),
equal AS (
    SELECT a.route, a.stops, count(*) AS pairs FROM numbered a JOIN numbered b USING (route, stops, times, n)
    WHERE a.date = '20261215' AND b.date = '20270216' GROUP BY a.route, a.stops
),
sizes AS (
    SELECT route, stops, count(*) FILTER (date = '20261215') AS old, count(*) FILTER (date = '20270216') AS new
    FROM numbered GROUP BY route, stops
),
paired AS (SELECT *, coalesce(pairs, 0) AS same, least(old, new) - coalesce(pairs, 0) AS moved FROM sizes LEFT JOIN equal USING (route, stops))
SELECT nullif(route, '-') AS route_id, CAST(sum(old) AS BIGINT) AS trips_before, CAST(sum(new) AS BIGINT) AS trips_after,
       CAST(sum(same) AS BIGINT) AS unchanged, CAST(sum(moved) AS BIGINT) AS retimed,
       CAST(sum(old - same - moved) AS BIGINT) AS dropped, CAST(sum(new - same - moved) AS BIGINT) AS added
FROM paired GROUP BY route
"""


def train_connections_by_bus_route(spark: SparkSession, base: str, date: datetime.date = WEEKDAY) -> DataFrame:
    """Median wait for the next train after arriving by bus, per station and bus route."""
    return train_connections(settle(station_calls(read_feed(spark, base), date)))


TRAIN_CONNECTIONS_BY_BUS_ROUTE_SQL = """
WITH running AS (
    SELECT DISTINCT trip_id FROM trips JOIN calendar_dates USING (service_id) WHERE date = '20270112' AND exception_type = '1'
),
vehicles AS (
    SELECT DISTINCT trip_id, route_id, CAST(route_type AS INTEGER) AS kind
    FROM trips JOIN routes USING (route_id) JOIN running USING (trip_id) WHERE CAST(route_type AS INTEGER) IN (2, 3)
),
station_of AS (
    SELECT stop_id, coalesce(min(nullif(parent_station, '')), stop_id) AS station
    FROM stops WHERE location_type IS NULL OR location_type IN ('', '0') GROUP BY stop_id
),
clock AS (
    SELECT trip_id, stop_id, CAST(nullif(stop_sequence, '') AS INTEGER) AS seq,
           string_split(nullif(arrival_time, ''), ':')::INTEGER[] AS a, string_split(nullif(departure_time, ''), ':')::INTEGER[] AS d
    FROM stop_times
),
ends AS (SELECT trip_id, min(seq) AS low, max(seq) AS high FROM clock GROUP BY trip_id),
arrivals AS (
    SELECT DISTINCT route_id, trip_id, seq, station, 3600 * a[1] + 60 * a[2] + a[3] AS arrival
    FROM clock JOIN ends USING (trip_id) JOIN vehicles USING (trip_id) JOIN station_of USING (stop_id)
    WHERE kind = 3 AND seq > low AND a IS NOT NULL
),
trains AS (
    SELECT DISTINCT station, 3600 * d[1] + 60 * d[2] + d[3] AS departure
    FROM clock JOIN ends USING (trip_id) JOIN vehicles USING (trip_id) JOIN station_of USING (stop_id)
    WHERE kind = 2 AND seq < high AND d IS NOT NULL
),
waits AS (
    SELECT a.station, route_id, departure - arrival AS wait
    FROM arrivals a ASOF LEFT JOIN trains t ON a.station = t.station AND arrival <= departure
)
SELECT station, route_id, count(*) AS arrivals, count(*) - count(wait) AS arrivals_without_train, median(wait) AS median_wait_seconds
FROM waits WHERE station IN (SELECT station FROM trains) GROUP BY station, route_id
"""


def service_by_stop_place(spark: SparkSession, base: str) -> DataFrame:
    """Weekly service of every place, its platforms and opposite kerbs taken together."""
    models = Models(read_feed(spark, base))
    return service_by_place(settle(stop_places(models.stg_stops)), models.events)
