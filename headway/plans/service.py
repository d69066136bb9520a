"""Service-level jobs over a stored feed: staging, facts and per-stop marts.

Every job takes a session and the folder holding the raw tables, and returns
a lazy DataFrame.  The ``*_SQL`` constants restate each job's result in plain
SQL over the raw tables, for checking with an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import service as svc
from headway.plans.models import Models
from headway.plans.sql_parts import BY_STOP, CALENDAR, CALLS, EVENTS, FACTS, ROUTES
from headway.sources.tables import read_feed


def _models(spark: SparkSession, base: str) -> Models:
    return Models(read_feed(spark, base))


# Staging

def clean_stops(spark: SparkSession, base: str) -> DataFrame:
    """Typed boarding stops."""
    return _models(spark, base).stg_stops


CLEAN_STOPS_SQL = """
SELECT stop_id, stop_name,
       CAST(stop_lat AS DOUBLE) AS stop_latitude,
       CAST(stop_lon AS DOUBLE) AS stop_longitude,
       CASE WHEN location_type IS NULL OR location_type = '' THEN '0' ELSE location_type END AS location_type,
       nullif(parent_station, '') AS parent_station_id
FROM stops
WHERE location_type IS NULL OR location_type = '' OR location_type = '0'
"""


def clean_stop_times(spark: SparkSession, base: str) -> DataFrame:
    """Typed timed calls."""
    return _models(spark, base).stg_stop_times


CLEAN_STOP_TIMES_SQL = f"""
WITH {CALLS}
SELECT trip_id, stop_id, stop_sequence, departure_time_raw, departure_seconds FROM calls
"""


def clean_trips(spark: SparkSession, base: str) -> DataFrame:
    """Typed trips."""
    return _models(spark, base).stg_trips


CLEAN_TRIPS_SQL = """
SELECT trip_id, route_id, service_id, nullif(trip_headsign, '') AS trip_headsign FROM trips
"""


def classify_routes(spark: SparkSession, base: str) -> DataFrame:
    """Routes with their rail / bus / other category."""
    return _models(spark, base).stg_routes


CLASSIFY_ROUTES_SQL = f"""
WITH {ROUTES}
SELECT route_id, route_short_name, route_long_name, route_category FROM routes_typed
"""


def active_service_dates(spark: SparkSession, base: str) -> DataFrame:
    """Dates each service runs, from additions only."""
    return _models(spark, base).active_dates


ACTIVE_SERVICE_DATES_SQL = """
SELECT service_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS service_date
FROM calendar_dates WHERE exception_type = '1'
"""


def service_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Per-service date count, date range and weekly rate."""
    return _models(spark, base).stg_calendar


SERVICE_CALENDAR_SQL = f"""
WITH {CALENDAR}
SELECT service_id, total_service_days, service_start_date, service_end_date, days_per_week FROM calendar
"""


# Facts and marts

def departure_events(spark: SparkSession, base: str) -> DataFrame:
    """Every timed call with its service, route, category and weekly rate."""
    return _models(spark, base).events


DEPARTURE_EVENTS_SQL = f"""
WITH {EVENTS}
SELECT stop_id, service_id, route_id, route_category, days_per_week, departure_seconds FROM events
"""


def departure_facts(spark: SparkSession, base: str) -> DataFrame:
    """Departures per stop, service, category and rate, weighted to a week."""
    return _models(spark, base).facts


DEPARTURE_FACTS_SQL = f"""
WITH {FACTS}
SELECT stop_id, service_id, route_category, days_per_week, departures_per_service_day,
       distinct_routes, departures_per_week
FROM facts
"""


def service_level_by_stop(spark: SparkSession, base: str) -> DataFrame:
    """Weekly departures and route count for every boarding stop row."""
    return _models(spark, base).by_stop


SERVICE_LEVEL_BY_STOP_SQL = f"""
WITH {BY_STOP}
SELECT stop_id, stop_name, stop_latitude, stop_longitude, departures_per_week, routes_serving_stop
FROM by_stop
"""


def weekly_departures_by_stop_category(spark: SparkSession, base: str) -> DataFrame:
    """Each stop's weekly departures split into rail, bus and other."""
    return svc.weekly_departures_by_stop_category(_models(spark, base).facts)


WEEKLY_DEPARTURES_BY_STOP_CATEGORY_SQL = f"""
WITH {FACTS}
SELECT stop_id, route_category,
       CAST(sum(departures_per_service_day) AS BIGINT) AS departures_per_service_day,
       CAST(sum(CAST(round(departures_per_week * 100) AS BIGINT)) AS DOUBLE) / 100 AS departures_per_week
FROM facts GROUP BY stop_id, route_category
"""


def distinct_routes_per_stop(spark: SparkSession, base: str) -> DataFrame:
    """True number of distinct routes at each stop, over all services."""
    return svc.distinct_routes_per_stop(_models(spark, base).events)


DISTINCT_ROUTES_PER_STOP_SQL = f"""
WITH {EVENTS}
SELECT stop_id, CAST(count(DISTINCT route_id) AS BIGINT) AS routes_serving_stop
FROM events GROUP BY stop_id
"""


def approx_distinct_routes_per_stop(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct route estimate per stop."""
    return svc.approx_distinct_routes_per_stop(_models(spark, base).events)


def unserved_boarding_stops(spark: SparkSession, base: str) -> DataFrame:
    """Boarding stops without any weighted departure."""
    m = _models(spark, base)
    return svc.unserved_boarding_stops(m.facts, m.stg_stops)


UNSERVED_BOARDING_STOPS_SQL = f"""
WITH {FACTS},
boarding AS (
    SELECT stop_id, stop_name FROM stops
    WHERE location_type IS NULL OR location_type = '' OR location_type = '0'
)
SELECT b.stop_id, b.stop_name FROM boarding b
WHERE b.stop_id IS NULL OR NOT EXISTS (SELECT 1 FROM facts f WHERE f.stop_id = b.stop_id)
"""


def calls_at_unlisted_stops(spark: SparkSession, base: str) -> DataFrame:
    """Weekly departures dropped from the stop table because the stop is not a boarding stop."""
    m = _models(spark, base)
    return svc.calls_at_unlisted_stops(m.facts, m.feed.stops, m.stg_stops)


CALLS_AT_UNLISTED_STOPS_SQL = f"""
WITH {FACTS},
boarding AS (
    SELECT stop_id FROM stops
    WHERE location_type IS NULL OR location_type = '' OR location_type = '0'
),
per_stop AS (
    SELECT stop_id,
           CAST(sum(departures_per_service_day) AS BIGINT) AS departures_per_service_day,
           CAST(sum(CAST(round(departures_per_week * 100) AS BIGINT)) AS DOUBLE) / 100 AS departures_per_week
    FROM facts GROUP BY stop_id
)
SELECT p.stop_id,
       CASE WHEN p.stop_id IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL)
            THEN 'not_boarding' ELSE 'unknown' END AS reason,
       p.departures_per_service_day, p.departures_per_week
FROM per_stop p
WHERE p.stop_id IS NULL OR p.stop_id NOT IN (SELECT stop_id FROM boarding WHERE stop_id IS NOT NULL)
"""


def removal_only_services(spark: SparkSession, base: str) -> DataFrame:
    """Services listed in the calendar only as removals, with the trips that use them."""
    feed = read_feed(spark, base)
    cal = feed.calendar_dates.filter(F.col("service_id").isNotNull())
    per_service = cal.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("removed_rows"),
        F.count_if(F.col("exception_type") == F.lit("1")).alias("additions"),
    )
    removal_only = per_service.filter(F.col("additions") == 0).select("service_id", "removed_rows")
    trips_using = feed.trips.groupBy("service_id").agg(F.count(F.lit(1)).alias("trips_using"))
    return removal_only.join(trips_using, "service_id", "left").select(
        "service_id",
        "removed_rows",
        F.coalesce(F.col("trips_using"), F.lit(0).cast("long")).alias("trips_using"),
    )


REMOVAL_ONLY_SERVICES_SQL = """
WITH per_service AS (
    SELECT service_id, count(*) AS removed_rows,
           count(*) FILTER (WHERE exception_type = '1') AS additions
    FROM calendar_dates WHERE service_id IS NOT NULL GROUP BY service_id
)
SELECT p.service_id, CAST(p.removed_rows AS BIGINT) AS removed_rows,
       CAST((SELECT count(*) FROM trips t WHERE t.service_id = p.service_id) AS BIGINT) AS trips_using
FROM per_service p WHERE p.additions = 0
"""


def repeated_service_dates(spark: SparkSession, base: str) -> DataFrame:
    """Calendar rows listed more than once (nulls compare equal)."""
    cal = read_feed(spark, base).calendar_dates
    return (
        cal.groupBy("service_id", "date", "exception_type")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


REPEATED_SERVICE_DATES_SQL = """
SELECT service_id, date, exception_type, CAST(count(*) AS BIGINT) AS n_records
FROM calendar_dates GROUP BY service_id, date, exception_type HAVING count(*) > 1
"""


def weekly_departures_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Weighted weekly departures and stops served per route."""
    return svc.weekly_departures_by_route(_models(spark, base).events)


WEEKLY_DEPARTURES_BY_ROUTE_SQL = f"""
WITH {EVENTS}
SELECT route_id, route_category,
       CAST(count(DISTINCT stop_id) AS BIGINT) AS stops_served,
       CAST(count(*) AS BIGINT) AS departures_per_service_day,
       CAST(sum(CAST(round(days_per_week * 100) AS BIGINT)) AS DOUBLE) / 100 AS departures_per_week
FROM events GROUP BY route_id, route_category
"""


def service_level_by_stop_and_hour(spark: SparkSession, base: str) -> DataFrame:
    """Weekly departures per stop and hour of the service day."""
    return svc.service_level_by_stop_and_hour(_models(spark, base).events)


SERVICE_LEVEL_BY_STOP_AND_HOUR_SQL = f"""
WITH {EVENTS}
SELECT stop_id, CAST(departure_seconds // 3600 AS INTEGER) AS service_hour,
       CAST(count(*) AS BIGINT) AS departures_per_service_day,
       CAST(sum(CAST(round(days_per_week * 100) AS BIGINT)) AS DOUBLE) / 100 AS departures_per_week
FROM events GROUP BY stop_id, departure_seconds // 3600
"""


def headway_by_stop_route(spark: SparkSession, base: str) -> DataFrame:
    """Median gap between departures per stop, route and service."""
    return svc.headway_by_stop_route(_models(spark, base).events)


HEADWAY_BY_STOP_ROUTE_SQL = f"""
WITH {EVENTS},
moments AS (SELECT DISTINCT stop_id, route_id, service_id, departure_seconds FROM events),
waits AS (
    SELECT *, departure_seconds - lag(departure_seconds) OVER (
        PARTITION BY stop_id, route_id, service_id ORDER BY departure_seconds) AS wait
    FROM moments
)
SELECT stop_id, route_id, service_id, CAST(count(*) AS BIGINT) AS departure_times,
       CAST(median(wait) AS DOUBLE) AS median_headway_seconds
FROM waits GROUP BY stop_id, route_id, service_id
"""


def departures_by_stop_and_date(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled departures per boarding stop and calendar date."""
    m = _models(spark, base)
    return svc.departures_by_stop_and_date(m.events, m.active_dates, m.stg_stops)


DEPARTURES_BY_STOP_AND_DATE_SQL = f"""
WITH {EVENTS},
running AS (SELECT DISTINCT service_id, service_date FROM active WHERE service_date IS NOT NULL),
calls_of AS (SELECT stop_id, service_id, count(*) AS n FROM events GROUP BY stop_id, service_id)
SELECT service_date, stop_id, CAST(sum(n) AS BIGINT) AS departures
FROM calls_of JOIN running USING (service_id)
WHERE stop_id IN (SELECT stop_id FROM stops WHERE location_type IS NULL OR location_type IN ('', '0'))
GROUP BY service_date, stop_id
"""
