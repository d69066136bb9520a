"""Data-quality jobs: each returns its violations (no rows means a pass)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.parse import DECIMAL, is_blank, service_seconds_or_null
from headway.functions.rates import exact_weekly_sum
from headway.operators import quality as q
from headway.operators import staging
from headway.plans.models import Models
from headway.plans.sql_parts import BY_STOP, CALENDAR, CALLS
from headway.sources.tables import read_feed, read_zones

CALL_COLUMNS = ("trip_id", "stop_id", "stop_sequence", "departure_time_raw", "departure_seconds")
TRIP_COLUMNS = ("trip_id", "route_id", "service_id", "trip_headsign")


def stop_times_missing_keys(spark: SparkSession, base: str) -> DataFrame:
    """Typed calls without a trip or without a stop, one row per failed rule."""
    calls = staging.clean_stop_times(read_feed(spark, base).stop_times)
    return q.labelled_failures(
        [("trip_id", q.check_not_null(calls, "trip_id")), ("stop_id", q.check_not_null(calls, "stop_id"))]
    )


STOP_TIMES_MISSING_KEYS_SQL = f"""
WITH {CALLS}
SELECT 'trip_id' AS check_column, * FROM calls WHERE trip_id IS NULL
UNION ALL
SELECT 'stop_id' AS check_column, * FROM calls WHERE stop_id IS NULL
"""


def duplicate_stop_ids(spark: SparkSession, base: str) -> DataFrame:
    """Boarding stop ids occurring more than once."""
    return q.check_unique(staging.boarding_stops_raw(read_feed(spark, base).stops), "stop_id")


DUPLICATE_STOP_IDS_SQL = """
SELECT stop_id, CAST(count(*) AS BIGINT) AS n_records FROM stops
WHERE (location_type IS NULL OR location_type = '' OR location_type = '0') AND stop_id IS NOT NULL
GROUP BY stop_id HAVING count(*) > 1
"""


def duplicate_trip_ids(spark: SparkSession, base: str) -> DataFrame:
    """Trip ids occurring more than once."""
    return q.check_unique(read_feed(spark, base).trips, "trip_id")


DUPLICATE_TRIP_IDS_SQL = """
SELECT trip_id, CAST(count(*) AS BIGINT) AS n_records FROM trips
WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
"""


def _populated(zones: DataFrame) -> DataFrame:
    return zones.filter(F.col("aantal_inwoners") >= 0)


def duplicate_zone_codes(spark: SparkSession, base: str) -> DataFrame:
    """Neighbourhood codes among populated zones occurring more than once."""
    return q.check_unique(_populated(read_zones(spark, base)), "buurtcode")


DUPLICATE_ZONE_CODES_SQL = """
SELECT buurtcode, CAST(count(*) AS BIGINT) AS n_records FROM zones
WHERE aantal_inwoners >= 0 AND buurtcode IS NOT NULL
GROUP BY buurtcode HAVING count(*) > 1
"""


def orphan_stop_time_trips(spark: SparkSession, base: str) -> DataFrame:
    """Typed calls whose trip_id has no trip."""
    feed = read_feed(spark, base)
    calls = staging.clean_stop_times(feed.stop_times)
    return q.check_relationships(calls, "trip_id", feed.trips, "trip_id")


ORPHAN_STOP_TIME_TRIPS_SQL = f"""
WITH {CALLS}
SELECT * FROM calls c
WHERE c.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = c.trip_id)
"""


def orphan_trip_services(spark: SparkSession, base: str) -> DataFrame:
    """Trips whose service has no active date."""
    feed = read_feed(spark, base)
    known = feed.calendar_dates.filter(F.col("exception_type") == F.lit("1")).select("service_id")
    return q.check_relationships(staging.clean_trips(feed.trips), "service_id", known, "service_id")


ORPHAN_TRIP_SERVICES_SQL = """
SELECT trip_id, route_id, service_id, nullif(trip_headsign, '') AS trip_headsign FROM trips t
WHERE t.service_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM calendar_dates c WHERE c.exception_type = '1' AND c.service_id = t.service_id)
"""


def orphan_trip_routes(spark: SparkSession, base: str) -> DataFrame:
    """Trips whose route_id has no route, so their calls vanish from weighted totals."""
    feed = read_feed(spark, base)
    return q.check_relationships(staging.clean_trips(feed.trips), "route_id", feed.routes, "route_id")


ORPHAN_TRIP_ROUTES_SQL = """
SELECT trip_id, route_id, service_id, nullif(trip_headsign, '') AS trip_headsign FROM trips t
WHERE t.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = t.route_id)
"""


def departure_seconds_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Typed calls departing before 0 or after 30 hours into the service day."""
    calls = staging.clean_stop_times(read_feed(spark, base).stop_times)
    return q.check_accepted_range(calls, "departure_seconds", 0, 108000)


DEPARTURE_SECONDS_OUT_OF_RANGE_SQL = f"""
WITH {CALLS}
SELECT * FROM calls WHERE departure_seconds < 0 OR departure_seconds > 108000
"""


def stop_coordinates_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Boarding stops outside the country's extent, one row per failed axis."""
    stops = staging.clean_stops(read_feed(spark, base).stops).select(
        "stop_id", "stop_name", "stop_latitude", "stop_longitude"
    )
    return q.labelled_failures(
        [
            ("stop_latitude", q.check_accepted_range(stops, "stop_latitude", 50.7, 53.6)),
            ("stop_longitude", q.check_accepted_range(stops, "stop_longitude", 3.3, 7.3)),
        ]
    )


STOP_COORDINATES_OUT_OF_RANGE_SQL = """
WITH s AS (
    SELECT stop_id, stop_name, CAST(stop_lat AS DOUBLE) AS stop_latitude,
           CAST(stop_lon AS DOUBLE) AS stop_longitude
    FROM stops WHERE location_type IS NULL OR location_type = '' OR location_type = '0'
)
SELECT 'stop_latitude' AS check_column, * FROM s WHERE stop_latitude < 50.7 OR stop_latitude > 53.6
UNION ALL
SELECT 'stop_longitude' AS check_column, * FROM s WHERE stop_longitude < 3.3 OR stop_longitude > 7.3
"""


def days_per_week_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Services whose derived weekly rate falls outside 0 to 7."""
    return q.check_accepted_range(Models(read_feed(spark, base)).stg_calendar, "days_per_week", 0, 7)


DAYS_PER_WEEK_OUT_OF_RANGE_SQL = f"""
WITH {CALENDAR}
SELECT * FROM calendar WHERE days_per_week < 0 OR days_per_week > 7
"""


def zone_population_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Populated zones with more than 100,000 residents."""
    zones = _populated(read_zones(spark, base)).select("fid", "buurtcode", "aantal_inwoners")
    return q.check_accepted_range(zones, "aantal_inwoners", 0, 100000)


ZONE_POPULATION_OUT_OF_RANGE_SQL = """
SELECT fid, buurtcode, aantal_inwoners FROM zones WHERE aantal_inwoners > 100000
"""


def stop_total_rollup_check(spark: SparkSession, base: str) -> DataFrame:
    """Weekly total of the stop table against the fact table's."""
    m = Models(read_feed(spark, base))
    return q.check_rollup_reconciles(
        m.by_stop, "departures_per_week", m.facts, "departures_per_week", total=exact_weekly_sum
    )


STOP_TOTAL_ROLLUP_CHECK_SQL = f"""
WITH {BY_STOP},
hundredths AS (
    SELECT (SELECT coalesce(sum(round(100 * departures_per_week)), 0) FROM by_stop) AS stops,
           (SELECT coalesce(sum(round(100 * departures_per_week)), 0) FROM facts) AS events
)
SELECT 1 AS grain_key, stops / 100 AS child_total, events / 100 AS parent_total
FROM hundredths WHERE stops <> events
"""


def staging_cast_failures(spark: SparkSession, base: str) -> DataFrame:
    """Raw values that would make strict typed staging fail, counted per value."""
    feed = read_feed(spark, base)

    def failing(df: DataFrame, table: str, column: str, ok) -> DataFrame:
        c = F.col(column)
        return (
            df.filter(c.isNotNull() & ~F.coalesce(ok(c), F.lit(False)))
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_records")
        )

    integer = r"^[+-]?[0-9]+$"

    def fits_int(c):
        return c.rlike(integer) & c.try_cast("int").isNotNull()

    def is_decimal(c):
        return c.rlike(DECIMAL)

    def is_time(c):
        return service_seconds_or_null(c).try_cast("int").isNotNull() & c.rlike(r"^[+-]?[0-9]+:[+-]?[0-9]+:[+-]?[0-9]+$")

    def is_date(c):
        return c.rlike("^[0-9]{8}$") & F.try_to_date(c, "yyyyMMdd").isNotNull()

    parts = [
        failing(feed.stops, "stops", "stop_lat", is_decimal),
        failing(feed.stops, "stops", "stop_lon", is_decimal),
        failing(feed.stop_times, "stop_times", "stop_sequence", fits_int),
        failing(feed.stop_times.filter(~is_blank(F.col("departure_time"))), "stop_times", "departure_time", is_time),
        failing(feed.routes, "routes", "route_type", fits_int),
        failing(
            feed.calendar_dates.filter(F.col("exception_type") == F.lit("1")), "calendar_dates", "date", is_date
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAGING_CAST_FAILURES_SQL = """
WITH v AS (
    SELECT 'stops' AS table_name, 'stop_lat' AS column_name, stop_lat AS value,
           regexp_full_match(stop_lat, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AS ok FROM stops
    UNION ALL
    SELECT 'stops', 'stop_lon', stop_lon,
           regexp_full_match(stop_lon, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') FROM stops
    UNION ALL
    SELECT 'stop_times', 'stop_sequence', stop_sequence,
           regexp_full_match(stop_sequence, '[+-]?[0-9]+') AND TRY_CAST(stop_sequence AS INTEGER) IS NOT NULL
    FROM stop_times
    UNION ALL
    SELECT 'stop_times', 'departure_time', departure_time,
           regexp_full_match(departure_time, '[+-]?[0-9]+:[+-]?[0-9]+:[+-]?[0-9]+')
           AND TRY_CAST(split_part(departure_time, ':', 1) AS INTEGER) IS NOT NULL
           AND TRY_CAST(split_part(departure_time, ':', 2) AS INTEGER) IS NOT NULL
           AND TRY_CAST(split_part(departure_time, ':', 3) AS INTEGER) IS NOT NULL
           AND TRY_CAST(split_part(departure_time, ':', 1) AS INTEGER) * 3600
             + TRY_CAST(split_part(departure_time, ':', 2) AS INTEGER) * 60
             + TRY_CAST(split_part(departure_time, ':', 3) AS INTEGER) BETWEEN -2147483648 AND 2147483647
    FROM stop_times WHERE departure_time <> ''
    UNION ALL
    SELECT 'routes', 'route_type', route_type,
           regexp_full_match(route_type, '[+-]?[0-9]+') AND TRY_CAST(route_type AS INTEGER) IS NOT NULL
    FROM routes
    UNION ALL
    SELECT 'calendar_dates', 'date', date,
           regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    FROM calendar_dates WHERE exception_type = '1'
)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS n_records
FROM v WHERE value IS NOT NULL AND NOT coalesce(ok, false)
GROUP BY table_name, column_name, value
"""
