"""Typed staging of raw GTFS tables.

Each function takes one all-text raw table and returns it typed, renamed and
filtered.  Casts are strict: a present value that cannot be read fails the
job rather than turning into null.  Only built-in expressions are used, so
Catalyst pushes the filters and column choices down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.parse import (
    decimal_or_null,
    is_blank,
    service_seconds,
    strict_double,
    strict_gtfs_date,
    strict_int,
)

# Default regional clip box in WGS84 degrees (bounds included).
DEFAULT_BBOX = {"lat_min": 52.20, "lat_max": 52.85, "lon_min": 4.35, "lon_max": 5.35}

# Route categories by GTFS route_type; anything else, null included, is 'other'.
DEFAULT_CATEGORIES = {2: "rail", 3: "bus"}
OTHER_CATEGORY = "other"


def is_boarding_stop(location_type: Column) -> Column:
    """A boarding stop has location_type null, blank or exactly '0' (as text)."""
    return is_blank(location_type) | (location_type == F.lit("0"))


def boarding_stops_raw(stops_raw: DataFrame) -> DataFrame:
    """Raw stops rows that are boarding stops, columns untouched."""
    return stops_raw.filter(is_boarding_stop(F.col("location_type")))


def clean_stops(stops_raw: DataFrame) -> DataFrame:
    """Boarding stops with numeric coordinates.

    Keeps rows whose location_type is null, blank or '0'; repeated stop_ids
    stay as separate rows.  Coordinates are read strictly as doubles (null
    stays null).  location_type becomes '0' and a blank parent becomes null.
    """
    return boarding_stops_raw(stops_raw).select(
        F.col("stop_id"),
        F.col("stop_name"),
        strict_double(F.col("stop_lat"), "stop_lat").alias("stop_latitude"),
        strict_double(F.col("stop_lon"), "stop_lon").alias("stop_longitude"),
        F.when(is_blank(F.col("location_type")), F.lit("0"))
        .otherwise(F.col("location_type"))
        .alias("location_type"),
        F.nullif(F.col("parent_station"), F.lit("")).alias("parent_station_id"),
    )


def timed_calls_raw(stop_times_raw: DataFrame) -> DataFrame:
    """Raw calls whose departure_time is neither null nor blank."""
    return stop_times_raw.filter(~is_blank(F.col("departure_time")))


def clean_stop_times(stop_times_raw: DataFrame) -> DataFrame:
    """Typed calls with departure time in seconds since the service-day start.

    Untimed calls (null or blank departure_time) are skipped; every timed call
    counts as a departure, a trip's last stop included.  Hours past 24 are
    kept, so ``24:40:00`` is 88,800.  Repeated rows stay repeated.  The filter
    on the parsed seconds lets none through, but it makes an unreadable time
    fail every job over these calls, also those that only count them.
    """
    return timed_calls_raw(stop_times_raw).select(
        F.col("trip_id"),
        F.col("stop_id"),
        strict_int(F.col("stop_sequence"), "stop_sequence").alias("stop_sequence"),
        F.col("departure_time").alias("departure_time_raw"),
        service_seconds(F.col("departure_time")).alias("departure_seconds"),
    ).filter(F.col("departure_seconds").isNotNull())


def clean_trips(trips_raw: DataFrame) -> DataFrame:
    """Trip keys and headsign; an empty headsign becomes null (no trimming)."""
    return trips_raw.select(
        F.col("trip_id"),
        F.col("route_id"),
        F.col("service_id"),
        F.nullif(F.col("trip_headsign"), F.lit("")).alias("trip_headsign"),
    )


def route_category(route_type: Column, categories: dict[int, str] | None = None) -> Column:
    """Coarse category of a strictly parsed GTFS route_type."""
    categories = DEFAULT_CATEGORIES if categories is None else categories
    code = strict_int(route_type, "route_type")
    expr = None
    for value, name in categories.items():
        expr = (F if expr is None else expr).when(code == F.lit(value), F.lit(name))
    return F.lit(OTHER_CATEGORY) if expr is None else expr.otherwise(F.lit(OTHER_CATEGORY))


def classify_routes(routes_raw: DataFrame, categories: dict[int, str] | None = None) -> DataFrame:
    """Routes with a category: route_type 2 is rail, 3 is bus, the rest other.

    A route_type that is present but not an integer fails the job.
    """
    return routes_raw.select(
        F.col("route_id"),
        F.col("route_short_name"),
        F.col("route_long_name"),
        route_category(F.col("route_type"), categories).alias("route_category"),
    )


def active_service_dates(calendar_dates_raw: DataFrame) -> DataFrame:
    """``(service_id, service_date)`` for each addition row (exception_type '1').

    Removals are dropped, not subtracted, and a repeated row stays repeated,
    by the calendar rule.
    """
    return calendar_dates_raw.filter(F.col("exception_type") == F.lit("1")).select(
        F.col("service_id"),
        strict_gtfs_date(F.col("date"), "calendar date").alias("service_date"),
    )


def inside_bbox(lat_text: Column, lon_text: Column, bbox: dict[str, float] | None = None) -> Column:
    """True when both text coordinates read as numbers inside the box.

    Null or unreadable coordinates are outside, without error.
    """
    bbox = DEFAULT_BBOX if bbox is None else bbox
    lat = decimal_or_null(lat_text)
    lon = decimal_or_null(lon_text)
    return F.coalesce(
        lat.between(bbox["lat_min"], bbox["lat_max"]) & lon.between(bbox["lon_min"], bbox["lon_max"]),
        F.lit(False),
    )


def filter_bbox(stops_raw: DataFrame, bbox: dict[str, float] | None = None) -> DataFrame:
    """Raw stops inside an inclusive box; every column stays text."""
    return stops_raw.filter(inside_bbox(F.col("stop_lat"), F.col("stop_lon"), bbox))
