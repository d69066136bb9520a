"""Calendar-weighted service levels: how many departures serve a stop per week.

The chain is::

    calendar_dates -> active_service_dates -> service_calendar (rate per service)
    trips + calendar + routes -> trip_services (one row per trip)
    stop_times + trip_services -> departure_events (one row per timed call)
    events -> departure_facts (stop x service x category x rate)
    facts + stops -> service_level_by_stop
    stop totals + stop-zone pairs -> service_level_by_zone

Join order matters at scale: trips are first joined to the per-service and
per-route tables (both small, so adaptive execution broadcasts them once their
real size is known), and only then is the largest table, stop_times, joined
to the result on trip_id.  Aggregations are written in two levels so that the
partial, map-side step collapses hot keys (a central station, a weekday
service) before anything is shuffled.

Some rules look odd but are kept on purpose, so figures stay comparable with
those published before: the weekly rate's span excludes the final day (so a Monday-Friday
service over eight weeks gets 5.28); the rate is rounded before it is
multiplied; removals are ignored rather than subtracted and repeated dates
count twice; every timed call, a trip's last one included, is a departure;
``routes_serving_stop`` is the largest per-service count, a lower bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.rates import (
    days_per_week_hundredths,
    exact_weekly_sum,
    from_hundredths,
    to_hundredths,
)

ZONE_KEYS = ("buurtcode", "buurtnaam", "wijkcode", "gemeentecode", "gemeentenaam")
DISTRICT_KEYS = ("wijkcode", "gemeentecode", "gemeentenaam")
MUNICIPALITY_KEYS = ("gemeentecode", "gemeentenaam")

FACT_KEYS = ("stop_id", "service_id", "route_category", "days_per_week")


def service_calendar(active_dates: DataFrame) -> DataFrame:
    """Per service: active date count, first and last date, and weekly rate.

    ``days_per_week = round(n / max((last - first) / 7, 1), 2)``, halves away
    from zero, computed exactly in integers.  The span is per service and
    excludes the final day, by definition.  A null service_id
    forms its own row.
    """
    per_service = active_dates.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("total_service_days"),
        F.min("service_date").alias("service_start_date"),
        F.max("service_date").alias("service_end_date"),
    )
    span = F.datediff(F.col("service_end_date"), F.col("service_start_date"))
    return per_service.select(
        "service_id",
        "total_service_days",
        "service_start_date",
        "service_end_date",
        from_hundredths(days_per_week_hundredths(F.col("total_service_days"), span)).alias(
            "days_per_week"
        ),
    )


def trip_services(trips: DataFrame, calendar: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips with their service's weekly rate and their route's category.

    Inner joins: trips whose service has no active date, or whose route is
    unknown, drop out; repeated keys multiply rows.  The per-service and
    per-route tables are small, so adaptive execution broadcasts them once
    measured and a weekday service owning many trips is no hot key; should
    they grow past the broadcast limit, adaptive skew-join splitting handles
    the hot service (salting them measured about twice as slow here, for no
    gain while they are broadcast).
    """
    return (
        trips.select("trip_id", "route_id", "service_id")
        .join(calendar.select("service_id", "days_per_week"), "service_id", "inner")
        .join(routes.select("route_id", "route_category"), "route_id", "inner")
    )


def departure_events(
    stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, routes: DataFrame
) -> DataFrame:
    """One row per timed call joined to its trip, service rate and route.

    Stops are not joined: calls at unknown or non-boarding stops stay.  The
    join with the per-trip side is a merge join, whose sorts spill to disk:
    sizes estimated before the run are too rough here to let the planner
    broadcast either side or hash it in memory.
    """
    per_trip = trip_services(trips, calendar, routes).hint("merge")
    return stop_times.select("trip_id", "stop_id", "departure_seconds").join(
        per_trip, "trip_id", "inner"
    ).select(
        "stop_id",
        "service_id",
        "route_id",
        "route_category",
        "days_per_week",
        "departure_seconds",
    )


def events_per_route(events: DataFrame) -> DataFrame:
    """Call counts per fact key and route: the first, skew-collapsing level."""
    return events.groupBy(*FACT_KEYS, "route_id").agg(F.count(F.lit(1)).alias("calls"))


def departure_facts(events: DataFrame) -> DataFrame:
    """Departures per stop, service, category and rate, weighted to a week.

    ``departures_per_week = departures_per_service_day * days_per_week``; a
    null stop_id forms its own group.  ``distinct_routes`` is exact.
    """
    facts = events_per_route(events).groupBy(*FACT_KEYS).agg(
        F.sum("calls").alias("departures_per_service_day"),
        F.count("route_id").alias("distinct_routes"),
    )
    return facts.select(
        *FACT_KEYS,
        "departures_per_service_day",
        "distinct_routes",
        from_hundredths(
            F.col("departures_per_service_day") * to_hundredths(F.col("days_per_week"))
        ).alias("departures_per_week"),
    )


def stop_totals(facts: DataFrame) -> DataFrame:
    """Per stop_id: summed weekly departures and the largest per-service route count."""
    return facts.groupBy("stop_id").agg(
        exact_weekly_sum(F.col("departures_per_week")).alias("departures_per_week"),
        F.max("distinct_routes").alias("routes_serving_stop"),
    )


def service_level_by_stop(facts: DataFrame, stops: DataFrame) -> DataFrame:
    """Weekly departures and route count for every boarding stop row.

    ``stops`` is the typed boarding-stop table.  Facts are totalled per stop
    before the join; stops without facts get zeros, and facts at stops that
    are not boarding stops are left out.  ``routes_serving_stop`` is the
    largest ``distinct_routes`` of any one service and category, so a stop
    served by one bus and one rail route reports 1.
    """
    joined = stops.select("stop_id", "stop_name", "stop_latitude", "stop_longitude").join(
        stop_totals(facts), "stop_id", "left"
    )
    return joined.select(
        "stop_id",
        "stop_name",
        "stop_latitude",
        "stop_longitude",
        F.coalesce(F.col("departures_per_week"), F.lit(0.0)).alias("departures_per_week"),
        F.coalesce(F.col("routes_serving_stop"), F.lit(0).cast("long")).alias(
            "routes_serving_stop"
        ),
    )


def zone_stop_values(by_stop: DataFrame, stop_zone: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stop totals joined on stop_id to their stop-zone rows (repeats multiply)."""
    return by_stop.select("stop_id", "departures_per_week").join(
        stop_zone.select("stop_id", *keys), "stop_id", "inner"
    )


def service_level_by_zone(
    by_stop: DataFrame,
    stop_zone: DataFrame,
    keys: Sequence[str] = ZONE_KEYS,
    count_name: str = "stops_in_buurt",
) -> DataFrame:
    """Distinct stops and summed weekly departures per zone (or coarser keys).

    Zones without a stop are absent; unserved stops count as stops.  Null
    keys group together.  With district or municipality keys this gives the
    coarser totals.
    """
    return zone_stop_values(by_stop, stop_zone, keys).groupBy(*keys).agg(
        F.count_distinct("stop_id").alias(count_name),
        exact_weekly_sum(F.col("departures_per_week")).alias("departures_per_week"),
    )


def weekly_departures_by_stop_category(facts: DataFrame) -> DataFrame:
    """Each stop's weekly departures split by route category."""
    return facts.groupBy("stop_id", "route_category").agg(
        F.sum("departures_per_service_day").alias("departures_per_service_day"),
        exact_weekly_sum(F.col("departures_per_week")).alias("departures_per_week"),
    )


def distinct_routes_per_stop(events: DataFrame) -> DataFrame:
    """True distinct route count per stop across all services and categories."""
    per_route = events.groupBy("stop_id", "route_id").agg(F.count(F.lit(1)).alias("calls"))
    return per_route.groupBy("stop_id").agg(F.count("route_id").alias("routes_serving_stop"))


def unserved_boarding_stops(facts: DataFrame, stops: DataFrame) -> DataFrame:
    """Boarding stop rows whose stop_id has no departure fact at all."""
    return stops.select("stop_id", "stop_name").join(
        facts.select("stop_id"), "stop_id", "left_anti"
    )


def calls_at_unlisted_stops(facts: DataFrame, stops_raw: DataFrame, boarding: DataFrame) -> DataFrame:
    """Weekly departures at stop_ids that are not boarding stops.

    ``reason`` is 'not_boarding' when the id is in the stops table only with
    another location_type, else 'unknown' (null ids included).  Adding these
    departures to the stop table's total gives the fact table's total.
    """
    per_stop = facts.groupBy("stop_id").agg(
        F.sum("departures_per_service_day").alias("departures_per_service_day"),
        exact_weekly_sum(F.col("departures_per_week")).alias("departures_per_week"),
    )
    unlisted = per_stop.join(boarding.select("stop_id"), "stop_id", "left_anti")
    listed = stops_raw.select("stop_id").distinct().withColumn("listed", F.lit(True))
    return unlisted.join(listed, "stop_id", "left").select(
        "stop_id",
        F.when(F.col("listed"), F.lit("not_boarding")).otherwise(F.lit("unknown")).alias("reason"),
        "departures_per_service_day",
        "departures_per_week",
    )


def per_capita_service(by_zone_with_population: DataFrame) -> DataFrame:
    """Weekly departures per 1,000 residents; null when the population is 0."""
    pop = F.col("aantal_inwoners")
    return by_zone_with_population.withColumn(
        "departures_per_1000_residents",
        F.when(pop != 0, F.col("departures_per_week") * F.lit(1000.0) / pop),
    )


def approx_distinct_routes_per_stop(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct routes per stop from a HyperLogLog++ sketch.

    One shuffle of fixed-size sketches instead of the exact two-level
    distinct; ``rsd`` is the sketch's relative standard deviation.
    """
    return events.groupBy("stop_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("route_id", F.lit(14))), F.lit(0)).cast("double").alias("routes_estimate")
    )


def weekly_departures_by_route(events: DataFrame) -> DataFrame:
    """Per route: stops served, calls per service day summed over services, and weekly departures.

    Counted per route, stop and service first, so a busy stop or service is
    collapsed map-side before the route totals are shuffled.
    """
    per_stop = events.groupBy("route_id", "route_category", "stop_id", "service_id", "days_per_week").agg(
        F.count(F.lit(1)).alias("calls")
    )
    weekly = F.col("calls") * to_hundredths(F.col("days_per_week"))
    return per_stop.groupBy("route_id", "route_category").agg(
        F.count_distinct("stop_id").alias("stops_served"),
        F.sum("calls").alias("departures_per_service_day"),
        from_hundredths(F.sum(weekly)).alias("departures_per_week"),
    )


def service_level_by_stop_and_hour(events: DataFrame) -> DataFrame:
    """Weekly departures per stop and hour of the service day (hours may pass 24)."""
    hour = F.floor(F.col("departure_seconds") / F.lit(3600)).cast("int")
    per_service = events.groupBy("stop_id", hour.alias("service_hour"), "service_id", "days_per_week").agg(
        F.count(F.lit(1)).alias("calls")
    )
    weekly = F.col("calls") * to_hundredths(F.col("days_per_week"))
    return per_service.groupBy("stop_id", "service_hour").agg(
        F.sum("calls").alias("departures_per_service_day"),
        from_hundredths(F.sum(weekly)).alias("departures_per_week"),
    )


def headway_by_stop_route(events: DataFrame) -> DataFrame:
    """Number of departure times and median gap between them, per stop, route and service.

    Departures in the same second count once.  A group's set of times is
    bounded by the seconds of a service day, so it is gathered in one
    aggregation, whose map-side half removes repeats before the shuffle.
    """
    times = F.array_sort(F.collect_set("departure_seconds"))
    n = F.size("times")
    gaps = F.array_sort(F.zip_with(F.slice("times", 2, n), F.slice("times", 1, n - 1), lambda later, first: later - first))
    low, high = F.floor((n - 2) / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    grouped = events.groupBy("stop_id", "route_id", "service_id").agg(times.alias("times"))
    return grouped.select(
        "stop_id", "route_id", "service_id", n.cast("long").alias("departure_times"),
        # the mean of the middle two gaps, which are one and the same if their number is odd
        F.when(n > 1, (F.get(gaps, low) + F.get(gaps, high)) / 2.0).alias("median_headway_seconds"),
    )


def departures_by_stop_and_date(events: DataFrame, active_dates: DataFrame, stops: DataFrame) -> DataFrame:
    """Departures of every boarding stop on every date, repeated calendar rows counting once.

    Events are counted per stop and service before they meet the dates, so
    neither a busy stop nor a weekday service multiplies single calls.  The
    services of a stop are brought together before their dates are listed: a
    task then holds one sum per stop and date, not one per service and date.
    """
    calls = events.groupBy("stop_id", "service_id").agg(F.count(F.lit(1)).alias("calls"))
    # sorted, the dates of similar services compress well on their way to the stops
    dates = active_dates.where(F.col("service_date").isNotNull()).groupBy("service_id").agg(
        F.array_sort(F.collect_set("service_date")).alias("dates")
    )
    return (
        calls.join(stops.select("stop_id"), "stop_id", "left_semi")
        .join(dates, "service_id")
        .select("stop_id", "calls", "dates")
        .repartition("stop_id")
        .select(F.explode("dates").alias("service_date"), "stop_id", "calls")
        .groupBy("service_date", "stop_id").agg(F.sum("calls").alias("departures"))
    )
