"""What a new timetable changes on each route, whatever its trips are called.

Publishers renumber trips with every feed, so trips are compared by what they do:
the stops they call at and the times they leave them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.parse import service_seconds, strict_int
from headway.sources.tables import Feed


def trips_on_days(feed: Feed, before: datetime.date, after: datetime.date) -> DataFrame:
    """Distinct (route_id, trip_id) that run on either date, with flags ``before`` and ``after``."""
    days = {"before": before.strftime("%Y%m%d"), "after": after.strftime("%Y%m%d")}
    runs = feed.calendar_dates.where((F.col("exception_type") == "1") & F.col("date").isin(*days.values()))
    services = runs.groupBy("service_id").agg(*[F.max(F.col("date") == day).alias(name) for name, day in days.items()])
    return feed.trips.join(services, "service_id").groupBy("route_id", "trip_id").agg(*[F.max(name).alias(name) for name in days])


def trip_patterns(stop_times_raw: DataFrame) -> DataFrame:
    """Per trip the ``stops`` that it calls at and its ``departures``, both in order.

    Repeated calls count once.  Calls without a sequence number come first,
    untimed ones have a null departure; an unreadable value fails the job.
    """
    calls = stop_times_raw.select("trip_id", F.struct(
        strict_int(F.nullif("stop_sequence", F.lit("")), "stop_sequence").alias("seq"), "stop_id",
        service_seconds(F.nullif("departure_time", F.lit(""))).alias("departure"),
    ).alias("call"))
    in_order = calls.groupBy("trip_id").agg(F.sort_array(F.collect_set("call")).alias("calls"))
    return in_order.select("trip_id", F.col("calls.stop_id").alias("stops"), F.col("calls.departure").alias("departures"))


def timetable_changes(trips: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per route the trips of both days, paired one to one as far as they are alike.

    Trips with equal stops and departures are ``unchanged``, others with equal
    stops ``retimed``; what is left was ``dropped`` or ``added``.  Pairing needs
    counts only: of n equal trips before and m after, the smaller number pairs.
    """
    count = lambda name: F.count(F.when(F.col(name), 1)).alias(name)
    same = trips.join(patterns, "trip_id").groupBy("route_id", "stops", "departures").agg(count("before"), count("after"))
    same_stops = same.groupBy("route_id", "stops").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"), F.sum(F.least("before", "after")).alias("unchanged")
    ).withColumn("paired", F.least("before", "after"))
    totals = same_stops.groupBy("route_id").agg(*[F.sum(c).alias(c) for c in ("before", "after", "unchanged", "paired")])
    return totals.select(
        "route_id", F.col("before").alias("trips_before"), F.col("after").alias("trips_after"), "unchanged",
        (F.col("paired") - F.col("unchanged")).alias("retimed"),
        (F.col("before") - F.col("paired")).alias("dropped"), (F.col("after") - F.col("paired")).alias("added"),
    )
