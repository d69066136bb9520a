"""How long people who arrive by bus wait for a train."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.parse import is_blank, service_seconds_or_null
from headway.operators.journeys import running_trips
from headway.operators.staging import boarding_stops_raw, classify_routes
from headway.sources.tables import Feed


def stations(feed: Feed) -> DataFrame:
    """The station of every boarding stop: its parent, or the stop itself if it has none."""
    parent = F.min(F.when(~is_blank(F.col("parent_station")), F.col("parent_station")))
    return boarding_stops_raw(feed.stops).groupBy("stop_id").agg(parent.alias("parent")).select("stop_id", F.coalesce("parent", "stop_id").alias("station"))


def station_calls(feed: Feed, date: datetime.date) -> DataFrame:
    """Calls at stations by the buses and trains of a date, with times in seconds.

    ``first`` and ``last`` mark the ends of a trip, where nobody arrives or
    leaves.  They are found over all numbered calls, timed or not.
    """
    routes = classify_routes(feed.routes).where(F.col("route_category").isin("bus", "rail")).select("route_id", "route_category").distinct()
    trips = feed.trips.select("trip_id", "route_id").distinct().join(routes, "route_id").join(running_trips(feed, date), "trip_id", "left_semi")
    calls = feed.stop_times.select(
        "trip_id", "stop_id", F.col("stop_sequence").try_cast("int").alias("seq"),
        *[service_seconds_or_null(F.col(f"{kind}_time")).alias(kind) for kind in ("arrival", "departure")],
    ).where("seq IS NOT NULL")
    trip = Window.partitionBy("trip_id", "route_id", "route_category")
    ends = {"first": F.col("seq") == F.min("seq").over(trip), "last": F.col("seq") == F.max("seq").over(trip)}
    return calls.join(trips, "trip_id").withColumns(ends).join(stations(feed), "stop_id")


def train_connections(calls: DataFrame) -> DataFrame:
    """Per station and bus route the arrivals and the median wait until the next train.

    Both sides shrink to one row per station and second before they meet, so
    the busiest station costs no more than a day has seconds.
    """
    buses = calls.where("route_category = 'bus' AND NOT first AND arrival IS NOT NULL")
    buses = buses.select("route_id", "trip_id", "seq", "station", F.col("arrival").alias("time")).distinct()
    arrivals = buses.groupBy("station", "route_id", "time").agg(F.count("*").alias("arrivals"))
    trains = calls.where("route_category = 'rail' AND NOT last AND departure IS NOT NULL").selectExpr("station", "departure AS time", "departure AS train")
    moments = arrivals.selectExpr("station", "time", "CAST(NULL AS bigint) AS train").union(trains).groupBy("station", "time").agg(F.max("train").alias("train"))
    station = Window.partitionBy("station")
    next_train = moments.select(
        "station", "time", F.min("train").over(station.orderBy(F.desc("time"))).alias("next"), F.max("train").over(station).alias("last_train")
    ).where("last_train IS NOT NULL")
    waits = arrivals.join(next_train, ["station", "time"]).withColumn("wait", F.col("next") - F.col("time"))
    return waits.groupBy("station", "route_id").agg(
        F.sum("arrivals").alias("arrivals"),
        F.coalesce(F.sum(F.when(F.col("wait").isNull(), F.col("arrivals"))), F.lit(0)).alias("arrivals_without_train"),
        F.percentile("wait", 0.5, F.col("arrivals")).alias("median_wait_seconds"),
    )
