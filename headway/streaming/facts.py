"""Departure facts kept current while calls arrive as a stream.

Calls stream in (any order, any batch sizes); trips, routes and the service
calendar are static reference tables, joined once into a per-trip table that
is stored before the stream starts.  Streaming state holds a call count per
fact key and route; each micro-batch upserts the changed counts into a stored
per-route table, which readers sum up to the fact table.  After the whole input
has arrived it equals the batch ``departure_facts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.rates import from_hundredths, to_hundredths
from headway.operators import service as svc
from headway.operators import staging
from headway.sources.store import ChangeLog, TableStore
from headway.sources.tables import read_feed
from headway.streaming.common import run_to_completion, stream_table

ROUTE_KEYS = (*svc.FACT_KEYS, "route_id")


def facts_from_route_counts(per_route: DataFrame) -> DataFrame:
    """The fact table from call counts per fact key and route."""
    facts = per_route.groupBy(*svc.FACT_KEYS).agg(
        F.sum("calls").alias("departures_per_service_day"),
        F.count("route_id").alias("distinct_routes"),
    )
    return facts.select(
        *svc.FACT_KEYS,
        "departures_per_service_day",
        "distinct_routes",
        from_hundredths(F.col("departures_per_service_day") * to_hundredths(F.col("days_per_week"))).alias(
            "departures_per_week"
        ),
    )


def _route_counts(store: TableStore) -> ChangeLog:
    return ChangeLog(store, "route_counts", ROUTE_KEYS)


def stored_facts(store: TableStore) -> DataFrame:
    """The fact table as the stream has left it."""
    return facts_from_route_counts(_route_counts(store).read())


def start_departure_facts(
    calls_raw_stream: DataFrame, trips_per_service: DataFrame, store: TableStore, checkpoint: str
):
    """Start the streaming query; returns the running StreamingQuery.

    A micro-batch writes only the counts that it changed.
    """
    calls = staging.clean_stop_times(calls_raw_stream).select("trip_id", "stop_id")
    events = calls.join(trips_per_service, "trip_id", "inner")
    counts = events.groupBy(*ROUTE_KEYS).agg(F.count(F.lit(1)).alias("calls"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _route_counts(store).apply(batch)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_departure_facts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the calls of the feed under ``base`` into the weighted fact table."""
    store = TableStore.for_job(spark, "stream_departure_facts", scope=base)
    feed = read_feed(spark, base)
    calendar = svc.service_calendar(staging.active_service_dates(feed.calendar_dates))
    per_trip = svc.trip_services(staging.clean_trips(feed.trips), calendar, staging.classify_routes(feed.routes))
    # Stored bucketed by trip_id: each micro-batch then shuffles only its own
    # calls to meet the trips, instead of re-shuffling the whole trip table.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_trip = store.write_bucketed_table(
        "trip_services",
        per_trip.select("trip_id", "route_id", "service_id", "route_category", "days_per_week"),
        ["trip_id"],
        buckets,
    )
    query = start_departure_facts(stream_table(spark, base, "stop_times"), per_trip, store, store.path("_checkpoint"))
    run_to_completion(query)
    if not store.exists("route_counts"):
        empty = spark.createDataFrame(
            [], "stop_id string, service_id string, route_category string, days_per_week double, "
            "route_id string, calls long"
        )
        return facts_from_route_counts(empty)
    return stored_facts(store)
