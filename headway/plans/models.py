"""The pipeline's relations, built lazily from raw tables.

:class:`Models` wires the operators into the dependency graph of the
service-level build.  Each property is a lazy DataFrame; nothing runs until
an action or a write, and Catalyst sees each query as one plan (so a shared
subplan such as the stop totals is planned once and its exchange reused).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from headway.operators import geo, staging
from headway.operators import service as svc
from headway.sources.tables import Feed, read_feed, read_zones


class Models:
    """Staged, intermediate and mart relations of one feed and boundary layer."""

    def __init__(self, feed: Feed, zones_raw: DataFrame | None = None, cell_size: float = geo.DEFAULT_CELL_SIZE):
        self.feed = feed
        self.zones_raw = zones_raw
        self.cell_size = cell_size

    @classmethod
    def from_dir(cls, spark: SparkSession, base: str, with_zones: bool = True, **kwargs) -> "Models":
        zones = read_zones(spark, base) if with_zones else None
        return cls(read_feed(spark, base), zones, **kwargs)

    # Staging
    @cached_property
    def stg_stops(self) -> DataFrame:
        return staging.clean_stops(self.feed.stops)

    @cached_property
    def stg_stop_times(self) -> DataFrame:
        return staging.clean_stop_times(self.feed.stop_times)

    @cached_property
    def stg_trips(self) -> DataFrame:
        return staging.clean_trips(self.feed.trips)

    @cached_property
    def stg_routes(self) -> DataFrame:
        return staging.classify_routes(self.feed.routes)

    @cached_property
    def active_dates(self) -> DataFrame:
        return staging.active_service_dates(self.feed.calendar_dates)

    @cached_property
    def stg_calendar(self) -> DataFrame:
        return svc.service_calendar(self.active_dates)

    @cached_property
    def stg_zones(self) -> DataFrame:
        if self.zones_raw is None:
            raise ValueError("no boundary layer was given")
        return geo.clean_zones(self.zones_raw)

    # Intermediate
    @cached_property
    def stop_zone(self) -> DataFrame:
        return geo.assign_stops_to_zones(self.stg_stops, self.stg_zones, cell_size=self.cell_size)

    # Marts
    @cached_property
    def events(self) -> DataFrame:
        return svc.departure_events(
            self.stg_stop_times, self.stg_trips, self.stg_calendar, self.stg_routes
        )

    @cached_property
    def facts(self) -> DataFrame:
        return svc.departure_facts(self.events)

    @cached_property
    def by_stop(self) -> DataFrame:
        return svc.service_level_by_stop(self.facts, self.stg_stops)

    def by_zone(self, keys=svc.ZONE_KEYS, count_name: str = "stops_in_buurt") -> DataFrame:
        return svc.service_level_by_zone(self.by_stop, self.stop_zone, keys, count_name)

    @cached_property
    def by_buurt(self) -> DataFrame:
        return self.by_zone()
