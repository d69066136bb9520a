"""Clipping a feed to a regional box with cascading semi joins.

Stops are filtered by the box; calls are kept when their stop survived; trips
are kept when at least one of their calls survived.  A trip crossing the
box's edge keeps only its inside calls.  Routes and the calendar stay whole.
Semi joins never multiply rows, so a stop id listed twice does not repeat a
call.  Clipping twice gives the same tables as clipping once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from headway.operators.skew import DEFAULT_SALTS, salted_join
from headway.operators.staging import filter_bbox
from headway.sources.tables import Feed


def clipped_stop_times(stop_times_raw: DataFrame, kept_stops: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Raw calls whose stop_id equals a kept stop's id (exact text).

    A single stop can hold a large share of all calls, so the semi join is
    salted (see :mod:`headway.operators.skew`); a semi join never repeats a
    call, so the result is the same.
    """
    keys = kept_stops.select("stop_id").distinct()
    return salted_join(stop_times_raw, keys, ["stop_id"], "left_semi", salts).select(*stop_times_raw.columns)


def clipped_trips(trips_raw: DataFrame, kept_calls: DataFrame) -> DataFrame:
    """Raw trips with at least one kept call."""
    return trips_raw.join(kept_calls.select("trip_id"), "trip_id", "left_semi").select(*trips_raw.columns)


def clip_feed(feed: Feed, bbox: dict[str, float] | None = None) -> Feed:
    """The feed restricted to stops inside ``bbox`` and the calls and trips that use them."""
    stops = filter_bbox(feed.stops, bbox)
    calls = clipped_stop_times(feed.stop_times, stops)
    trips = clipped_trips(feed.trips, calls)
    return replace(feed, stops=stops, stop_times=calls, trips=trips)
