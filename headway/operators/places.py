"""Places: the platforms and opposite kerbs that feeds list as separate stops.

Stops belong together if they share a parent station or lie within a short walk,
directly or through others.  The links are kept few by hubs: all stops of a
station link to the station, and all stops in a grid cell so small that none of
them can be too far apart link to the cell.  Only points of different cells are
compared, and each pair of cells gives one link at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.parse import is_blank
from headway.functions.rates import from_hundredths, to_hundredths
from headway.operators.geo import reproject_points
from headway.operators.skew import salted_join
from headway.sources.store import settle

WALK = 50.0  # metres
EXTENT = "stop_latitude BETWEEN 50.7 AND 53.6 AND stop_longitude BETWEEN 3.3 AND 7.3"


def _hub(kind: str, *names: str) -> Column:
    """Name of a hub; stops are named with another first letter, so none can be equal."""
    return F.concat_ws(" ", F.lit(kind), *names)


def stop_links(stops: DataFrame, walk: float = WALK) -> DataFrame:
    """Links (a, b) that connect exactly the stops of each place, through hubs.

    ``stops`` are typed boarding stops.  Points outside the country's extent
    are taken for errors and link nothing.
    """
    name = F.concat(F.lit("s "), "stop_id").alias("a")
    parents = stops.where(~is_blank(F.col("parent_station_id"))).select(name, _hub("p", "parent_station_id").alias("b"))
    side = 0.7 * walk  # the diagonal is just shorter than the walk
    placed = reproject_points(stops.where(EXTENT)).withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)})
    cells = placed.select(name, _hub("c", "cx", "cy").alias("b"))
    points = settle(placed.select("cx", "cy", "x", "y").distinct())
    reach = math.ceil(walk / side)
    # half of the surrounding cells: the other half finds the same pairs from the other side
    around = [(i, j) for i in range(reach + 1) for j in range(-reach, reach + 1) if (i, j) > (0, 0)]
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in around]))
    moved = points.withColumn("step", steps).select(
        (F.col("cx") + F.col("step.i")).alias("cx"), (F.col("cy") + F.col("step.j")).alias("cy"),
        _hub("c", "cx", "cy").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"),
    )
    close = F.pow(F.col("x") - F.col("ax"), 2) + F.pow(F.col("y") - F.col("ay"), 2) <= walk * walk
    neighbours = moved.join(points, ["cx", "cy"]).where(close).select("a", _hub("c", "cx", "cy").alias("b"))
    return parents.union(cells).union(neighbours).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: string), equal roots within a component.

    Each round hangs the larger neighbours of every node on its smallest one,
    then the smaller ones, which shortens long chains by half or more, until
    every node hangs on the smallest of its component.
    """
    smallest = lambda edges: edges.groupBy("a").agg(F.min("b").alias("low"))
    edges = settle(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = salted_join(both, smallest(both), ["a"]).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = settle(larger.distinct())
        lowest = smallest(larger)
        smaller = salted_join(larger, lowest, ["a"]).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = settle(smaller.union(lowest).distinct())
        if hung.exceptAll(edges).isEmpty() and edges.exceptAll(hung).isEmpty():
            return hung.select(F.col("a").alias("node"), F.col("b").alias("root")).union(hung.select("b", "b").distinct())
        edges = hung


def stop_places(stops: DataFrame, walk: float = WALK) -> DataFrame:
    """(stop_id, place_id) of every distinct boarding stop; a place is named after its smallest stop_id."""
    roots = connected(stop_links(stops, walk)).where("node LIKE 's %'").select(F.expr("substring(node, 3)").alias("stop_id"), "root")
    names = roots.groupBy("root").agg(F.min("stop_id").alias("place_id"))
    placed = salted_join(roots, names, ["root"]).select("stop_id", "place_id")
    return stops.select("stop_id").distinct().join(placed, "stop_id", "left").select("stop_id", F.coalesce("place_id", "stop_id").alias("place_id"))


def service_by_place(places: DataFrame, events: DataFrame) -> DataFrame:
    """Stops, weekly departures and distinct routes of every place, zeros for unserved ones.

    Events shrink to one row per stop and route before they meet the places.
    """
    calls = events.groupBy("stop_id", "route_id", "days_per_week").agg(F.count("*").alias("calls"))
    weekly = calls.groupBy("stop_id", "route_id").agg(F.sum(F.col("calls") * to_hundredths(F.col("days_per_week"))).alias("weekly"))
    served = places.join(weekly, "stop_id").groupBy("place_id", "route_id").agg(F.sum("weekly").alias("weekly"))
    totals = served.groupBy("place_id").agg(F.sum("weekly").alias("weekly"), F.count("route_id").alias("routes"))
    return places.groupBy("place_id").agg(F.count("*").alias("stops")).join(totals, "place_id", "left").select(
        "place_id", "stops", from_hundredths(F.coalesce("weekly", F.lit(0))).alias("departures_per_week"), F.coalesce("routes", F.lit(0)).alias("routes")
    )
