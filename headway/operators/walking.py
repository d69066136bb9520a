"""Which points lie in a polygon or within walking distance of it.

A point is near a polygon if it is inside or close to one of its edges.  The
edges are joined one by one, each in the grid cells that its surroundings
touch, so no outline is copied as a whole and no pair of point and polygon is
tested beyond a cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.operators.cells import NOWHERE
from headway.operators.geo import join_points_within

CELL_SIZE = 1000.0


def _cell(v: Column) -> Column:
    return F.coalesce(F.floor(v / F.lit(CELL_SIZE)).cast("long"), F.lit(NOWHERE))


def _edges(polygons: DataFrame, key: str) -> DataFrame:
    """One row per edge: the key and both ends."""
    rings = polygons.select(key, F.explode(F.flatten(F.col("geometry")["polygons"])).alias("ring"))
    pairs = F.arrays_zip(F.col("ring").alias("a"), F.slice("ring", 2, F.size("ring")).alias("b"))
    ends = rings.select(key, F.explode(pairs).alias("e")).where("e.b IS NOT NULL")
    return ends.select(key, *[F.col(f"e.{end}.{axis}").alias(f"{end}{axis}") for end in "ab" for axis in "xy"])


def _squared_distance() -> Column:
    """From the point (x, y) to the nearest place on the edge (ax, ay) - (bx, by)."""
    x, y, ax, ay = (F.col(c) for c in ("x", "y", "ax", "ay"))
    dx, dy = F.col("bx") - ax, F.col("by") - ay
    length = dx * dx + dy * dy
    along = F.when(length > 0, ((x - ax) * dx + (y - ay) * dy) / F.when(length > 0, length)).otherwise(0.0)
    along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.pow(x - ax - along * dx, 2) + F.pow(y - ay - along * dy, 2)


def points_near(points: DataFrame, polygons: DataFrame, reach: float, point_key: str, polygon_key: str) -> DataFrame:
    """Distinct (polygon key, point key) of points in a polygon or at most ``reach`` from it.

    ``points`` has ``x`` and ``y``, ``polygons`` a decoded ``geometry``, both
    in metres.  All parts of a polygon belong to it and holes don't; points
    without coordinates are near nothing.
    """
    spots = points.select(point_key, "x", "y").distinct()
    inside = join_points_within(spots, polygons.select(polygon_key, "geometry")).select(polygon_key, point_key)
    span = lambda a, b: F.sequence(_cell(F.least(a, b) - reach), _cell(F.greatest(a, b) + reach))
    edges = (
        _edges(polygons, polygon_key)
        .withColumn("cell_x", F.explode(span("ax", "bx")))
        .withColumn("cell_y", F.explode(span("ay", "by")))
    )
    placed = spots.withColumns({"cell_x": _cell(F.col("x")), "cell_y": _cell(F.col("y"))})
    close = placed.join(edges, ["cell_x", "cell_y"]).where(_squared_distance() <= reach * reach).select(polygon_key, point_key)
    return inside.union(close).distinct()
