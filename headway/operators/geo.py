"""Geometry jobs over whole tables: reprojection, WKB codecs, point in polygon.

Points are two double columns.  Polygons use the nested layout of
:mod:`headway.functions.wkb` (parts -> rings -> vertices).  Reprojection and
the containment test are built-in expressions (arithmetic and higher-order
array functions), so they run in the JVM; only WKB decoding and encoding, which
need byte-level work, and the grid over polygons run in Python tasks over Arrow
batches, once per polygon.

The spatial join is keyed by a square grid (:mod:`headway.operators.cells`):
each point falls in exactly one cell, and an equi-join on the cell replaces a
nested-loop theta join.  A point therefore meets each polygon at most once, and
is tested only against the edges in its cell.  Neither side needs to be
broadcast; crowded cells are cut up before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions import wkb
from headway.functions.parse import strict_int
from headway.functions.rd import RD_NEW, WGS84, check_transform, rd_xy
from headway.operators.cells import crowded_cells, place_points, polygon_cells, within_parts

DEFAULT_CELL_SIZE = 2000.0  # grid cell side in RD metres
ZONE_KEYS = ("buurtcode", "buurtnaam", "wijkcode", "gemeentecode", "gemeentenaam")


# Reprojection

def reproject_points(
    df: DataFrame, lon: str = "stop_longitude", lat: str = "stop_latitude", x: str = "x", y: str = "y"
) -> DataFrame:
    """Add RD ``x``/``y`` columns for WGS84 ``lon``/``lat`` columns (longitude first)."""
    rx, ry = rd_xy(F.col(lon).cast("double"), F.col(lat).cast("double"))
    return df.withColumns({x: rx, y: ry})


def _map_vertices(geometry: Column, fn) -> Column:
    return F.transform(geometry, lambda part: F.transform(part, lambda ring: F.transform(ring, fn)))


def reproject_boundaries(df: DataFrame, column: str = "geometry", target_srid: int = RD_NEW) -> DataFrame:
    """Convert every polygon vertex from WGS84 to RD; edges stay straight lines.

    The geometry must be labelled EPSG:4326; other pairs are refused.
    """
    check_transform(WGS84, target_srid)
    g = F.col(column)

    def vertex(v: Column) -> Column:
        x, y = rd_xy(v["x"], v["y"])
        return F.struct(x.alias("x"), y.alias("y"))

    srid_ok = F.when(
        g["srid"] == F.lit(WGS84), F.lit(target_srid)
    ).otherwise(F.raise_error(F.lit(f"reproject_boundaries expects EPSG:{WGS84} geometry")))
    new = F.when(
        g.isNotNull(),
        F.struct(
            srid_ok.cast("int").alias("srid"),
            g["multi"].alias("multi"),
            _map_vertices(g["polygons"], vertex).alias("polygons"),
        ),
    )
    return df.withColumn(column, new)


# WKB codecs

def decode_boundaries(df: DataFrame, column: str = "geometry", srid: int = RD_NEW) -> DataFrame:
    """Decode a WKB column into the nested geometry layout, labelled ``srid``.

    No vertex moves.  Runs once per polygon in Python tasks over Arrow batches,
    so filter the table before calling this (filters do not pass through).
    """
    schema = T.StructType(
        [
            T.StructField(f.name, wkb.GEOMETRY_TYPE, True) if f.name == column else f
            for f in df.schema.fields
        ]
    )
    index = df.columns.index(column)

    def decode(batches):
        for batch in batches:
            cols = list(batch.columns)
            cols[index] = wkb.decode_wkb_column(cols[index], srid)
            yield pa.RecordBatch.from_arrays(cols, names=batch.schema.names)

    return df.mapInArrow(decode, schema)


def decode_wkt_polygons(df: DataFrame, column: str = "geometry", srid: int = WGS84) -> DataFrame:
    """Parse ``POLYGON((x y, ...), ...)`` / ``MULTIPOLYGON`` text with built-in functions."""
    text = F.upper(F.trim(F.col(column)))
    multi = text.startswith("MULTIPOLYGON")
    body = F.regexp_replace(text, r"^(MULTI)?POLYGON\s*", "")
    # Parts are separated by ")), ((", rings by "), (".
    parts = F.split(F.regexp_replace(body, r"^\(\(\(|\)\)\)$|^\(\(|\)\)$", ""), r"\)\)\s*,\s*\(\(")

    def ring(r: Column) -> Column:
        return F.transform(
            F.split(F.trim(r), r"\s*,\s*"),
            lambda pt: F.struct(
                F.split(F.trim(pt), r"\s+")[0].cast("double").alias("x"),
                F.split(F.trim(pt), r"\s+")[1].cast("double").alias("y"),
            ),
        )

    polygons = F.transform(parts, lambda p: F.transform(F.split(p, r"\)\s*,\s*\("), ring))
    geometry = F.when(
        F.col(column).isNotNull(),
        F.struct(F.lit(srid).alias("srid"), multi.alias("multi"), polygons.alias("polygons")),
    )
    return df.withColumn(column, geometry)


def export_boundaries(df: DataFrame, column: str = "geometry") -> DataFrame:
    """Encode the nested geometry column as little-endian WKB bytes."""
    schema = T.StructType(
        [T.StructField(f.name, T.BinaryType(), True) if f.name == column else f for f in df.schema.fields]
    )
    index = df.columns.index(column)

    def encode(batches):
        for batch in batches:
            cols = list(batch.columns)
            cols[index] = wkb.encode_geometry_column(cols[index])
            yield pa.RecordBatch.from_arrays(cols, names=batch.schema.names)

    return df.mapInArrow(encode, schema)


def geometry_vertices(df: DataFrame, keys: Sequence[str], column: str = "geometry") -> DataFrame:
    """One row per stored vertex with 1-based part, ring and vertex indexes."""
    return (
        df.select(*keys, F.posexplode(F.col(column)["polygons"]).alias("part_pos", "part"))
        .select(*keys, "part_pos", F.posexplode("part").alias("ring_pos", "ring"))
        .select(*keys, "part_pos", "ring_pos", F.posexplode("ring").alias("vertex_pos", "v"))
        .select(
            *keys,
            (F.col("part_pos") + 1).cast("int").alias("part_index"),
            (F.col("ring_pos") + 1).cast("int").alias("ring_index"),
            (F.col("vertex_pos") + 1).cast("int").alias("vertex_index"),
            F.col("v")["x"].alias("x"),
            F.col("v")["y"].alias("y"),
        )
    )


def geometry_counts(column: str = "geometry") -> dict[str, Column]:
    """Part, ring and vertex counts of a nested geometry column (null for null)."""
    polys = F.col(column)["polygons"]
    return {
        # size() of a null array is -1 unless ANSI mode is on; keep it null.
        "part_count": F.when(polys.isNotNull(), F.size(polys)).cast("int"),
        "ring_count": F.aggregate(polys, F.lit(0), lambda acc, p: acc + F.size(p)).cast("int"),
        "vertex_count": F.aggregate(
            polys,
            F.lit(0),
            lambda acc, p: acc + F.aggregate(p, F.lit(0), lambda a2, r: a2 + F.size(r)),
        ).cast("int"),
    }


def meets_box(geometry: Column, box: tuple[float, float, float, float]) -> Column:
    """Whether the bounds of a decoded geometry, over all its parts, meet a box (min x, min y, max x, max y), edges included."""
    vertices = F.flatten(F.flatten(geometry["polygons"]))
    xs, ys = F.transform(vertices, lambda v: v["x"]), F.transform(vertices, lambda v: v["y"])
    return (F.array_min(xs) <= box[2]) & (F.array_max(xs) >= box[0]) & (F.array_min(ys) <= box[3]) & (F.array_max(ys) >= box[1])


def square_rings(lon: Column, lat: Column, half_width: float) -> Column:
    """A closed WGS84 square ring: lower-left, lower-right, upper-right, upper-left, lower-left."""
    h = F.lit(half_width)
    corners = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
    return F.array(
        *[
            F.struct((lon + h * F.lit(float(sx))).alias("x"), (lat + h * F.lit(float(sy))).alias("y"))
            for sx, sy in corners
        ]
    )


def square_zones(
    centres: DataFrame,
    half_width: float = 0.003,
    lon: str = "center_lon",
    lat: str = "center_lat",
    keys: Sequence[str] = ZONE_KEYS,
    population: str = "aantal_inwoners",
) -> DataFrame:
    """Square test zones around centre points, stored like a real boundary layer.

    One row per centre: the zone keys, population as an integer, and a WKB
    Polygon in RD of the square ``lon +/- half_width``, ``lat +/- half_width``
    whose vertices are converted from WGS84 one by one.
    """
    lon_c = F.col(lon).cast("double")
    lat_c = F.col(lat).cast("double")
    wgs = centres.select(
        *keys,
        strict_int(F.col(population).cast("string"), population).alias("aantal_inwoners"),
        F.struct(
            F.lit(WGS84).alias("srid"),
            F.lit(False).alias("multi"),
            F.array(F.array(square_rings(lon_c, lat_c, half_width))).alias("polygons"),
        ).alias("geometry"),
    )
    return export_boundaries(reproject_boundaries(wgs, "geometry"), "geometry")


# Zones

def clean_zones(zones_raw: DataFrame, srid: int = RD_NEW, keys: Sequence[str] = ZONE_KEYS) -> DataFrame:
    """Populated neighbourhoods with decoded geometry.

    Keeps population >= 0, which removes the -99997 marker of water and
    abroad as well as null, then decodes the WKB (filtering first, so the
    decoder only sees kept rows).
    """
    kept = zones_raw.filter(F.col("aantal_inwoners") >= 0).select(*keys, "aantal_inwoners", "geometry")
    return decode_boundaries(kept, "geometry", srid)


# Point in polygon

def join_points_within(
    points: DataFrame,
    polygons: DataFrame,
    cell_size: float = DEFAULT_CELL_SIZE,
    x: str = "x",
    y: str = "y",
    column: str = "geometry",
) -> DataFrame:
    """One row per point row and polygon row whose interior holds the point.

    ``points`` has RD ``x``/``y`` columns (rows with a null drop out);
    ``polygons`` has a nested geometry column.  Any part counts; points on an
    edge or vertex, or in a hole, are outside.  Output: the point's columns
    followed by the polygon's other columns.  Equal to testing every point
    against every polygon, at any cell size.
    """
    if cell_size <= 0:
        raise ValueError("cell_size must be positive")
    crowded = crowded_cells(points, cell_size, x, y)
    cells = polygon_cells(polygons, cell_size, crowded, column)
    joined = place_points(points, cell_size, crowded, x, y).join(cells, ["cell_x", "cell_y", "cell_part"], "inner")
    polygon_cols = [c for c in polygons.columns if c != column]
    return joined.filter(within_parts(F.col(x), F.col(y))).select(*points.columns, *[c for c in polygon_cols if c not in points.columns])


def assign_stops_to_zones(
    stops: DataFrame, zones: DataFrame, cell_size: float = DEFAULT_CELL_SIZE, keys: Sequence[str] = ZONE_KEYS
) -> DataFrame:
    """Boarding stops with the keys of each zone that strictly contains them.

    ``stops`` is the typed boarding-stop table; ``zones`` the cleaned zone
    table (RD geometry).  Points are reprojected, not polygons, because they
    are the cheaper side.  Unmatched stops drop out; a stop in two
    overlapping zones appears twice.  Zones must be labelled EPSG:28992.
    """
    checked = zones.withColumn(
        "geometry",
        F.when(
            F.col("geometry").isNull() | (F.col("geometry")["srid"] == F.lit(RD_NEW)), F.col("geometry")
        ).otherwise(F.raise_error(F.lit(f"zones must be in EPSG:{RD_NEW}"))),
    )
    points = reproject_points(stops.select("stop_id", "stop_name", "stop_longitude", "stop_latitude"))
    pairs = join_points_within(
        points.select("stop_id", "stop_name", "x", "y"),
        checked.select(*keys, "geometry"),
        cell_size,
    )
    return pairs.select("stop_id", "stop_name", *keys)
