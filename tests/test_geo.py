"""Reprojection, WKB codecs and the point-in-polygon join."""

from __future__ import annotations

import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.functions import wkb
from headway.operators import cells, geo

CONTROL_POINTS = [
    # place, lon, lat, RD x, RD y
    ("Amersfoort", 5.38720621, 52.15517440, 155000.000, 463000.000),
    ("Amsterdam Westertoren", 4.88352559, 52.37453253, 120700.723, 487525.501),
    ("Groningen Martinitoren", 6.56820053, 53.21938317, 233883.131, 582065.167),
]


def test_control_points(spark):
    df = spark.createDataFrame([(p, lon, lat) for p, lon, lat, _, _ in CONTROL_POINTS], "place string, lon double, lat double")
    got = {r["place"]: (r["x"], r["y"]) for r in geo.reproject_points(df, "lon", "lat").collect()}
    for place, _, _, x, y in CONTROL_POINTS:
        assert got[place][0] == pytest.approx(x, abs=0.01)
        assert got[place][1] == pytest.approx(y, abs=0.01)


def test_null_coordinates_give_null_points(spark):
    df = spark.createDataFrame([("a", None, 52.0)], "id string, lon double, lat double")
    row = geo.reproject_points(df, "lon", "lat").first()
    assert row["x"] is None and row["y"] is None


# Geometry helpers for the tests

def ring(*pts):
    pts = list(pts)
    if pts[0] != pts[-1]:
        pts.append(pts[0])
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def square(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def geometry(*parts, multi=None):
    return {"srid": 28992, "multi": len(parts) > 1 if multi is None else multi, "polygons": [list(p) for p in parts]}


def zones_df(spark, rows):
    return spark.createDataFrame(rows, f"fid long, geometry {wkb.GEOMETRY_TYPE.simpleString()}")


def points_df(spark, pts):
    return spark.createDataFrame([(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(pts)], "pid string, x double, y double")


# An independent brute-force containment test (winding number plus exact on-segment check).

def _on_segment(px, py, a, b):
    cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
    return cross == 0 and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"]) and min(a["y"], b["y"]) <= py <= max(a["y"], b["y"])


def _winding(px, py, r):
    w = 0
    for a, b in zip(r, r[1:]):
        if a["y"] <= py < b["y"] and (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"]) > 0:
            w += 1
        elif b["y"] <= py < a["y"] and (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"]) < 0:
            w -= 1
    return w


def brute_inside(px, py, g):
    for part in g["polygons"]:
        if any(_on_segment(px, py, a, b) for r in part for a, b in zip(r, r[1:])):
            continue
        if sum(1 for r in part if _winding(px, py, r) != 0) % 2 == 1:
            return True
    return False


def brute_pairs(points, zones):
    out = []
    for i, (x, y) in enumerate(points):
        for fid, g in zones:
            if brute_inside(x, y, g):
                out.append((f"p{i}", fid))
    return sorted(out)


def spark_pairs(spark, points, zones, cell_size):
    joined = geo.join_points_within(points_df(spark, points), zones_df(spark, zones), cell_size)
    return sorted((r["pid"], r["fid"]) for r in joined.collect())


EDGE_ZONES = [
    (1, geometry([square(0, 0, 10, 10), square(4, 4, 6, 6)])),  # square with a hole
    (2, geometry([ring((20, 0), (29, 0), (29, 9), (26, 9), (26, 3), (23, 3), (23, 9), (20, 9))])),  # concave U
    (3, geometry([square(40, 0, 50, 10)], [square(60, 0, 70, 10)])),  # two parts
    (4, geometry([square(80, 0, 90, 10)])),
    (5, geometry([square(85, 5, 95, 15)])),  # overlaps zone 4
]


@pytest.mark.parametrize(
    "point,expected",
    [
        ((2, 2), [1]),
        ((5, 5), []),  # in the hole
        ((4, 5), []),  # on the hole's edge
        ((10, 5), []),  # on the outer edge
        ((0, 0), []),  # on a vertex
        ((5, 0), []),  # on a horizontal edge
        ((24.5, 6), []),  # in the concave notch
        ((21, 6), [2]),
        ((24.5, 1), [2]),
        ((65, 5), [3]),  # in the second part
        ((87, 7), [4, 5]),  # in two overlapping zones
        ((100, 100), []),
    ],
)
def test_containment_edge_cases(spark, point, expected):
    got = spark_pairs(spark, [point], EDGE_ZONES, 7.0)
    assert [fid for _, fid in got] == expected
    assert [fid for _, fid in brute_pairs([point], EDGE_ZONES)] == expected


def _star(rng, cx, cy, r, n):
    angles = np.sort(rng.uniform(0, 2 * math.pi, n))
    radii = rng.uniform(0.3 * r, r, n)
    return ring(*[(cx + rr * math.cos(a), cy + rr * math.sin(a)) for a, rr in zip(angles, radii)])


@pytest.mark.parametrize("seed", [1, 2])
def test_join_equals_brute_force_at_any_cell_size(spark, seed):
    rng = np.random.default_rng(seed)
    zones = []
    for fid in range(25):
        cx, cy = rng.uniform(0, 1000, 2)
        outer = _star(rng, cx, cy, rng.uniform(20, 150), int(rng.integers(5, 14)))
        parts = [[outer]]
        if fid % 4 == 0:
            parts[0].append(square(cx - 5, cy - 5, cx + 5, cy + 5))  # a hole near the centre
        if fid % 5 == 0:
            parts.append([_star(rng, cx + 300, cy, 40, 6)])
        zones.append((fid, geometry(*parts)))
    points = [tuple(p) for p in rng.uniform(-50, 1400, (400, 2))]
    points += [(z[1]["polygons"][0][0][0]["x"], z[1]["polygons"][0][0][0]["y"]) for z in zones]  # vertices
    want = brute_pairs(points, zones)
    assert len(want) > 20
    for cell in (3.0, 40.0, 250.0, 5000.0):
        assert spark_pairs(spark, points, zones, cell) == want


def test_crowded_cells_are_cut_up(spark, monkeypatch):
    monkeypatch.setattr(cells, "CROWD", 20)
    rng = np.random.default_rng(5)
    zones = [(i, geometry([_star(rng, 100 + 7 * i, 100 + 5 * i, 60, 9), _star(rng, 100 + 7 * i, 100 + 5 * i, 10, 5)])) for i in range(6)]
    points = [tuple(p) for p in rng.normal(110, 30, (600, 2))] + [(0.0, 0.0), (100.0, 100.0)]
    split = cells.crowded_cells(points_df(spark, points), 100.0)
    assert len(split) >= 3 and max(split.values()) > 4
    placed = cells.place_points(points_df(spark, points), 100.0, split).groupBy("cell_x", "cell_y", "cell_part").count()
    assert placed.agg(F.max("count")).first()[0] < 60
    assert spark_pairs(spark, points, zones, 100.0) == brute_pairs(points, zones)


def test_no_outline_is_copied_whole(spark):
    circle = ring(*[(1000 * math.cos(a), 1000 * math.sin(a)) for a in np.linspace(0, 2 * math.pi, 2000)])
    held = cells.polygon_cells(zones_df(spark, [(1, geometry([circle]))]), 100.0)
    assert held.selectExpr("size(parts[0].edges) AS n").agg(F.max("n"), F.sum("n")).first()[0] < 120
    assert held.where("size(parts[0].edges) = 0 AND parts[0].inside").count() > 200


def test_join_plans_as_an_equi_join(spark):
    joined = geo.join_points_within(points_df(spark, [(1, 1)]), zones_df(spark, EDGE_ZONES), 10.0)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


# WKB

def _wkb_polygon(rings, big_endian=False):
    e = ">" if big_endian else "<"
    out = struct.pack("B", 0 if big_endian else 1) + struct.pack(e + "II", 3, len(rings))
    for r in rings:
        out += struct.pack(e + "I", len(r))
        for x, y in r:
            out += struct.pack(e + "dd", x, y)
    return out


def test_decode_both_byte_orders_and_multipolygons(spark):
    sq = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    hole = [(0.2, 0.2), (0.4, 0.2), (0.4, 0.4), (0.2, 0.2)]
    little = _wkb_polygon([sq, hole])
    big = _wkb_polygon([sq, hole], big_endian=True)
    multi = struct.pack("<BII", 1, 6, 2) + _wkb_polygon([sq]) + _wkb_polygon([hole], big_endian=True)
    empty = struct.pack("<BII", 1, 3, 0)
    df = spark.createDataFrame([(1, little), (2, big), (3, multi), (4, None), (5, empty)], "fid long, geometry binary")
    decoded = {r["fid"]: r["geometry"] for r in geo.decode_boundaries(df).collect()}

    def as_xy(g):
        return [[[(v["x"], v["y"]) for v in r] for r in p] for p in g["polygons"]]

    assert as_xy(decoded[1]) == [[sq, hole]] and decoded[1]["srid"] == 28992 and not decoded[1]["multi"]
    assert as_xy(decoded[2]) == as_xy(decoded[1])
    assert as_xy(decoded[3]) == [[sq], [hole]] and decoded[3]["multi"]
    assert decoded[4] is None
    assert as_xy(decoded[5]) == [[]]


def test_other_geometry_types_fail(spark):
    point = struct.pack("<BIdd", 1, 1, 1.0, 2.0)
    df = spark.createDataFrame([(1, point)], "fid long, geometry binary")
    with pytest.raises(Exception, match="unsupported WKB geometry type"):
        geo.decode_boundaries(df).collect()


def test_encode_then_decode_round_trip(spark):
    rows = [(fid, g) for fid, g in EDGE_ZONES] + [(9, None)]
    df = zones_df(spark, rows)
    encoded = geo.export_boundaries(df)
    back = {r["fid"]: r["geometry"] for r in geo.decode_boundaries(encoded).collect()}
    for fid, g in rows:
        if g is None:
            assert back[fid] is None
        else:
            assert back[fid].asDict(recursive=True) == g
    again = {r["fid"]: r["geometry"] for r in geo.export_boundaries(geo.decode_boundaries(encoded)).collect()}
    first = {r["fid"]: r["geometry"] for r in encoded.collect()}
    assert again == first


def test_square_zones_contain_their_centres(spark):
    centres = spark.createDataFrame(
        [("BU1", "a", "WK1", "GM1", "g", "100", "4.8837", "52.3745"), ("BU2", "b", "WK1", "GM1", "g", "0", "5.1214", "52.0907")],
        "buurtcode string, buurtnaam string, wijkcode string, gemeentecode string, gemeentenaam string, "
        "aantal_inwoners string, center_lon string, center_lat string",
    )
    zones = geo.clean_zones(geo.square_zones(centres))
    pts = geo.reproject_points(centres.select("buurtcode", F.col("center_lon").cast("double").alias("lon"),
                                              F.col("center_lat").cast("double").alias("lat")), "lon", "lat")
    pairs = geo.join_points_within(pts.withColumnRenamed("buurtcode", "centre"), zones)
    assert sorted((r["centre"], r["buurtcode"]) for r in pairs.collect()) == [("BU1", "BU1"), ("BU2", "BU2")]
    ring0 = zones.filter("buurtcode = 'BU1'").first()["geometry"]["polygons"][0][0]
    assert len(ring0) == 5 and ring0[0] == ring0[4]


def test_swapped_axes_match_nothing(spark):
    centres = spark.createDataFrame(
        [("BU1", "a", "WK1", "GM1", "g", "100", "4.8837", "52.3745")],
        "buurtcode string, buurtnaam string, wijkcode string, gemeentecode string, gemeentenaam string, "
        "aantal_inwoners string, center_lon string, center_lat string",
    )
    zones = geo.clean_zones(geo.square_zones(centres))
    stops = spark.createDataFrame([("s", "n", 4.8837, 52.3745)], "stop_id string, stop_name string, stop_latitude double, stop_longitude double")
    assert geo.assign_stops_to_zones(stops, zones).count() == 0


def test_wkt_polygons(spark):
    df = spark.createDataFrame(
        [(1, "POLYGON ((0 0, 1 0, 1 1, 0 0), (0.2 0.2, 0.4 0.2, 0.4 0.4, 0.2 0.2))"),
         (2, "MULTIPOLYGON(((0 0,1 0,1 1,0 0)),((5 5,6 5,6 6,5 5)))"),
         (3, None)],
        "fid long, geometry string",
    )
    got = {r["fid"]: r["geometry"] for r in geo.decode_wkt_polygons(df, srid=28992).collect()}

    def as_xy(g):
        return [[[(v["x"], v["y"]) for v in r] for r in p] for p in g["polygons"]]

    assert as_xy(got[1]) == [[[(0, 0), (1, 0), (1, 1), (0, 0)], [(0.2, 0.2), (0.4, 0.2), (0.4, 0.4), (0.2, 0.2)]]]
    assert not got[1]["multi"] and got[1]["srid"] == 28992
    assert as_xy(got[2]) == [[[(0, 0), (1, 0), (1, 1), (0, 0)]], [[(5, 5), (6, 5), (6, 6), (5, 5)]]]
    assert got[2]["multi"]
    assert got[3] is None


def test_zone_counts_null_geometry(spark):
    df = zones_df(spark, [(1, EDGE_ZONES[2][1]), (2, None)])
    got = {r["fid"]: r for r in df.select("fid", *[c.alias(n) for n, c in geo.geometry_counts().items()]).collect()}
    assert (got[1]["part_count"], got[1]["ring_count"], got[1]["vertex_count"]) == (2, 2, 10)
    assert got[2]["part_count"] is None and got[2]["vertex_count"] is None
