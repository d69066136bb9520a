"""Walking distance to neighbourhoods, against a test of every stop and zone."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.operators import geo
from headway.operators.walking import points_near
from headway.plans import service, spatial
from headway.sources.tables import read_zones


def _near(x, y, polygons, reach):
    """Whether one point is in the polygon or within reach of an edge."""
    for part in polygons:
        crossings = 0
        for ring in part:
            a = np.array([(v["x"], v["y"]) for v in ring])
            p, q = a[:-1], a[1:]
            d = q - p
            t = np.clip(((np.array([x, y]) - p) * d).sum(1) / np.maximum((d * d).sum(1), 1e-300), 0, 1)
            if (((p + t[:, None] * d - [x, y]) ** 2).sum(1) <= reach**2).any():
                return True
            up = (p[:, 1] > y) != (q[:, 1] > y)
            at = p[up, 0] + (y - p[up, 1]) * d[up, 0] / d[up, 1]
            crossings += int((x < at).sum())
        if crossings % 2:
            return True
    return False


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_walking_access_matches_all_pairs(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = {r["fid"]: r for r in spatial.walking_access_by_neighbourhood(spark, base).collect()}
    zones = read_zones(spark, base).where("aantal_inwoners >= 0 AND geometry IS NOT NULL")
    shapes = {r["fid"]: r["geometry"]["polygons"] for r in geo.decode_boundaries(zones.select("fid", "geometry")).collect()}
    points = [r for r in spatial.reproject_stops(spark, base).collect() if r["x"] is not None and r["y"] is not None]
    weekly = {r["stop_id"]: r["departures_per_week"] for r in service.service_level_by_stop(spark, base).collect()}
    assert got.keys() == shapes.keys()
    assert sum(r["stops_near"] for r in got.values()) > 0
    for fid, polygons in shapes.items():
        near = {r["stop_id"] for r in points if _near(r["x"], r["y"], polygons, 400.0)}
        assert got[fid]["stops_near"] == len(near)
        assert got[fid]["departures_per_week"] == pytest.approx(sum(weekly[s] for s in near))


def test_border_hole_and_reach(spark):
    # a square of 4 km with a hole of 2 km: made up for the test
    square = "POLYGON((0 0, 4000 0, 4000 4000, 0 4000, 0 0), (1000 1000, 3000 1000, 3000 3000, 1000 3000, 1000 1000))"
    zone = geo.decode_wkt_polygons(spark.createDataFrame([(1, square)], "fid long, geometry string"))
    points = spark.createDataFrame(
        [("inside", 500.0, 2000.0), ("edge", 0.0, 2000.0), ("at reach", -400.0, 2000.0), ("beyond", -400.5, 2000.0),
         ("deep in hole", 2000.0, 2000.0), ("hole's rim", 1300.0, 2000.0), ("past corner", -300.0, -300.0), ("nowhere", None, 1.0)],
        "stop_id string, x double, y double",
    )
    near = points_near(points, zone, 400.0, "stop_id", "fid").select(F.col("stop_id")).collect()
    assert sorted(r[0] for r in near) == ["at reach", "edge", "hole's rim", "inside"]
