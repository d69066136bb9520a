"""GeoPackage boundary layers read in several partitions."""

from __future__ import annotations

import sqlite3
import struct

from pyspark.sql import functions as F

from headway.operators import geo
from headway.plans.spatial import load_region
from headway.sources.geopackage import scan_boundary_layer, wkb_to_gpkg
from headway.sources.store import TableStore


def _square_wkb(x0, y0, size):
    pts = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]
    return struct.pack("<BII", 1, 3, 1) + struct.pack("<I", len(pts)) + b"".join(struct.pack("<dd", *p) for p in pts)


def _make_gpkg(path, n):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT)")
    con.execute("INSERT INTO gpkg_geometry_columns VALUES ('buurten', 'geom')")
    con.execute("CREATE TABLE buurten (fid INTEGER PRIMARY KEY, buurtcode TEXT, buurtnaam TEXT, "
                "aantal_inwoners MEDIUMINT, water TEXT, geom BLOB, wijkcode TEXT, gemeentecode TEXT, gemeentenaam TEXT)")
    for i in range(n):
        con.execute("INSERT INTO buurten VALUES (?, ?, ?, ?, ?, ?, NULL, NULL, NULL)",
                    (i + 1, f"BU{i:08d}", f"Buurt {i}", -99997 if i % 5 == 0 else 100 * i, "NEE",
                     wkb_to_gpkg(_square_wkb(1000.0 * i, 0.0, 500.0), 28992) if i != 3 else None))
    con.commit()
    con.close()


def test_layer_scan(spark, tmp_path):
    _make_gpkg(str(tmp_path / "a.gpkg"), 25)
    _make_gpkg(str(tmp_path / "b.gpkg"), 5)
    df = scan_boundary_layer(spark, str(tmp_path / "*.gpkg"), "buurten", ["buurtcode", "aantal_inwoners"], 10)
    assert df.columns == ["buurtcode", "aantal_inwoners", "geometry"]
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 30
    assert df.filter(F.col("geometry").isNull()).count() == 2
    decoded = geo.decode_boundaries(df.filter(F.col("buurtcode") == "BU00000002").limit(1)).first()
    assert decoded["geometry"]["polygons"][0][0][1].asDict() == {"x": 2500.0, "y": 0.0}


def test_partitions_follow_the_features_however_wide_the_gaps_between_ids(spark, tmp_path):
    path = str(tmp_path / "a.gpkg")
    _make_gpkg(path, 25)
    con = sqlite3.connect(path)
    con.execute("UPDATE buurten SET fid = -fid * 1000000")
    con.commit()
    con.close()
    df = scan_boundary_layer(spark, path, "buurten", ["fid"], 10)
    assert df.rdd.getNumPartitions() == 3
    assert sorted(r["fid"] for r in df.collect()) == [-i * 1000000 for i in range(25, 0, -1)]


def test_a_box_reads_only_what_its_index_finds(spark, tmp_path):
    path = str(tmp_path / "a.gpkg")
    _make_gpkg(path, 25)
    con = sqlite3.connect(path)
    con.execute("CREATE VIRTUAL TABLE rtree_buurten_geom USING rtree(id, minx, maxx, miny, maxy)")
    con.executemany("INSERT INTO rtree_buurten_geom VALUES (?, ?, ?, ?, ?)", [(i + 1, 1000.0 * i, 1000.0 * i + 500, 0.0, 500.0) for i in range(25) if i != 3])
    con.commit()
    con.close()
    box = (2500.0, 100.0, 6000.0, 200.0)
    df = scan_boundary_layer(spark, path, "buurten", ["fid"], box=box)
    assert sorted(r["fid"] for r in df.collect()) == [3, 5, 6, 7]
    loaded = load_region(spark, path, TableStore(spark, str(tmp_path / "store")), box)
    assert sorted(r["buurtcode"] for r in loaded.collect()) == [f"BU{i:08d}" for i in (2, 4, 5, 6)]
    assert TableStore(spark, str(tmp_path / "store")).read("load_audit").first()["row_count"] == 4
