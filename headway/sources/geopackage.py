"""Boundary layers from GeoPackage files, read in parallel on the executors.

A GeoPackage is a SQLite file; each feature table stores its geometry as a
small header (magic ``GP``, flags, SRS id and an optional envelope) followed
by standard WKB.  The ``geopackage`` data source plans one input partition
per file and range of features, reads only the requested columns with the
standard ``sqlite3`` module, and returns the geometry as plain WKB, so the
rest of the pipeline treats it like any other boundary table.  Files must
sit on a filesystem the executors can open.

Options: ``path`` (a glob of files), ``layer`` (the feature table),
``columns`` (comma-separated attributes to keep), ``rows_per_partition`` and
``box`` (min x, min y, max x, max y): if the layer has a spatial index, only
features whose rounded bounds meet the box are read.
"""

from __future__ import annotations

import glob
import sqlite3
import struct
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType, StructField, StructType

SOURCE_NAME = "geopackage"
BATCH_ROWS = 2000
_ARROW = {LongType: pa.int64(), DoubleType: pa.float64(), BinaryType: pa.binary(), StringType: pa.string()}
_ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}


def gpkg_to_wkb(blob: bytes | None) -> bytes | None:
    """Strip the GeoPackage header from a geometry value, leaving its WKB."""
    if blob is None:
        return None
    if blob[:2] != b"GP":
        raise ValueError("not a GeoPackage geometry value")
    flags = blob[3]
    envelope = (flags >> 1) & 0x07
    if envelope not in _ENVELOPE_BYTES:
        raise ValueError(f"bad GeoPackage envelope code {envelope}")
    if flags & 0x10:  # empty geometry
        return None
    return bytes(blob[8 + _ENVELOPE_BYTES[envelope]:])


def wkb_to_gpkg(wkb: bytes | None, srs_id: int) -> bytes | None:
    """Wrap WKB in a GeoPackage header without an envelope."""
    if wkb is None:
        return None
    return b"GP" + bytes([0, 1]) + struct.pack("<i", srs_id) + wkb


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _geometry_column(con: sqlite3.Connection, layer: str) -> str:
    row = con.execute(
        "SELECT column_name FROM gpkg_geometry_columns WHERE lower(table_name) = lower(?)", (layer,)
    ).fetchone()
    if row is None:
        raise ValueError(f"layer {layer!r} has no registered geometry column")
    return row[0]


def _spark_type(declared: str):
    d = (declared or "").upper()
    if "INT" in d:
        return LongType()
    if any(k in d for k in ("REAL", "FLOA", "DOUB")):
        return DoubleType()
    if "BLOB" in d:
        return BinaryType()
    return StringType()


class _Range(InputPartition):
    def __init__(self, path: str, lo: int, hi: int):
        self.path, self.lo, self.hi = path, lo, hi


class _LayerReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType, geometry: str):
        self.options = options
        self.layer = options["layer"]
        self.columns = [f.name for f in schema.fields if f.name != "geometry"]
        self.geometry = geometry
        self.step = int(options.get("rows_per_partition", 50000))
        self.box = [float(v) for v in options["box"].split(",")] if options.get("box") else None
        self.types = [_ARROW[type(f.dataType)] for f in schema.fields if f.name != "geometry"] + [pa.binary()]

    def partitions(self) -> Sequence[InputPartition]:
        return [part for path in sorted(glob.glob(self.options["path"])) for part in self._ranges(path)]

    def _ranges(self, path: str) -> Iterator[_Range]:
        """Ranges of row ids that hold ``step`` features each, however wide the gaps between ids are."""
        with _connect(path) as con:
            lo, last = con.execute(f'SELECT min(rowid), max(rowid) FROM "{self.layer}"').fetchone()
            while lo is not None:
                following = None
                if last - lo >= self.step:
                    query = f'SELECT rowid FROM "{self.layer}" WHERE rowid >= ? ORDER BY rowid LIMIT 1 OFFSET ?'
                    following = con.execute(query, (lo, self.step)).fetchone()
                yield _Range(path, lo, following[0] - 1 if following else last)
                lo = following[0] if following else None

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        cols = ", ".join(f'"{c}"' for c in self.columns + [self.geometry])
        where, values = "rowid BETWEEN ? AND ?", [partition.lo, partition.hi]
        with _connect(partition.path) as con:
            index = f"rtree_{self.layer}_{self.geometry}"
            if self.box and con.execute("SELECT 1 FROM sqlite_master WHERE lower(name) = lower(?)", (index,)).fetchone():
                where += f' AND rowid IN (SELECT id FROM "{index}" WHERE minx <= ? AND maxx >= ? AND miny <= ? AND maxy >= ?)'
                min_x, min_y, max_x, max_y = self.box
                values += [max_x, min_x, max_y, min_y]
            cursor = con.execute(f'SELECT {cols} FROM "{self.layer}" WHERE {where} ORDER BY rowid', values)
            while rows := cursor.fetchmany(BATCH_ROWS):
                columns = [*list(zip(*rows, strict=True))[:-1], [gpkg_to_wkb(row[-1]) for row in rows]]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, self.types, strict=True)], names=[*self.columns, "geometry"])


class GeoPackageSource(DataSource):
    """Spark data source over GeoPackage feature tables (see the module docstring)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def _first(self) -> str:
        files = sorted(glob.glob(self.options["path"]))
        if not files:
            raise FileNotFoundError(f"no GeoPackage matches {self.options['path']}")
        return files[0]

    def schema(self) -> StructType:
        layer = self.options["layer"]
        wanted = [c for c in self.options.get("columns", "").split(",") if c]
        with _connect(self._first()) as con:
            info = {r[1]: r[2] for r in con.execute(f'PRAGMA table_info("{layer}")')}
            geometry = _geometry_column(con, layer)
        columns = wanted or [c for c in info if c != geometry]
        missing = [c for c in columns if c not in info]
        if missing:
            raise ValueError(f"layer {layer!r} has no columns {missing}")
        return StructType([StructField(c, _spark_type(info[c])) for c in columns] + [StructField("geometry", BinaryType())])

    def reader(self, schema: StructType) -> DataSourceReader:
        with _connect(self._first()) as con:
            geometry = _geometry_column(con, self.options["layer"])
        return _LayerReader(self.options, schema, geometry)


def scan_boundary_layer(
    spark: SparkSession, pattern: str, layer: str, columns: Sequence[str], rows_per_partition: int = 50000,
    box: tuple[float, float, float, float] | None = None,
) -> DataFrame:
    """Read ``columns`` and the geometry (as WKB) of one layer of every matching file.

    With ``box`` (min x, min y, max x, max y), features far from it may be
    left out; :func:`headway.operators.geo.meets_box` tells exactly.
    """
    spark.dataSource.register(GeoPackageSource)
    reader = spark.read.format(SOURCE_NAME).option("path", pattern).option("layer", layer).option("columns", ",".join(columns))
    if box:
        reader = reader.option("box", ",".join(map(repr, box)))
    return reader.option("rows_per_partition", str(rows_per_partition)).load()
