"""Well-known-binary polygons to and from Arrow columns.

These helpers run inside Spark tasks (``mapInArrow``): each batch of WKB
values is decoded into the nested geometry layout used by the DataFrame
operators, or encoded back.  Only what boundary layers hold is supported:
Polygon and MultiPolygon in 2-D, either byte order, with null and empty
values.  Any other geometry type raises.

Geometry layout (a Spark struct)::

    srid     int
    multi    boolean                      (MultiPolygon rather than Polygon)
    polygons array<array<array<struct<x: double, y: double>>>>
             parts  -> rings (exterior first, then holes) -> vertices
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING_TYPE = T.ArrayType(POINT_TYPE)
PART_TYPE = T.ArrayType(RING_TYPE)
GEOMETRY_TYPE = T.StructType(
    [
        T.StructField("srid", T.IntegerType()),
        T.StructField("multi", T.BooleanType()),
        T.StructField("polygons", T.ArrayType(PART_TYPE)),
    ]
)

_WKB_POLYGON = 3
_WKB_MULTIPOLYGON = 6
_EWKB_SRID_FLAG = 0x20000000
_EWKB_ZM_FLAGS = 0x80000000 | 0x40000000

_ARROW_POINT = pa.struct([pa.field("x", pa.float64()), pa.field("y", pa.float64())])
_ARROW_RING = pa.list_(pa.field("element", _ARROW_POINT))
_ARROW_PART = pa.list_(pa.field("element", _ARROW_RING))
_ARROW_POLYGONS = pa.list_(pa.field("element", _ARROW_PART))


class _Reader:
    """Cursor over one WKB value."""

    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0

    def header(self) -> tuple[str, int]:
        order = self.buf[self.pos]
        if order not in (0, 1):
            raise ValueError(f"bad WKB byte-order mark {order}")
        endian = "<" if order == 1 else ">"
        (code,) = struct.unpack_from(endian + "I", self.buf, self.pos + 1)
        self.pos += 5
        if code & _EWKB_ZM_FLAGS:
            raise ValueError("only 2-D polygons are supported")
        if code & _EWKB_SRID_FLAG:
            self.pos += 4
            code &= ~_EWKB_SRID_FLAG
        if code > 1000:
            raise ValueError(f"unsupported WKB geometry type {code}; only 2-D polygons")
        return endian, code

    def count(self, endian: str) -> int:
        (n,) = struct.unpack_from(endian + "I", self.buf, self.pos)
        self.pos += 4
        return n

    def polygon(self, endian: str, rings_out: list, ring_sizes: list) -> int:
        n_rings = self.count(endian)
        for _ in range(n_rings):
            n_points = self.count(endian)
            coords = np.frombuffer(self.buf, dtype=endian + "f8", count=2 * n_points, offset=self.pos)
            self.pos += 16 * n_points
            rings_out.append(coords)
            ring_sizes.append(n_points)
        return n_rings


def decode_wkb_column(values: pa.Array, srid: int) -> pa.StructArray:
    """Decode an Arrow binary column of WKB into the nested geometry layout."""
    coords: list[np.ndarray] = []
    ring_sizes: list[int] = []
    rings_per_part: list[int] = []
    parts_per_geom: list[int] = []
    multi: list[bool] = []
    valid: list[bool] = []
    for value in values.to_pylist():
        if value is None:
            valid.append(False)
            parts_per_geom.append(0)
            multi.append(False)
            continue
        reader = _Reader(value)
        endian, code = reader.header()
        if code == _WKB_POLYGON:
            rings_per_part.append(reader.polygon(endian, coords, ring_sizes))
            parts_per_geom.append(1)
            multi.append(False)
        elif code == _WKB_MULTIPOLYGON:
            n_parts = reader.count(endian)
            for _ in range(n_parts):
                part_endian, part_code = reader.header()
                if part_code != _WKB_POLYGON:
                    raise ValueError(f"MultiPolygon member of WKB type {part_code}")
                rings_per_part.append(reader.polygon(part_endian, coords, ring_sizes))
            parts_per_geom.append(n_parts)
            multi.append(True)
        else:
            raise ValueError(f"unsupported WKB geometry type {code}; expected Polygon or MultiPolygon")
        valid.append(True)

    flat = (
        np.concatenate([c.astype(np.float64, copy=False) for c in coords])
        if coords
        else np.empty(0, dtype=np.float64)
    )
    xy = flat.reshape(-1, 2)
    points = pa.StructArray.from_arrays(
        [pa.array(xy[:, 0], pa.float64()), pa.array(xy[:, 1], pa.float64())], fields=list(_ARROW_POINT)
    )

    def offsets(sizes: list[int]) -> pa.Array:
        out = np.zeros(len(sizes) + 1, dtype=np.int32)
        np.cumsum(sizes, out=out[1:])
        return pa.array(out, pa.int32())

    rings = pa.ListArray.from_arrays(offsets(ring_sizes), points, type=_ARROW_RING)
    parts = pa.ListArray.from_arrays(offsets(rings_per_part), rings, type=_ARROW_PART)
    mask = pa.array([not v for v in valid], pa.bool_())
    polygons = pa.ListArray.from_arrays(offsets(parts_per_geom), parts, type=_ARROW_POLYGONS, mask=mask)
    srids = pa.array([srid if v else None for v in valid], pa.int32())
    multis = pa.array([m if v else None for m, v in zip(multi, valid)], pa.bool_())
    return pa.StructArray.from_arrays(
        [srids, multis, polygons],
        fields=[pa.field("srid", pa.int32()), pa.field("multi", pa.bool_()), pa.field("polygons", _ARROW_POLYGONS)],
        mask=mask,
    )


def encode_geometry_column(values: pa.StructArray) -> pa.Array:
    """Encode an Arrow column of nested geometries as a little-endian binary WKB column.

    Vertices go from Arrow's buffers to the output as they lie in memory, one
    slice per ring.
    """
    polygons = values.field("polygons")
    parts, rings = polygons.values, polygons.values.values
    points = np.stack([rings.values.field(axis).to_numpy(zero_copy_only=False) for axis in "xy"], axis=1).astype("<f8").tobytes()

    def spans(lists: pa.ListArray) -> list[tuple[int, int]]:
        at = lists.offsets.to_pylist()
        return list(zip(at[:-1], at[1:], strict=True))

    ring_bytes = [struct.pack("<I", b - a) + points[16 * a : 16 * b] for a, b in spans(rings)]
    part_bytes = [struct.pack("<BII", 1, _WKB_POLYGON, b - a) + b"".join(ring_bytes[a:b]) for a, b in spans(parts)]
    present = pc.and_(values.is_valid(), polygons.is_valid()).to_pylist()
    encoded = [
        None if not here else part_bytes[a] if b - a == 1 and not multi
        else struct.pack("<BII", 1, _WKB_MULTIPOLYGON, b - a) + b"".join(part_bytes[a:b])
        for here, multi, (a, b) in zip(present, values.field("multi").to_pylist(), spans(polygons), strict=True)
    ]
    return pa.array(encoded, pa.binary())
