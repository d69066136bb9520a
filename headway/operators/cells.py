"""A grid over polygons, so that a point is tested against the edges nearby only.

The plane is cut into square cells.  For each polygon part, a cell holds the
edges that touch it and whether the cell's reference point lies inside; cells
without edges are kept only if they are inside.  A point in the same cell is
inside too if a path to it from the reference point, first up or down and then
sideways, crosses an even number of edges.  No outline is copied as a whole,
however many cells it covers.

Cells in which very many points lie are cut into smaller ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Place of the reference point in its cell, off any place where surveyors put corners.
REFERENCE = (0.6180339887498949, 0.4142135623730951)
#: Edges this close to a cell, in metres, count as touching it.
NEAR = 1e-6
#: A cell with more points than this is cut up, if it is among the MOST_CROWDED with most points.
CROWD = 100_000
MOST_CROWDED = 1000
MOST_SPLITS = 64
NOWHERE = -(1 << 62)

_EDGES = pa.list_(pa.struct([(name, pa.float64()) for name in ("ax", "ay", "bx", "by")]))
_PARTS = pa.list_(pa.struct([("inside", pa.bool_()), ("edges", _EDGES)]))
_KEYS = [("cell_x", pa.int64()), ("cell_y", pa.int64()), ("cell_part", pa.int64()), ("ref_x", pa.float64()), ("ref_y", pa.float64())]
_COLUMNS = (
    "cell_x long, cell_y long, cell_part long, ref_x double, ref_y double,"
    " parts array<struct<inside: boolean, edges: array<struct<ax: double, ay: double, bx: double, by: double>>>>"
)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``counts[i]`` entries: i, and a number from 0 on."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)


def _grid(edges: np.ndarray, x0: float, y0: float, size: float, nx: int, ny: int) -> tuple[np.ndarray, ...]:
    """Cells of a grid of ``nx`` by ``ny`` from (x0, y0) on that a part (rows ax, ay, bx, by) touches or fills.

    Returns the cells (row * nx + column), whether their reference points are
    inside, the number of edges of each, and the edges in that order.
    """
    ax, ay, bx, by = edges.T
    ref_x, ref_y = (start + (np.arange(n) + part) * size for start, n, part in ((x0, nx, REFERENCE[0]), (y0, ny, REFERENCE[1])))
    # an edge turns round all reference points to the left of where it crosses their row
    low = np.searchsorted(ref_y, np.minimum(ay, by))
    which, row = _spread(np.searchsorted(ref_y, np.maximum(ay, by)) - low)
    row += low[which]
    crossing = ax[which] + (ref_y[row] - ay[which]) * (bx - ax)[which] / (by - ay)[which]
    left = np.searchsorted(ref_x, crossing)
    turns = np.zeros((ny, nx + 1), np.int64)
    np.add.at(turns, (row, left), 1)
    inside = (turns[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:] % 2 == 1).ravel()

    def span(low: np.ndarray, high: np.ndarray, start: float, n: int) -> tuple[np.ndarray, np.ndarray]:
        first = np.floor((low - NEAR - start) / size).astype(np.int64).clip(0, n)
        return first, (np.floor((high + NEAR - start) / size).astype(np.int64) + 1).clip(0, n) - first

    first, count = span(np.minimum(ax, bx), np.maximum(ax, bx), x0, nx)
    which, column = _spread(count.clip(0))
    column += first[which]
    # heights at which the edge enters and leaves the column
    ax, ay, bx, by = edges[which].T
    with np.errstate(divide="ignore", invalid="ignore"):
        ends = [ay + np.clip((x0 + (column + side) * size - ax) / (bx - ax), 0, 1) * (by - ay) for side in (0, 1)]
    upright = np.abs(bx - ax) <= NEAR
    ends = [np.where(upright, other, end) for end, other in zip(ends, (ay, by), strict=True)]
    first, count = span(np.minimum(*ends), np.maximum(*ends), y0, ny)
    again, row = _spread(count.clip(0))
    cell = (row + first[again]) * nx + column[again]
    order = np.argsort(cell, kind="stable")
    cells = np.union1d(cell, np.flatnonzero(inside))
    counts = np.searchsorted(cell[order], cells, "right") - np.searchsorted(cell[order], cells)
    return cells, inside[cells], counts, edges[which[again][order]]


def _cells_of_part(edges: np.ndarray, size: float, crowded: dict[tuple[int, int], int]) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys as in _KEYS, insides, edge counts and edges of a part's cells."""
    low, high = np.floor(edges.reshape(-1, 2).min(axis=0) / size).astype(np.int64), np.floor(edges.reshape(-1, 2).max(axis=0) / size).astype(np.int64)
    nx, ny = (high - low + 1).tolist()

    def keyed(x: int, y: int, splits: int, nx: int, ny: int) -> tuple[np.ndarray, ...]:
        part = size / splits
        cells, inside, counts, held = _grid(edges, x * size, y * size, part, nx, ny)
        column, row = cells % nx, cells // nx
        refs = x * size + (column + REFERENCE[0]) * part, y * size + (row + REFERENCE[1]) * part
        places = (x + column, y + row, np.zeros_like(cells)) if splits == 1 else (np.full_like(cells, x), np.full_like(cells, y), 1 + cells)
        return np.stack(places, axis=1), np.stack(refs, axis=1), inside, counts, held

    places, refs, inside, counts, held = keyed(*low.tolist(), 1, nx, ny)
    split = np.array([(x, y) in crowded for x, y, _ in places.tolist()], bool) if crowded else np.zeros(len(places), bool)
    yield places[~split], refs[~split], inside[~split], counts[~split], held[np.repeat(~split, counts)]
    for x, y, _ in places[split].tolist():
        n = crowded[x, y]
        yield keyed(x, y, n, n, n)


def _parts(geometry: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and edges of every part of a column of nested polygons."""
    polygons = geometry.field("polygons")
    parts, rings = polygons.values, polygons.values.values
    vertices = np.stack([rings.values.field(c).to_numpy(zero_copy_only=False) for c in "xy"], axis=1)
    ring_ends, part_ends = rings.offsets.to_numpy(), parts.offsets.to_numpy()
    edge = np.ones(len(vertices), bool)
    edge[ring_ends[1:][ring_ends[1:] > 0] - 1] = False  # a ring's last vertex begins no edge
    valid = geometry.is_valid().to_numpy(zero_copy_only=False)
    for row, (first, last) in enumerate(zip(polygons.offsets.to_numpy()[:-1], polygons.offsets.to_numpy()[1:], strict=True)):
        for part in range(first, last) if valid[row] else ():
            begin, end = ring_ends[part_ends[part]], ring_ends[part_ends[part + 1]]
            starts = begin + np.flatnonzero(edge[begin:end])
            if len(starts):
                yield row, np.concatenate((vertices[starts], vertices[starts + 1]), axis=1)


def polygon_cells(polygons: DataFrame, size: float, crowded: dict[tuple[int, int], int] | None = None, column: str = "geometry") -> DataFrame:
    """The cells of every polygon: its other columns, the cell's key and reference point, and ``parts``.

    ``crowded`` says into how many columns and rows a cell is cut.  Nothing is
    shuffled.
    """
    others = [f for f in polygons.schema.fields if f.name != column]
    schema = T.StructType([*others, *T.StructType.fromDDL(_COLUMNS).fields])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *cells) for row, edges in _parts(batch[column]) for cells in _cells_of_part(edges, size, crowded or {})]
            if not found:
                continue
            rows = np.concatenate([np.full(len(places), row) for row, places, *_ in found])
            places, refs, inside, counts, edges = (np.concatenate(x) for x in list(zip(*found, strict=True))[1:])
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
                pa.StructArray.from_arrays([pa.array(c) for c in edges.T], fields=list(_EDGES.value_type)), type=_EDGES,
            )
            # parts of one polygon in the same cell share a row
            order = np.lexsort((*places.T, rows))
            keys = np.column_stack((rows, places))[order]
            first = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
            parts = pa.StructArray.from_arrays([pa.array(inside[order]), lists.take(pa.array(order))], fields=list(_PARTS.value_type))
            kept = order[first]
            values = [*places[kept].T, *refs[kept].T]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[f.name].take(pa.array(rows[kept])) for f in others), *(pa.array(v, kind) for v, (_, kind) in zip(values, _KEYS, strict=True)),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), parts, type=_PARTS),
                ],
                names=schema.names,
            )

    return polygons.select(*[f"`{f.name}`" for f in others], column).mapInArrow(index, schema)


def _cell(v: Column, size: float) -> Column:
    # a default instead of a null test, which Spark would copy into the scan with all that makes up the coordinate
    return F.coalesce(F.floor(v / F.lit(size)).cast("long"), F.lit(NOWHERE))


def crowded_cells(points: DataFrame, size: float, x: str = "x", y: str = "y") -> dict[tuple[int, int], int]:
    """Into how many columns and rows to cut each crowded cell; at most MOST_CROWDED of them.

    Any cell beyond these holds less than a thousandth of all points.
    """
    counts = points.groupBy(_cell(F.col(x), size).alias("cx"), _cell(F.col(y), size).alias("cy")).count().where((F.col("count") > CROWD) & (F.col("cx") != NOWHERE))
    top = counts.orderBy(F.desc("count"), "cx", "cy").limit(MOST_CROWDED).collect()
    return {(row["cx"], row["cy"]): min(MOST_SPLITS, 2 * math.ceil(math.sqrt(row["count"] / CROWD))) for row in top}


def place_points(points: DataFrame, size: float, crowded: dict[tuple[int, int], int], x: str = "x", y: str = "y") -> DataFrame:
    """Add the key of each point's cell."""
    placed = points.withColumns({"cell_x": _cell(F.col(x), size), "cell_y": _cell(F.col(y), size)})
    if not crowded:
        return placed.withColumn("cell_part", F.lit(0).cast("long"))
    table = points.sparkSession.createDataFrame([(*cell, n) for cell, n in crowded.items()], "cell_x long, cell_y long, __splits long")
    within = [F.least(F.greatest(F.floor((F.col(v) - F.col(c) * size) / (size / F.col("__splits"))), F.lit(0)), F.col("__splits") - 1) for v, c in ((x, "cell_x"), (y, "cell_y"))]
    part = F.when(F.col("__splits").isNotNull(), 1 + within[1] * F.col("__splits") + within[0]).otherwise(0)
    return placed.join(F.broadcast(table), ["cell_x", "cell_y"], "left").withColumn("cell_part", part.cast("long")).drop("__splits")


def within_parts(px: Column, py: Column) -> Column:
    """Whether a point lies strictly inside one of the parts in its cell."""
    ref_x, ref_y = F.col("ref_x"), F.col("ref_y")

    def crossings(count: Column, e: Column) -> Column:
        upright = ((e["ax"] > ref_x) != (e["bx"] > ref_x)), e["ay"] + (ref_x - e["ax"]) * (e["by"] - e["ay"]) / F.nullif(e["bx"] - e["ax"], F.lit(0.0))
        level = ((e["ay"] > py) != (e["by"] > py)), e["ax"] + (py - e["ay"]) * (e["bx"] - e["ax"]) / F.nullif(e["by"] - e["ay"], F.lit(0.0))
        first = upright[0] & ((upright[1] > ref_y) != (upright[1] > py))
        second = level[0] & ((level[1] > ref_x) != (level[1] > px))
        return count + F.when(first, 1).otherwise(0) + F.when(second, 1).otherwise(0)

    def touches(e: Column) -> Column:
        straight = (e["bx"] - e["ax"]) * (py - e["ay"]) == (e["by"] - e["ay"]) * (px - e["ax"])
        return straight & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"])) & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))

    def holds(part: Column) -> Column:
        odd = F.aggregate(part["edges"], F.lit(0), crossings) % 2 == 1
        return (odd != part["inside"]) & ~F.exists(part["edges"], touches)

    return F.exists("parts", holds)
