"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``similarity`` lie within a distance
epsilon of each other.  Vectors are ordered by the grid cells (of side
epsilon) that they occupy on the leading principal axes, and the order is cut
into intervals.  The join recurses over pairs of interval sequences and skips
a pair as soon as the boxes around both are further apart than epsilon, where the
length of what lies outside the leading axes counts as one more dimension.  What
remains is compared block by block: in single precision with a safe margin
first, and exactly, in double precision, where that leaves a chance.  Each pair
of blocks returns counts of links and a forest that connects them, never
pairs, so a large group of close vectors gives no quadratic output.

Vectors that are null, empty, zero or hold a null, infinite or NaN component
link with nothing, nor do vectors of different length with each other.  Equal
vectors are joined once, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import link_report, linked_rows, settle

SIMILARITY = 0.95
SAMPLE_VALUES = 1 << 22
AXES = 8
INTERVALS = 1024
#: Vectors and values that a block may hold.  Every vector is copied to each block that it is compared with, so few large blocks are best.
BLOCK_ROWS = 16_384
BLOCK_VALUES = 1 << 22
TILE = 1024
#: Single precision is off by less than this, apart from what grows with the vectors' length.
MARGIN = 1e-4


def _matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    """Unit vectors of the rows, padded with zeros to ``length``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(sizes), length))
    out[np.arange(length) < sizes[:, None]] = column.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _order_keys(units: np.ndarray, axes: np.ndarray, side: float, nodes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Positions on the axes with the length of the rest, and sort keys: the grid cells, then the node to split crowded cells."""
    at = units @ axes
    cells = (np.floor(at / side) + (1 << 15)).clip(0, (1 << 16) - 1).astype(">u2")
    rest = np.linalg.norm(units - at @ axes.T, axis=1)
    return np.column_stack((at, rest)), [c.tobytes() + n.tobytes() for c, n in zip(cells, nodes.astype(">i8"), strict=True)]


def _place(axes: np.ndarray, side: float, cuts: list[bytes]) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at, keys = _order_keys(_matrix(batch["vector"], len(axes)), axes, side, batch["node"].to_numpy())
            order = np.searchsorted(np.array(cuts, object), np.array(keys, object), side="right")
            yield pa.record_batch(
                [*(batch[c] for c in ("node", "vector", "copies")), pa.array(order, pa.int64()), pa.array(at.tolist(), pa.list_(pa.float64()))],
                names=["node", "vector", "copies", "interval", "at"],
            )

    return place


def near_intervals(low: np.ndarray, high: np.ndarray, distance: float) -> list[tuple[int, int]]:
    """Pairs (i, j), i <= j, of boxes within ``distance``, by joining halves of the sequence recursively."""
    found = []

    def join(a: int, b: int, c: int, d: int) -> None:
        gap = np.maximum(low[c:d].min(axis=0) - high[a:b].max(axis=0), low[a:b].min(axis=0) - high[c:d].max(axis=0)).clip(0)
        if gap @ gap > distance * distance:
            return
        if b - a == 1 and d - c == 1:
            found.append((a, c))
            return
        m, n = (a + b + 1) // 2, (c + d + 1) // 2
        for x, y in ((a, m), (m, b)):
            for z, w in ((c, n), (n, d)):
                if x < y and z < w and x <= z:
                    join(x, y, z, w)

    if len(low):
        join(0, len(low), 0, len(low))
    return found


def _compare(similarity: float) -> Callable:
    def compare(table: pa.Table) -> pa.Table:
        node, side, copies = (table[c].to_numpy() for c in ("node", "side", "copies"))
        size = pc.list_value_length(table["vector"]).to_numpy()
        units = _matrix(table["vector"], size.max())
        within = table["within"][0].as_py()
        left, right = (np.arange(len(side)),) * 2 if within else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        close = [np.empty((0, 2), np.int64)]
        rough, least = units.astype(np.float32), np.float32(similarity - MARGIN - units.shape[1] * 2.0**-22)
        # tiles that fit into the processor's cache; within a block, those on one side of the diagonal
        for i in range(0, len(left), TILE):
            rows = left[i : i + TILE]
            for j in range(i if within else 0, len(right), TILE):
                columns = right[j : j + TILE]
                near = np.flatnonzero(rough[rows] @ rough[columns].T >= least)
                for k in range(0, len(near), 1 << 16):
                    a, b = np.divmod(near[k : k + (1 << 16)], len(columns))
                    one, two = rows[a], columns[b]
                    sure = np.einsum("ij,ij->i", units[one], units[two]) >= similarity
                    close.append(np.stack((one[sure], two[sure]), axis=1))
        pairs = np.concatenate(close)
        pairs = pairs[(size[pairs[:, 0]] == size[pairs[:, 1]]) & (pairs[:, 0] != pairs[:, 1])]
        # only rows with a link, mostly few, need the square matrix
        some, place = np.unique(pairs, return_inverse=True)
        place = place.reshape(pairs.shape)
        linked = np.zeros((len(some), len(some)), bool)
        linked[place[:, 0], place[:, 1]] = linked[place[:, 1], place[:, 0]] = True
        at, links, root = linked_rows(linked, copies[some])
        return pa.table({"node": node[some[at]], "links": links, "root": node[some[root]]})

    return compare


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """Link all vectors with a cosine of at least ``similarity``.

    Returns one row per row of ``vectors``: the id, n_links (other rows linked
    directly), component_id (smallest id reachable by links, its own included)
    and kept (whether the row has that id).

    The principal axes and the cuts of the order come from at most
    SAMPLE_VALUES / length vectors; they decide only what can be skipped.
    """
    spark = vectors.sparkSession
    value = F.col(vector_column)
    sound = F.exists(value, lambda x: x != 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = settle(
        vectors.select(F.col(id_column).alias("id"), F.when(F.coalesce(sound, F.lit(False)), value).alias("vector"))
        .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    )
    classes = settle(
        rows.where("node is not null").groupBy("node", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    )
    length = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = classes.select("node", "vector").orderBy("node").limit(max(INTERVALS, SAMPLE_VALUES // length)).toArrow()
    found = spark.createDataFrame([], "node long, links long, root long")
    if sample.num_rows:
        found = _join(classes, sample, length, similarity)
    return link_report(rows.select("id", "node"), classes, found, "id").withColumnRenamed("id", id_column)


def _join(classes: DataFrame, sample: pa.Table, length: int, similarity: float) -> DataFrame:
    spark = classes.sparkSession
    epsilon = math.sqrt(2 - 2 * similarity) + 1e-9
    units = _matrix(sample["vector"], length)
    axes = np.linalg.eigh(np.cov(units, rowvar=False).reshape(length, length) if len(units) > 1 else np.eye(length))[1][:, ::-1][:, :AXES]
    keys = sorted(_order_keys(units, axes, epsilon, sample["node"].to_numpy())[1])
    block_rows = max(1, min(BLOCK_ROWS, BLOCK_VALUES // length))
    intervals = min(INTERVALS, math.ceil(classes.count() / block_rows))
    cuts = [keys[len(keys) * i // intervals] for i in range(1, intervals)]
    placed = settle(
        classes.select("node", "vector", "copies").mapInArrow(
            _place(axes, epsilon, cuts), f"node long, vector {dict(classes.dtypes)['vector']}, copies long, interval long, at array<double>"
        )
    )
    bounds = [f(F.col("at")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(axes.shape[1] + 1)]
    boxes = placed.groupBy("interval").agg(F.count("*").alias("rows"), *bounds).orderBy("interval").collect()
    low, high = (np.array([[b[f"{name}{i}"] for i in range(axes.shape[1] + 1)] for b in boxes]) for name in ("low", "high"))
    blocks = [math.ceil(b["rows"] / block_rows) for b in boxes]
    partners: dict[int, list[tuple]] = {b["interval"]: [] for b in boxes}
    for i, j in near_intervals(low, high, epsilon):
        a, b = boxes[i]["interval"], boxes[j]["interval"]
        partners[a].append((b, 0, blocks[i], blocks[j]))
        if i != j:
            partners[b].append((a, 1, blocks[j], blocks[i]))
    # at most INTERVALS rows, each with at most as many partners
    near = spark.createDataFrame(list(partners.items()), "interval long, near array<struct<partner: long, side: int, blocks: int, others: int>>")
    both = (
        placed.drop("at").join(F.broadcast(near), "interval").withColumn("near", F.explode("near")).select("*", "near.*")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others").cast("long") - 1)))
    )
    # a pair of blocks is named by (interval, block) of its left and right side
    same = F.col("interval") == F.col("partner")
    swap = F.when(same, F.col("block") > F.col("other")).otherwise(F.col("side") == 1)
    here, there = F.struct(F.col("interval"), F.col("block")), F.struct(F.col("partner").alias("interval"), F.col("other").alias("block"))
    return (
        both.select(
            F.when(swap, there).otherwise(here).alias("left"), F.when(swap, here).otherwise(there).alias("right"),
            swap.cast("int").alias("side"), (same & (F.col("block") == F.col("other"))).alias("within"), "node", "copies", "vector",
        )
        .groupBy("left", "right").applyInArrow(_compare(similarity), "node long, links long, root long")
    )
