"""Helpers shared by the training-data operators: checkpoints, joins that
survive hot keys, connected components and block-wise link counting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.sources.store import settle

HOT_SHARE = 1000
FINISH_EDGES = 20_000
BROADCAST_ROWS = 20_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts (doc_id, text, label), about half of them of either label.

    Held-out ids are left out; the choice among the others depends on hashes
    of ids and texts only.  Repeated ids don't exceed the bound.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    part = [known.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for x in (0, 1)]
    chosen = F.broadcast(part[0].union(part[1]))
    found = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "label").where("text is not null")
    return found.orderBy(F.xxhash64("doc_id", "text"), "doc_id", "label").limit(rows)


def columns_of(df: DataFrame) -> list[Column]:
    """The columns of ``df``, whatever characters their names hold."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def attach(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``values``, which has one row per ``key``.

    Up to BROADCAST_ROWS values are broadcast.  Beyond that, rows whose key
    holds more than a thousandth of all rows, and rows without a key, never
    move: a broadcast table of fewer than a thousand entries serves them.
    Only the others are shuffled to meet their values.  Pass settled tables:
    both are read several times.
    """
    added = [c for c in values.columns if c != key]
    if values.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(values), key, "left").select(*columns_of(rows), *added)
    total = rows.count()
    hot = settle(rows.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") * HOT_SHARE > total).select(key))
    known = settle(values.join(F.broadcast(hot), key, "left_semi"))
    still = rows.join(F.broadcast(hot), key, "left_semi").unionByName(rows.where(F.col(key).isNull()))
    moved = rows.where(F.col(key).isNotNull()).join(F.broadcast(hot), key, "left_anti")
    found = [part.join(table, key, "left").select(*columns_of(rows), *added) for part, table in ((still, F.broadcast(known)), (moved, values))]
    return found[0].unionByName(found[1])


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of a few edges by union-find."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            parent[find(a)] = find(b)
    nodes = list(parent)
    yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array([find(x) for x in nodes], pa.int64())], names=["node", "to"])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph ``edges`` (a, b: bigint).

    Returns (node, root), one row per node with an edge to another node; two
    nodes have equal roots exactly if a path joins them.  Each round every
    node moves to the neighbour with the smallest hash (or stays), and the
    graph shrinks to the nodes that are left, by a constant factor on average
    whatever its shape.  Once at most FINISH_EDGES edges remain, one task
    joins them.
    """
    edges = settle(edges.select("a", "b").where("a != b").distinct())
    labels, turn, left = None, 0, edges.count()
    while left or labels is None:
        if left <= FINISH_EDGES:
            moves = settle(edges.coalesce(1).mapInArrow(_united, "node long, to long"))
        else:
            hash_a, hash_b = F.xxhash64(F.lit(turn), "a"), F.xxhash64(F.lit(turn), "b")
            both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            best = both.groupBy("a").agg(F.min(F.struct(hash_b.alias("h"), F.col("b"))).alias("best"))
            to = F.when(F.col("best.h") < hash_a, F.col("best.b")).otherwise(F.col("a"))
            moves = settle(best.select(F.col("a").alias("node"), to.alias("to")))
        if labels is None:
            labels = moves.withColumnRenamed("to", "root")
        else:
            step = moves.withColumnsRenamed({"node": "root"})
            labels = settle(attach(labels, step, "root").select("node", F.coalesce("to", "root").alias("root")))
        if left <= FINISH_EDGES:
            break
        half = settle(attach(edges.withColumnRenamed("a", "node"), moves, "node").select(F.col("to").alias("a"), F.col("b").alias("node")))
        edges = settle(attach(half, moves, "node").select("a", F.col("to").alias("b")).where("a != b").distinct())
        turn, left = turn + 1, edges.count()
    return labels


def linked_rows(linked: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum up a symmetric boolean link matrix without listing its pairs.

    Returns the positions that have a link, the weight each is linked to, and
    for each the first position of its connected part of the matrix.
    """
    totals = linked.astype(np.float32) @ weights.astype(np.float32) if weights.max(initial=0) < 1 << 12 and len(weights) < 1 << 12 else linked @ weights
    root = np.full(len(linked), -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        if root[start] >= 0:
            continue
        seen = linked[start].copy()
        seen[start] = True
        fresh = seen.copy()
        fresh[start] = False
        while fresh.any():
            reached = linked[fresh].any(axis=0) & ~seen
            seen |= reached
            fresh = reached
        root[seen] = start
    at = np.flatnonzero(root >= 0)
    return at, np.rint(totals[at]).astype(np.int64), root[at]


def link_report(members: DataFrame, classes: DataFrame, found: DataFrame, id_column: str) -> DataFrame:
    """Per member row: number of linked rows, component and whether it is kept.

    ``members`` has (id, node), node null where a row can't link; ``classes``
    has one row per node with ``copies`` (its member rows) and ``first_id``;
    ``found`` has (node, links, root) from block comparisons, links counting
    rows of other nodes and root lying in the same component.  Columns out:
    the id, n_links, component_id (smallest id of the component) and kept.
    """
    found = settle(found)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = settle(
        classes.select("node", "copies", "first_id").join(links, "node", "left").join(roots, "node", "left")
        .select("node", "first_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root"))
    )
    first = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = settle(attach(known, first, "root").select("node", "n_links", "component_id"))
    return attach(members, labelled, "node").select(
        id_column,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", id_column).alias("component_id"),
        (F.coalesce("component_id", id_column).eqNullSafe(F.col(id_column))).alias("kept"),
    )
