"""Similarity join of texts on five-word shingles by chosen paths.

Every text becomes its set of word shingles; two texts are linked if the
Jaccard similarity of their sets is at least 0.8.  Candidates come from a
chosen-path join: each run starts with all sets in one bucket and splits
buckets again and again on sampled tokens that sets share, so similar sets
stay together with a known probability while others part.  Small buckets are
compared by brute force on compact signatures, large ones against a pivot
first.  Runs repeat until the target recall is reached.  The candidates only
decide which texts might belong together: within each group of candidates the
full shingle sets are compared exactly, block by block, and links are counted
without listing pairs, so thousands of near copies cost no quadratic output.

Words are what lies between white space, lower-cased.  A text of one to four
words is one shingle; a null, empty or blank text has none and links with
nothing.  Rows with the same id are rows of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import attach, components, link_report, linked_rows, settle
from headway.llm.words import BASE, MASK, mix, word_runs

WIDTH = 5
SIMILARITY = 0.8
SIGNATURE = 128
DEPTH = 3
BRUTE_FORCE_ROWS = 1000
PACK_ROWS = 2000
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 400_000
FILTER_BITS = 1 << 26
_BITMAP_BITS = 8 * 4096

#: Estimates from signatures err by about 0.035: candidates pass from LOOSE on.
#: Texts at CORE or more from a pivot have all their partners within REACH of it.
LOOSE, CORE, REACH = 0.66, 0.8, 0.4

_FUNCTIONS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words of the text."""
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(word_runs(" ".join(words).encode("utf-8", "surrogatepass"), width))


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of each of 128 hash functions over the set."""
    least = np.full(SIGNATURE, MASK, np.uint64)
    for at in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[at : at + 4096, None] * _FUNCTIONS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def runs_for(recall: float, similarity: float = SIMILARITY, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold shares a bucket with probability ``recall``."""
    meets = 1.0
    for _ in range(depth):  # a sampled token is shared once on average
        meets = 1 - (1 - meets / (SIGNATURE * similarity) * similarity) ** SIGNATURE
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def split(paths: np.ndarray, signatures: np.ndarray, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Split buckets once: the positions that go on, repeated per chosen token, and their new paths.

    ``paths[i]`` is the bucket of the set with ``signatures[i]``.  A bucket
    samples each of the signature's places with probability 1 / (128 *
    similarity) and parts its sets by the value there.
    """
    place = mix(np.arange(SIGNATURE, dtype=np.uint64) + np.uint64(77))
    limit = np.uint64(int(MASK / (SIGNATURE * similarity)))
    at, token = [], []
    for i in range(0, len(paths), 2048):
        row, column = np.nonzero(mix(paths[i : i + 2048, None] ^ place) < limit)
        at.append(row + i)
        token.append(column)
    at, token = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (at, token))
    value = signatures[at, token].astype(np.uint64) + token.astype(np.uint64) * np.uint64(1 << 16)
    return at, mix(paths[at] * np.uint64(3) + mix(value + np.uint64(1)))


def _signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SIGNATURE)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"].to_pylist():
            found = shingles(text)
            if len(found):
                node = int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)
                rows.append((node, len(found), signature(found).tobytes()))
            else:
                rows.append((None, 0, None))
        node, size, sign = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.record_batch(
            [batch["id"], pa.array(node, pa.int64()), pa.array(size, pa.int64()), pa.array(sign, pa.binary())],
            names=["id", "node", "size", "signature"],
        )


def _start_paths(runs: int):
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = batch.slice(part, 1000)
                sign, node = _signatures(rows["signature"]), rows["node"].to_numpy()
                of = np.tile(np.arange(len(node)), runs)
                path = np.repeat(mix(np.arange(runs, dtype=np.uint64) + np.uint64(1234)), len(node))
                for _ in range(DEPTH):
                    at, path = split(path, sign[of])
                    of = of[at]
                yield pa.record_batch([path.view(np.int64), node[of]], names=["path", "node"])

    return paths


def _alike(sign: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (sign == other).mean(axis=-1)


def _brute_force(table: pa.Table) -> pa.Table:
    """Connect the similar sets of each bucket; a bucket's edges form a forest."""
    table = table.sort_by("path")
    path, node, sign = table["path"].to_numpy(), table["node"].to_numpy(), _signatures(table["signature"])
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(path)) + 1, [len(path)]))
    a, b = [], []
    sizes = np.diff(cuts)
    pairs = cuts[:-1][sizes == 2]
    close = pairs[_alike(sign[pairs], sign[pairs + 1]) >= LOOSE]
    a.append(node[close])
    b.append(node[close + 1])
    for start, size in zip(cuts[:-1][sizes > 2], sizes[sizes > 2], strict=True):
        own = sign[start : start + size]
        linked = np.empty((size, size), bool)
        for i in range(0, size, 32):
            linked[i : i + 32] = _alike(own[i : i + 32, None], own[None]) >= LOOSE
        np.fill_diagonal(linked, False)
        at, _, root = linked_rows(linked, np.ones(size, np.int64))
        a.append(node[start + at])
        b.append(node[start + root])
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _near_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare with the bucket's pivot; what isn't close to it goes on, one split deeper."""
    for batch in batches:
        sign, path = _signatures(batch["signature"]), batch["path"].to_numpy().view(np.uint64)
        node, pivot = batch["node"].to_numpy(), batch["pivot"].to_numpy()
        alike = _alike(sign, _signatures(batch["pivot_signature"]))
        near, far = (alike >= REACH) & (node != pivot), np.flatnonzero(alike < CORE)
        at, deeper = split(path[far], sign[far])
        yield pa.record_batch(
            [
                pa.concat_arrays([pa.nulls(near.sum(), pa.int64()), pa.array(deeper.view(np.int64))]),
                pa.array(np.concatenate((node[near], node[far[at]]))),
                pa.concat_arrays([pa.array(pivot[near]), pa.nulls(len(at), pa.int64())]),
            ],
            names=["path", "node", "pivot"],
        )


def candidate_edges(classes: DataFrame, recall: float) -> DataFrame:
    """Edges (a, b) that connect all sets that may reach the threshold.

    ``classes`` has (node, signature), one row per distinct set.
    """
    spark = classes.sparkSession
    edges = spark.createDataFrame([], "a long, b long")
    frontier = settle(classes.select("node", "signature").mapInArrow(_start_paths(runs_for(recall)), "path long, node long"))
    signatures = classes.select("node", "signature")
    while not frontier.isEmpty():
        buckets = settle(frontier.groupBy("path").agg(F.count("*").alias("rows"), F.min("node").alias("pivot")).where("rows > 1"))
        shared = settle(attach(frontier, buckets, "path").where("rows IS NOT NULL").join(signatures, "node"))
        small = shared.where(F.col("rows") <= BRUTE_FORCE_ROWS)
        packs = max(1, math.ceil(small.count() / PACK_ROWS))
        edges = edges.union(
            small.select(F.pmod(F.xxhash64("path"), F.lit(packs)).alias("pack"), "path", "node", "signature")
            .groupBy("pack").applyInArrow(_brute_force, "a long, b long")
        )
        large = buckets.where(F.col("rows") > BRUTE_FORCE_ROWS)
        if large.isEmpty():
            break
        pivots = large.select("path", "pivot").join(
            signatures.select(F.col("node").alias("pivot"), F.col("signature").alias("pivot_signature")), "pivot"
        )
        rows = settle(shared.where(F.col("rows") > BRUTE_FORCE_ROWS).select("path", "node", "signature"))
        compared = settle(attach(rows, pivots, "path").mapInArrow(_near_pivot, "path long, node long, pivot long"))
        edges = edges.union(compared.where("path is null").select("node", "pivot"))
        frontier = compared.where("path is not null").select("path", "node")
    return edges.distinct()


def _sets_of(bits: bytes):
    """Shingle sets of the texts whose id the fixed-size filter may hold."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.frombuffer(bits.value, np.uint8)
        for batch in batches:
            place = batch["place"].to_numpy()
            found = np.flatnonzero(held[place >> 3] >> (place & 7) & 1)
            packed = [shingles(batch["text"][i].as_py()) for i in found]
            packed = [x.tobytes() for x in packed if len(x)]
            node = [int.from_bytes(hashlib.blake2b(x, digest_size=8).digest(), "little", signed=True) for x in packed]
            yield pa.record_batch([pa.array(node, pa.int64()), pa.array(packed, pa.binary())], names=["node", "shingles"])

    return sets


def _place(column: str):
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _id_filter(ids: DataFrame):
    """A bitmap of FILTER_BITS bits (8 MB) of the hashed ids, whatever their number."""
    spark = ids.sparkSession
    place = _place("id") + 1  # the bitmap functions count from one
    rows = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    held = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        start = (row["bucket"] - 1) * _BITMAP_BITS // 8
        held[start : start + _BITMAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return spark.sparkContext.broadcast(held.tobytes())


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of incidence columns."""
    sizes = [len(x) for x in sets]
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[sizes[0], both], [both, sizes[1]]], np.float32)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = count[column] > 1
    order = np.argsort(column[common], kind="stable")
    column, owner = column[common][order], owner[common][order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), column[high - 1] - start + 1), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        out += part @ part.T
    return out


def _compare_block(sets: list[np.ndarray], part: np.ndarray, within: bool) -> np.ndarray:
    size = np.array([len(x) for x in sets], np.float64)
    both = _shared(sets).astype(np.float64)
    linked = both >= SIMILARITY * (size[:, None] + size - both) - 1e-9
    np.fill_diagonal(linked, False)
    if not within:  # two blocks: pairs within either are compared elsewhere
        linked &= part[:, None] != part
    return linked


def _exact(table: pa.Table) -> pa.Table:
    """Compare the full sets of each group and count the links."""
    table = table.sort_by([("root", "ascending"), ("pair", "ascending")])
    root, pair, node, part, within, copies = (table[c].to_numpy() for c in ("root", "pair", "node", "part", "within", "copies"))
    packed = table["shingles"].combine_chunks() if table.num_rows else table["shingles"]
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(root) | np.diff(pair)) + 1, [len(root)]))
    out = [(np.empty(0, np.int64),) * 3]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        if end - start < 2:
            continue
        sets = [np.frombuffer(packed[i].as_buffer(), np.uint64) for i in range(start, end)]
        at, links, first = linked_rows(_compare_block(sets, part[start:end], within[start]), copies[start:end])
        out.append((node[start + at], links, node[start + first]))
    return pa.table(dict(zip(("node", "links", "root"), map(np.concatenate, zip(*out, strict=True)), strict=True)))


def link_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", recall: float = 0.999) -> DataFrame:
    """Link all texts whose shingle sets have a Jaccard similarity of at least 0.8.

    Returns one row per row of ``docs``: the id, n_links (other rows linked
    directly, copies included), component_id (smallest id reachable by links,
    its own included) and kept (whether the row has that id).  ``recall`` is
    the probability of finding a pair at the threshold; no pair below it is
    ever linked.  Exact copies are joined once, not pair by pair.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    described = settle(texts.mapInArrow(_describe, f"id {dict(docs.dtypes)[id_column]}, node long, size long, signature binary"))
    classes = settle(
        described.where("node is not null").groupBy("node", "size", "signature")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    )
    groups = components(candidate_edges(classes, recall))
    members = settle(groups.join(classes.drop("signature"), "node"))
    extent = members.groupBy("root").agg(F.count("*").alias("texts"), F.sum("size").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES), F.lit(1))
    members = settle(attach(members, extent.select("root", blocks.cast("long").alias("blocks")), "root"))
    sets = (
        texts.withColumn("place", _place("id"))
        .select("place", "text")
        .mapInArrow(_sets_of(_id_filter(members.select(F.col("first_id").alias("id")))), "node long, shingles binary")
        .dropDuplicates(["node"])
    )
    part = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    packs = max(1, math.ceil(members.count() / PACK_ROWS))
    found = (
        members.join(sets, "node")
        .select("root", "node", "copies", "blocks", "shingles", part.alias("part"), other.alias("other"))
        .withColumn("pair", F.least("part", "other") * F.col("blocks") + F.greatest("part", "other"))
        # large groups have tasks of their own, small ones share them
        .withColumn("pack", F.when(F.col("blocks") > 1, F.xxhash64("root", "pair")).otherwise(F.pmod(F.xxhash64("root"), F.lit(packs))))
        .withColumn("within", F.col("pair") % (F.col("blocks") + 1) == 0)  # a block with itself
        .select("pack", "root", "pair", "node", "part", "within", "copies", "shingles")
        .groupBy("pack").applyInArrow(_exact, "node long, links long, root long")
    )
    return link_report(described.select("id", "node"), classes, found, "id").withColumnRenamed("id", id_column)
