"""Stretches of a text that repeat one passage over and over, word for word.

A run is a stretch of words with smallest period q (words q apart are equal)
that can't be made longer on either side.  Runs are found on an enhanced
suffix array: the sorted suffixes, their inverse and the lengths of the
beginnings that neighbours share (LCP).  If two suffixes d words apart share
exactly d words, the text has a square there (a passage of d words, twice)
that ends a run of period d.  Such pairs lie in one LCP interval of depth d, in
different children; so it is enough to look up, for every suffix outside an
interval's largest child, whether the suffix d words before or behind it is in
the interval too.  A square whose preceding word fits is a square again one
place to the left; all squares of a period that follow from each other this
way make up the run.

Many short texts share one suffix array, which saves most of the cost per
text; words are numbered apart for each text, so nothing is shared between
them.  Memory grows with the longest text, by some 200 bytes a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 6
LEAST_EXPONENT = 4
CHUNK_WORDS = 200_000

_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _first_of_each(values: np.ndarray) -> np.ndarray:
    """True where a sorted array has another value than just before."""
    return np.concatenate(([True], values[1:] != values[:-1]))


class SuffixArray:
    """Sorted suffixes of ``symbols``, which ends with a symbol found nowhere else.

    ``ranks[t]`` orders the suffixes by their first 2**t symbols, equal ones
    sharing a rank; in the last entry all differ.
    """

    def __init__(self, symbols: np.ndarray):
        n, width = len(symbols), 1
        self.order = np.argsort(symbols, kind="stable")
        self.ranks: list[np.ndarray] = []
        rank, slots, key = np.empty(n, np.int32), np.arange(n), symbols[self.order]
        while len(slots):
            first = _first_of_each(key)
            rank[self.order[slots]] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
            self.ranks.append(rank)
            slots = slots[~(first & np.append(first[1:], True))]  # only ties are sorted further
            at = self.order[slots]
            key = rank[at].astype(np.int64) * n + rank[at + (width if len(at) else 0)]
            turn = np.argsort(key, kind="stable")
            self.order[slots], key, rank = at[turn], key[turn], rank.copy()
            width *= 2

    def shared(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols each suffix i shares with the different suffix j at their beginnings."""
        length = np.zeros(len(i), np.int64)
        for t in reversed(range(len(self.ranks))):
            length += (self.ranks[t][i + length] == self.ranks[t][j + length]).astype(np.int64) << t
        return length

    def stretch_left(self, start: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Where each square's run begins: move left while the word before equals the one a period later."""
        start = start.copy()
        for t in reversed(range(len(self.ranks))):
            before = np.maximum(start - (1 << t), 0)
            fits = (start >= 1 << t) & (self.ranks[t][before] == self.ranks[t][before + period])
            start[fits] = before[fits]
        return start


def lcp_intervals(depths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Intervals of neighbouring suffixes with a common beginning.

    ``depths[k]`` is what suffixes k-1 and k of the order share.  Returns
    depth, first and end (exclusive) of every interval, and for each k with a
    depth above 0 the interval that k splits into children.
    """
    deep, low, high, open_, owner = [], [], [], [], []
    for k, depth in enumerate(depths.tolist()):
        left = k - 1
        while open_ and deep[open_[-1]] > depth:
            closed = open_.pop()
            high[closed], left = k, low[closed]
        if depth:
            if not open_ or deep[open_[-1]] < depth:
                open_.append(len(deep))
                deep.append(depth)
                low.append(left)
                high.append(0)
            owner.append(open_[-1])
    for closed in open_:
        high[closed] = len(depths)
    return tuple(np.array(x, np.int64) for x in (deep, low, high, owner))


def branching_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose next word ends the repetition."""
    order, place = suffixes.order, suffixes.ranks[-1]
    depths = np.zeros(len(order), np.int64)
    tied = np.flatnonzero(suffixes.ranks[0][order[1:]] == suffixes.ranks[0][order[:-1]]) + 1
    depths[tied] = suffixes.shared(order[tied - 1], order[tied])
    deep, low, high, owner = lcp_intervals(depths)
    if not len(deep):
        return deep, deep
    # children lie between the places where the shared beginning is just as long as the interval's depth
    of = np.concatenate((np.arange(len(deep)), owner))
    start = np.concatenate((low, np.flatnonzero(depths)))
    turn = np.argsort(of * len(order) + start)
    of, start = of[turn], start[turn]
    first = _first_of_each(of)
    end = np.where(np.append(first[1:], True), high[of], np.append(start[1:], 0))
    size = end - start
    largest = np.flatnonzero(size == np.repeat(np.maximum.reduceat(size, np.flatnonzero(first)), np.diff(np.append(np.flatnonzero(first), len(of)))))
    small = np.ones(len(of), bool)
    small[largest[_first_of_each(of[largest])]] = False
    of, start, end, size = of[small], start[small], end[small], size[small]
    child = np.repeat(np.arange(len(of)), size)
    suffix = order[np.arange(len(child)) + (start - np.cumsum(size) + size)[child]]
    depth, low, high, start, end = deep[of][child], low[of][child], high[of][child], start[child], end[child]
    found = []
    for other in (suffix + depth, suffix - depth):
        rank = place[np.clip(other, 0, len(order) - 1)]
        hit = (other >= 0) & (other < len(order)) & (rank >= low) & (rank < high) & ((rank < start) | (rank >= end))
        found.append(np.stack((np.minimum(suffix, other)[hit], depth[hit])))
    return tuple(np.concatenate(found, axis=1))


def find_runs(symbols: np.ndarray, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> np.ndarray:
    """Runs of at least ``least_length`` symbols and ``least_exponent`` (2 or more) periods.

    ``symbols`` must end with a symbol found nowhere else.  Returns rows of
    start, length and period, sorted by start and then period.
    """
    suffixes = SuffixArray(symbols)
    square, period = branching_squares(suffixes)
    start = suffixes.stretch_left(square, period)
    length = square + 2 * period - start
    long = length >= np.maximum(least_length, least_exponent * period)
    runs = np.stack((start, length, period), axis=1)[long]
    # a stretch with period q has periods 2q, 3q, ... too; the smallest counts
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    if len(runs):
        runs = runs[_first_of_each(runs[:, 0]) | _first_of_each(runs[:, 1])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _chunks(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of all texts, as many texts at a time as have CHUNK_WORDS words, one at least."""
    chunk, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if chunk and size + len(words) > CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
        chunk.append(words)
        size += len(words)
    if chunk:
        yield chunk


def _runs_of_chunk(chunk: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Number of runs of each text, all runs, and the texts without their repetitions."""
    number = defaultdict(count(1).__next__)
    sizes = np.array([len(words) for words in chunk])
    ends = np.cumsum(sizes + 1)
    symbols = np.zeros(ends[-1], np.int64)  # 0 closes a text
    for words, end in zip(chunk, ends.tolist(), strict=True):
        symbols[end - 1 - len(words) : end - 1] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    text_of = np.repeat(np.arange(len(chunk)), sizes + 1)
    runs = find_runs(text_of * (len(number) + 1) + symbols)
    text = text_of[runs[:, 0]]
    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    counts = np.bincount(text, minlength=len(chunk))
    begins = ends - sizes - 1
    kept = [
        b" ".join([word for word, drop in zip(words, repeated[begin : begin + len(words)].tolist(), strict=True) if not drop] if n else words)
        for words, begin, n in zip(chunk, begins.tolist(), counts.tolist(), strict=True)
    ]
    runs[:, 0] -= begins[text]
    return counts, runs, kept


def _periodic(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for part in parts:
        found = [_runs_of_chunk(chunk) for chunk in _chunks(part.cast(pa.binary()).to_pylist())]
        offsets = np.concatenate(([0], np.cumsum(np.concatenate([counts for counts, _, _ in found] or [[]])))).astype(np.int32)
        runs = np.concatenate([runs for _, runs, _ in found] or [np.empty((0, 3), np.int64)])
        fields = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], fields=list(_RUNS.value_type))
        texts = pa.array([text for _, _, kept in found for text in kept], pa.binary()).cast(pa.string())
        yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), fields, type=_RUNS), texts], names=["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """Runs of a text column and the text without their repetitions.

    A struct of ``runs``, an array of (start, length, period) counted in words
    from 0 and sorted by start and period, and ``collapsed``, the words joined
    by single spaces, of every run only the first period.  Words are divided by
    ASCII white space.  Null, empty and blank texts have no runs and collapse
    to an empty text.
    """
    kind = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return F.arrow_udf(_periodic, kind)(text.cast("string"))


def run_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its longest run, and digests of all runs and of the collapsed text.

    The longest run has the smallest start, then the smallest period, of those
    with the greatest length; its columns are null for texts without runs.
    ``runs_sha256`` digests one line ``start,length,period`` per run.
    """
    found = docs.select(F.col(id_column), periodic_runs(F.col(text_column)).alias("found")).select(id_column, "found.*")
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(id_column, "runs", "collapsed", longest.alias("longest")).select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("longest.length * 1000 div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
