"""What each of several filters removes, in every order in which they could run.

A text's fate depends only on the set of filters that it fails: in a given
order, the first of them removes it.  That set, a bit mask, maps to one big
integer with a 64-bit field for every step of every order (600 for five
filters), 1 where the mask's texts are removed.  Adding up these integers, each
times the number of its texts, counts all steps of all orders at once, and no
field can overflow into the next as counts have at most 63 bits.  All other
figures follow from the removals.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import settle

FIELD = 64
LEAST_WORDS = 50
LEAST_DISTINCT = 65
MOST_CAPITALS = 5
SYMBOLS = "[#$%&*|]"
_SPACES = " \t\n\x0b\x0c\r"


@cache
def packed_steps(n_filters: int) -> list[int]:
    """For each mask of failed filters, a big integer with 1 in the field of every step that removes its texts.

    Field ``n_filters * o + s`` is step s of the o-th order.
    """
    steps = [0] * (1 << n_filters)
    for o, order in enumerate(permutations(range(n_filters))):
        for mask in range(1, len(steps)):
            step = next(s for s, f in enumerate(order) if mask >> f & 1)
            steps[mask] |= 1 << FIELD * (n_filters * o + step)
    return steps


def unpack(total: int, n_filters: int) -> np.ndarray:
    """The fields of a sum of packed integers: one row per order, one column per step."""
    n_orders = len(list(permutations(range(n_filters))))
    return np.frombuffer(total.to_bytes(FIELD // 8 * n_orders * n_filters, "little"), "<i8").reshape(n_orders, n_filters)


def audit_filters(counts: DataFrame, letters: str) -> DataFrame:
    """Step counts for every order of the filters named by ``letters``.

    ``counts`` has rows of part, mask (bit i set: fails the i-th filter),
    good, toxic (booleans) and n, the number of such texts.  Returns a row
    per part, order and step (from 1), zeros included, with the texts kept after
    the step, removed in it, redundant (failing its filter, removed earlier),
    unique_fails (failing only its filter), good_lost and toxic_lost (removed in
    it), and shapley: what its filter removes, summed over all orders.
    """
    orders = np.array(list(permutations(range(len(letters)))))
    names = ["".join(letters[f] for f in order) for order in orders]

    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        packed, n = packed_steps(len(letters)), len(letters)
        removed, good, toxic = (
            unpack(sum(packed[mask] * count for mask, count in zip(some["mask"].tolist(), some["n"].tolist(), strict=True)), n)
            for some in (rows, rows[rows["good"]], rows[rows["toxic"]])
        )
        by_filter = [removed[orders == f] for f in range(n)]
        fails = np.array([removed[orders[:, 0] == f, 0][0] for f in range(n)])
        only = np.array([removed[orders[:, -1] == f, -1][0] for f in range(n)])
        shapley = np.array([x.sum() for x in by_filter])
        columns = {
            "kept": rows["n"].sum() - np.cumsum(removed, axis=1), "removed": removed, "redundant": fails[orders] - removed,
            "unique_fails": only[orders], "good_lost": good, "toxic_lost": toxic, "shapley": shapley[orders],
        }
        return pd.DataFrame({
            "part": rows["part"].iloc[0], "filter_order": np.repeat(names, n), "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(names)),
            **{name: values.ravel() for name, values in columns.items()},
        })

    fields = ", ".join(f"{name} long" for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return counts.groupBy("part").applyInPandas(steps, f"part string, filter_order string, step int, {fields}")


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many texts of each source fail which of the filters A to E (``mask``), by label.

    A: under 50 words; B: under 65% distinct words; C: over 5% capitals A-Z;
    D: has a character of ``#$%&*|``; E: equals the text of a smaller doc_id.
    A null text is empty and a null source is ''.  Of rows with equal ids and
    texts one counts as the first; null ids come last.  A document without a
    label is neither good nor toxic; of several labels one is enough.

    All copies of a text fail E except one, so E needs no join: every row is
    counted as a copy, and each distinct text then moves its first row back.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text")).withColumn(
        "words", F.split(F.btrim("text", F.lit(_SPACES)), r"[\x20\x09-\x0D]+")
    )
    n_words = F.when(F.element_at("words", 1) == "", 0).otherwise(F.size("words"))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    failures: list[Column] = [
        n_words < LEAST_WORDS,
        100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT * n_words,
        100 * capitals > MOST_CAPITALS * F.length("text"),
        F.col("text").rlike(SYMBOLS),
    ]
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marks = marks.select("doc_id", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    rows = settle(
        texts.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
        .join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    )
    kind, copy = ["part", "mask", "good", "toxic"], 1 << len(failures)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *kind)
    first = rows.groupBy("digest").agg(F.min(order).alias("first")).select("first.*").groupBy(*kind).count()
    every = rows.groupBy(*kind).count()
    as_copy = F.col("mask").bitwiseOR(F.lit(copy)).alias("mask")
    moved = (
        every.select("part", as_copy, "good", "toxic", F.col("count").alias("n"))
        .union(first.select("part", as_copy, "good", "toxic", -F.col("count")))
        .union(first.select(*kind, "count"))
    )
    return moved.groupBy(*kind).agg(F.sum("n").alias("n"))
