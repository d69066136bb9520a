"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from headway.llm.periodic_runs import find_runs, periodic_runs, run_report


def runs_by_trial(words: list, least_length: int = 6, least_exponent: int = 4) -> list[tuple[int, int, int]]:
    found = set()
    for q in range(1, len(words) // least_exponent + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            run = words[start : i + q]
            smallest = not any(run[r:] == run[:-r] for r in range(1, q))
            if smallest and len(run) >= max(least_length, least_exponent * q):
                found.add((start, len(run), q))
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9), st.integers(0, 7))
def test_runs_equal_those_of_a_trial_of_every_period(words, period, times):
    words = words + words[-period:] * times
    for limits in ((6, 4), (2, 2)):
        got = find_runs(np.array([w + 1 for w in words] + [0]), *limits)
        assert [tuple(row) for row in got.tolist()] == runs_by_trial(words, *limits)


def test_one_word_repeated_through_a_long_text():
    symbols = np.append(np.ones(300_000, np.int64), 0)
    assert find_runs(symbols).tolist() == [[0, 300_000, 1]]


def test_texts_of_all_kinds(spark):
    texts = [
        None, "", " \t\n", "once upon a time", "ha " * 6, "x a b c a b c a b c a b c y", "no no no no no",
        "one word one word one word one word one word one word", "ha " * 6, "a b " * 150_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    rows = {r["doc_id"]: r for r in docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).collect()}
    for i, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        runs = runs_by_trial(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in rows[i]["found"]["runs"]] == runs
        assert rows[i]["found"]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)
    assert rows[5]["found"]["collapsed"] == "x a b c y"
    assert rows[9]["found"]["collapsed"] == "a b"
    report = {r["doc_id"]: r for r in run_report(docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(report[0])[1:] == (0, None, None, None, None, empty, empty)
    assert tuple(report[5])[1:6] == (1, 1, 12, 3, 4000)
    assert report[5]["runs_sha256"] == hashlib.sha256(b"1,12,3\n").hexdigest()


def test_the_longest_run_of_several_is_the_first(spark):
    text = "a a a a a a x b c b c b c b c y d d d d d d d d"
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(row)[1:6] == (3, 7, 8, 2, 4000)


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
