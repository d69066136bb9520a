"""Similarity joins of texts and vectors against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from headway.llm import common, jaccard_join, vector_join
from headway.llm.jaccard_join import link_texts
from headway.llm.vector_join import link_vectors, near_intervals


def expected(ids, linked):
    """Links, smallest reachable id and keeper for each row, by repeated spreading."""
    label = list(range(len(ids)))
    while True:
        after = [min([label[i], *(label[j] for j in range(len(ids)) if linked[i][j])], key=lambda k: ids[k]) for i in range(len(ids))]
        if after == label:
            return {ids[i]: (sum(linked[i]), ids[label[i]], ids[label[i]] == ids[i]) for i in range(len(ids))}
        label = after


def result(df, id_column):
    return {row[id_column]: (row["n_links"], row["component_id"], row["kept"]) for row in df.collect()}


def word_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(20, 150))
        for _ in range(rng.choice((1, 1, 2, 6))):
            copy = list(base)
            for _ in range(rng.choice((0, 1, 2, 5))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", "  \n ", "one two", "ONE  two", "one two three", "lone", rows[0], rows[0].upper(), " ".join(words * 60)]
    return list(enumerate(rows, start=3))


def test_text_links_match_brute_force(spark, texts):
    sets = [word_shingles(text) for _, text in texts]
    linked = [[i != j and bool(a | b) and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"node": F.lit("x"), "id": F.lit(1), "kept": F.lit(None)})
    assert result(link_texts(docs), "doc_id") == expected([i for i, _ in texts], linked)


def test_large_buckets_and_blocks_lose_no_link(spark, texts, monkeypatch):
    before = result(link_texts(spark.createDataFrame(texts, "doc_id long, text string")), "doc_id")
    monkeypatch.setattr(jaccard_join, "BRUTE_FORCE_ROWS", 3)
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 2)
    assert result(link_texts(spark.createDataFrame(texts, "doc_id long, text string")), "doc_id") == before


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(5, a), (3, a), (5, b), (7, c), (7, c), (None, a), (None, c), (None, "alone"), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(row) for row in corpus_pipeline.drop_copies(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(3, a), (5, b), (7, c), (None, "alone"), (8, None), (8, None)], key=str)


def test_no_texts(spark):
    assert link_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_reach_the_recall():
    assert 0.626 ** jaccard_join.runs_for(0.999) < 0.001 < 0.626 ** (jaccard_join.runs_for(0.999) - 2)


def test_components_of_chains_and_stars(spark, monkeypatch):
    monkeypatch.setattr(common, "FINISH_EDGES", 3)
    monkeypatch.setattr(common, "BROADCAST_ROWS", 2)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (201, 200)]
    roots = {row["node"]: row["root"] for row in common.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    groups = [range(61), range(100, 160), (200, 201)]
    assert set(roots) == {i for group in groups for i in group}
    assert [len({roots[i] for i in group}) for group in groups] == [1, 1, 1]
    assert len(set(roots.values())) == 3


@pytest.mark.parametrize("broadcast_rows", [20_000, 1])
def test_attach_keeps_every_row_once(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(common, "BROADCAST_ROWS", broadcast_rows)
    rows = spark.createDataFrame([(1, i) for i in range(3000)] + [(i, i) for i in range(2, 900)] + [(None, -1)], "k long, i long")
    values = spark.createDataFrame([(i, str(i)) for i in range(1, 500)], "k long, v string")
    found = common.attach(rows, values, "k")
    assert found.count() == rows.count()
    assert found.where("v is null").count() == 401
    assert found.where("v != cast(k as string)").count() == 0


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(60):
        base = rng.normal(size=16)
        for _ in range(rng.choice((1, 2, 5))):
            rows.append((base + rng.normal(size=16) * rng.choice((0, 0.1, 0.25))).tolist())
    rows += [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] * 16, [None] + [1.0] * 15, [2.0 * x for x in rows[0]], rows[1], rows[0][:3]]
    return list(enumerate(rows))


def test_vector_links_match_brute_force(spark, vectors, monkeypatch):
    def close(a, b):
        sound = all(v and all(x is not None and math.isfinite(x) for x in v) and any(v) for v in (a, b))
        return bool(sound and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95)

    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 17)
    linked = [[i != j and close(a, b) for j, (_, b) in enumerate(vectors)] for i, (_, a) in enumerate(vectors)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("side", F.lit(1))
    assert result(link_vectors(df), "vec_id") == expected([i for i, _ in vectors], linked)
    monkeypatch.setattr(vector_join, "INTERVALS", 2)  # so that intervals hold several blocks
    assert result(link_vectors(df), "vec_id") == expected([i for i, _ in vectors], linked)


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_only_distant_intervals_are_skipped():
    low = np.random.default_rng(1).uniform(size=(23, 2))
    high = low + 0.05
    gap = np.maximum(low[:, None] - high, low - high[:, None]).clip(0)
    near = np.argwhere(np.triu((gap**2).sum(axis=-1) <= 0.01))
    assert sorted(near_intervals(low, high, 0.1)) == [tuple(x) for x in near.tolist()]
