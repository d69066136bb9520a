"""The filter audit against running every order of the filters on every text."""

from __future__ import annotations

import re
from itertools import permutations

from headway.llm.filter_audit import audit_filters, count_failures, packed_steps, unpack

LABELS = "doc_id long, quality int, toxic int"


def by_running(docs: list[tuple], labels: dict) -> dict:
    """Apply the filters one after the other, in every order."""
    fails = {}
    for at, (id_, text, _) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((other or "") == text and (o, k) < (id_, at) for k, (o, other, _) in enumerate(docs))
        fails[at] = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": earlier,
        }
    out = {}
    for part in {source or "" for _, _, source in docs}:
        members = [at for at, doc in enumerate(docs) if (doc[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order):
                gone = [at for at in left if fails[at][f]]
                left = [at for at in left if not fails[at][f]]
                shapley[f] += len(gone)
                out[part, "".join(order), step + 1] = [
                    len(left), len(gone), sum(fails[at][f] for at in members) - len(gone),
                    sum(fails[at][f] and sum(fails[at].values()) == 1 for at in members),
                    *(sum(labels.get(docs[at][0], (0, 0))[k] == 1 for at in gone) for k in (0, 1)),
                ]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return out


def test_every_order_and_step(spark):
    long = " ".join(f"word{i}" for i in range(60))
    docs = [
        (1, long, "web"), (2, long, "web"), (3, long, None), (4, long + " #", ""), (5, "same " * 70, "web"), (6, "LOUD " * 70, "books"),
        (7, None, "books"), (8, "", "web"), (9, "short", "web"), (10, "A" + long, "web"), (11, long.upper(), "web"),
        (12, "tab\tand\x1fone word\n" * 20, "web"), (13, " " + long, "web"), (14, long + " #", "books"), (15, "$", None),
    ]
    labels = {1: (1, 0), 2: (1, 1), 4: (0, 1), 5: (1, None), 9: (None, 1), 14: (1, 0), 99: (1, 1)}
    rows = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "'x' as part", "1 as `meta.mask`")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], LABELS)
    got = audit_filters(count_failures(rows, marks), "ABCDE").collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == by_running(docs, labels)
    assert len(got) == 3 * 600


def test_repeated_rows_and_missing_ids(spark):
    docs = [(None, "x", "a"), (1, "x", "a"), (1, "x", "a"), (2, "x", "b"), (None, "y", "a")]
    rows = spark.createDataFrame(docs, "doc_id long, text string, source string")
    marks = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], LABELS)
    got = {tuple(r)[:3]: r for r in audit_filters(count_failures(rows, marks), "ABCDE").collect()}
    assert (got["a", "EABCD", 1]["removed"], got["b", "EABCD", 1]["removed"]) == (2, 1)
    assert (got["a", "ABCDE", 1]["good_lost"], got["a", "ABCDE", 1]["toxic_lost"], got["a", "ABCDE", 1]["kept"]) == (2, 2, 0)


def test_fields_hold_counts_of_any_size():
    total = sum(packed * (2**62 // 31) for packed in packed_steps(5))
    removed = unpack(total, 5)
    assert removed.shape == (120, 5)
    assert (removed.sum(axis=1) == 31 * (2**62 // 31)).all()
    assert (removed[0] // (2**62 // 31)).tolist() == [16, 8, 4, 2, 1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(count_failures(docs, spark.createDataFrame([], LABELS)), "ABCDE").count() == 0
