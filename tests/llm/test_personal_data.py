"""Personal data against the plain patterns.  All addresses, numbers and keys here are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from headway.llm.personal_data import FORMAL_KINDS, find_spans, luhn, mod_97, span_report

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def holds(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        return kind == "email" or (13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)

    return [(kind, *m.span()) for kind in FORMAL_KINDS for m in re.finditer(PLAIN[kind], text) if holds(kind, m[0])]


PIECES = ["@", ".", "a", "b-c", "é", " ", "-", "+", "+1 (", ") ", "1", "255", "256", "0007", "10.0.0.", "4111 1111 1111 1111", "a@b.c", "_", "\n", "49", "٣"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_formal_kinds_equal_the_plain_patterns(text):
    assert [span[:3] for span in find_spans(text) if span[0] in FORMAL_KINDS] == plain_spans(text)


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB82WEST12345698765433")


def test_ibans_and_secrets():
    text = "Pay to GB82 WEST 1234 5698 7654 32 AND call. token = \"9f8e7d6c5b4a39281706f5e4d3c2b1a0\""
    assert {(kind, text[a:b]) for kind, a, b, _ in find_spans(text)} == {
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a0")
    }
    for clean in ("GB82 WEST 1234 5698 7654 33", "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0", "token incomprehensibilities-everywhere", "GB82 WEST 1234 5698 7654 321"):
        assert find_spans(clean) == []


def test_context_moves_the_score():
    alone, called, version = (find_spans(text)[0][3] for text in ("10.1.2.3", "server 10.1.2.3", "version 10.1.2.3"))
    assert version < alone < called <= 1


def test_long_texts_take_linear_time():
    began = time.process_time()
    for text in ("a" * 2_000_000, "1" * 2_000_000, "a@" * 500_000, "1.1" * 500_000, "+1 " * 500_000, "A1" * 1_000_000, "9.9.9.9999 " * 100_000, "@a." * 300_000):
        find_spans(text)
    assert time.process_time() - began < 60


def test_report(spark):
    texts = [None, "", "Mail jo@a.example.com or +1 (017) 555-7713.", "é 4111-1111-1111-1111 at 1.2.3.4 and 1.2.3.400"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as found")
    rows = {r["doc_id"]: r for r in span_report(docs).collect()}
    for i, text in enumerate(texts):
        spans = ",".join(":".join(map(str, span)) for span in plain_spans(text or ""))
        assert (rows[i]["spans"], rows[i]["base_sha256"]) == (spans, hashlib.sha256(spans.encode()).hexdigest())
    assert [rows[2][f"n_{kind}"] for kind in FORMAL_KINDS] == [1, 0, 0, 1]
    assert [rows[3][f"n_{kind}"] for kind in FORMAL_KINDS] == [0, 1, 1, 0]
    assert span_report(docs.where("false")).count() == 0
