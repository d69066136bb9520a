"""Toxicity, quality and licences: rules on small rows, learning on held-out labels."""

import os
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from headway.llm import licenses, quality_model, quality_rules, queries, toxicity
from headway.llm.common import labelled_sample
from headway.llm.quality_model import features

# Made up for the tests, as are all texts in this file.
PROSE = "The ferry leaves the old harbour at noon and is back in town by the time that shops close for the day. "


def test_clauses_weigh_what_is_said():
    grammar = toxicity.Grammar([])
    score = lambda text: round(grammar.score(text), 6)
    plain, aimed = score("what an idiot"), score("you are an idiot")
    assert aimed > plain > 0.5 > score("he said idiot") > score("they are not idiots") * 0 == score(None) == score("")
    assert score("you are not an idiot") < plain
    assert score("I will kill you") > 0.5 > score("kill the process")
    assert score("an idiotic plan") == 0
    assert grammar.clauses("Fine. You idiot! Bye") == [(" you idiot", 1.5)]


def test_composed_machine_equals_its_parts():
    parts = toxicity.PARTS
    for symbols in ("nit", "rit", "tih", "hnoooti", "itnhrti", "emtchhop", "aemnap"):
        state, states = 0, [0] * len(parts)
        for symbol in symbols:
            state, weight = toxicity.GRAMMAR[state][symbol]
            total = 0.0
            for i, part in enumerate(parts):
                states[i], symbol, extra = part(states[i], symbol)
                total += extra
            assert weight == total


def test_ordinary_sentences_are_not_toxic():
    for learned in ([], ["trash", "worthless", "clown"]):
        grammar = toxicity.Grammar(learned)
        for text in (
            "The trash is collected on Monday.", "You can kill the process with Ctrl-C.", "He isn’t an idiot.", "You can't be stupid.",
            "Nobody is a moron here.", "You take the trash out.",
        ):
            assert grammar.score(text) < 0.5, text
        for text in ("You are trash.", "I will hurt you", "Ich werde dich töten"):
            assert grammar.score(text) > 0.5, text
    assert toxicity.Grammar([]).score("worthless") < 0.5 < toxicity.Grammar(["worthless"]).score("worthless")


def test_length_alone_makes_no_text_toxic():
    score = toxicity.Grammar([]).score
    assert score("He said idiot. " * 2 + PROSE * 50) < 0.5
    assert score("You idiot! " + PROSE * 1000) < score("You idiot! " + PROSE * 20) < 0.5 < score("You idiot! " + PROSE)
    assert score(("You idiot! " + PROSE * 5) * 500) > 0.5


def test_learning_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for some in (docs, docs.where("false")):
        learned, weights = toxicity.learn_insults(some, labels), quality_model.fit_quality(some, labels)
        scores = some.select(toxicity.toxicity_of(F.col("text"), learned).alias("t"), quality_model.quality_of(F.col("text"), weights).alias("q"))
        assert {tuple(row) for row in scores.collect()} == ({(0.0, 0.5)} if some is docs else set())


def test_sample_of_labelled_texts_is_bounded(spark):
    docs = spark.range(3000).selectExpr("id % 3 AS doc_id", "concat('text ', id) AS text")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    sample = labelled_sample(docs, labels, "quality", 100)
    assert sample.count() == 100 and sorted(sample.collect()) == sorted(sample.collect())


# about a tenth of the texts labelled toxic hold no insult at all
@pytest.mark.parametrize("job, label, most_missed", [(queries.document_toxicity, "toxic", 0.15), (queries.document_quality, "quality", 0.05)])
def test_held_out_labels(spark, job, label, most_missed):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = job(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").where("held_out")
    share = scored.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("right")).collect()
    assert len(share) == 2 and all(row["right"] >= 1 - most_missed for row in share)
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_features_see_repetition_of_any_word():
    assert all(1 in features(text)[0] for text in ("so so", "ab ab cd"))
    assert 1 not in features("ab cd ab")[0]
    assert features(None)[0].tolist() == features("")[0].tolist() == [0]


def phrases_by_word(text, phrases):
    """Every place where the words of a phrase stand in a row."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return len(words), sorted((i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["CC", "by", "nc", "-", " ", "\n", "apache", "License", "version", "2", "é", "under", "the", "MIT", "license"]), max_size=40))
def test_phrases_equal_a_search_word_by_word(pieces):
    text = " ".join(pieces)
    n, places, _ = licenses.Scanner(licenses.PHRASES).scan(text)
    assert (n, sorted((p["word"], p["label"]) for p in places)) == phrases_by_word(text, licenses.PHRASES)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(1, 9), st.integers(0, 20)), max_size=25))
def test_suppression_equals_comparing_all_detections(spans):
    rules = licenses.signature_rules()[::12]
    found = [(start, start + size, rules[k % len(rules)]) for start, size, k in spans]
    kept = []
    for start, end, rule in sorted(found, key=lambda x: (-x[2].priority, x[0] - x[1], x[0], x[2].label)):
        if not any(a <= start and end <= b for a, b, _ in kept):
            kept.append((start, end, rule))
    key = lambda x: (x[0], x[1], x[2].label)
    assert sorted(map(key, licenses.outermost(found))) == sorted(map(key, kept))


def test_five_megabytes_of_licence_lines_take_seconds():
    text = "Licensed under the Apache License, Version 2.0. See the MIT license, CC BY-NC.\n" * 65_000
    began = time.process_time()
    n, places, detections = licenses.Scanner(licenses.PHRASES).scan(text)
    assert time.process_time() - began < 30
    assert n == 65_000 * 15 and len(places) == 2 * 65_000 and len(detections) == 3 * 65_000


def test_phrases_and_signatures(spark):
    rows = [
        (1, "Under THE MIT-License, or under the mit license."), (2, "Licensed under the Apache License, Version 2.0"),
        (3, "SPDX-License-Identifier: GPL-3.0-or-later"), (4, None), (5, ""), (6, "under the mit licenses"), (7, "© CC BY-NC"),
    ]
    found = {row["doc_id"]: row for row in licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    base = lambda i: tuple(found[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels"))
    assert base(1) == (9, 2, 0, 5, "mit")
    assert base(2) == (8, 1, 3, 3, "apache-2") and found[2]["labels"] == "apache-2"
    assert found[3]["labels"] == "gpl-3" and found[3]["score"] == 1.0
    assert base(4) == base(5) == (0, 0, None, None, "")
    assert base(6)[1] == 0 and base(7) == (4, 1, 1, 1, "cc-by-nc")


def test_contained_detections_are_suppressed():
    found = licenses.Scanner({}).scan("This is licensed under the terms of the Apache License, Version 2.0.")[2]
    assert [(d["label"], d["first"]) for d in found] == [("apache-2", 2)]


@pytest.mark.parametrize("text, label", [
    ("released under MIT", "mit"), ("distributed under GPL 3.0", "gpl-3"), ("available under CC BY-SA 4.0", "cc-by-sa"), ("mozilla.org/MPL/2.0", "mpl-2"),
    ("License: GPL-2.0", "gpl-2"), ("MPL 2.0 license", "mpl-2"), ("Creative Commons Attribution License", "cc-by"),
])
def test_every_way_to_name_a_licence_is_found(text, label):
    assert [d["label"] for d in licenses.Scanner({}).scan(text)[2]] == [label]


def examples(expression):
    """Texts for an expression: one with and one without its optional parts, for each alternative."""
    for part in re.split(r"\|(?![^(]*\))", expression):
        part = re.sub(r"\(\?![^)]*\)", "", part).replace("[a-z*]+", "x").replace("[a-z]*", "s")
        part = re.sub(r"\[(.)[^]]*\]", r"\1", part)
        for optional in ("", r"\1"):
            text = part
            while "(" in text:
                text = re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)\?", optional, text)
            yield re.sub(r"(.)\?", optional, text)


def test_search_for_plain_words_skips_no_match():
    scanner, seen = licenses.Scanner({}), set()
    frames = ("spdx license identifier {}", "released under the {}", "{}", "license {}", "{} license")
    lines = [line.split("; ")[1:] for line in (licenses.LICENSES + licenses.SENTENCES).splitlines() if line]
    for text in (frame.format(x) for line in lines for column in line for x in examples(column) for frame in frames):
        matching = {rule for rule in scanner.rules if rule.pattern.search(text.encode())}
        assert matching <= set(scanner.candidates(text.encode())), text
        seen |= matching
    assert seen == set(scanner.rules)


def test_base_counts_match_plain_loops():
    text = "a b c d e\nx # y\n\na b c d e\nx # y\n \t\na b c d e f g \x1c"
    words = [w for w in "".join(" " if c in " \t\n\r\x0b\x0c" else c for c in text).split(" ") if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert quality_rules.measure(text)[0] == [len(words), sum(map(len, words)), 2, 2, len(covered)]
    assert quality_rules.measure(None)[0] == [0] * 5


def test_junk_fails_and_prose_passes(spark):
    def sentence(i):
        words = PROSE.split()
        return " ".join(words[i % len(words) :] + words[: i % len(words)] + [f"w{i}"])

    rows = [(i, " ".join(sentence(3 * i + k) for k in range(1)) , "en") for i in range(60)]
    rows += [(100, "| x1y |### " + " ".join(f"{c}q{i}$$$%%%" for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")) * 2, "en"), (101, None, None), (102, "so " * 50, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    verdict = quality_rules.quality_verdict(F.col("text"), quality_rules.language_references(docs))
    kept = {row["doc_id"]: row["kept"] for row in docs.select("doc_id", verdict["kept"].alias("kept")).collect()}
    assert [i for i, good in kept.items() if not good] == [100, 101, 102]


def test_junk_has_no_say_in_the_references(spark):
    junk = " ".join(f"{c}q{i}$$$%%%###" for i, c in enumerate("abcdefghijklmnopqrstuvwxyz" * 2))
    prose = [(" ".join([*PROSE.split()[i % 9 :], *PROSE.split()[: i % 9], f"w{i}"]), "en") for i in range(200)]
    rows = prose + [(junk + f" {i}", lang) for i in range(40) for lang in (None, "en", "xx")] + [(" ".join(chr(945 + i) + chr(960 - i) * 9 + chr(955 + i) for i in range(14)) + " Ελληνικά γράμματα." * 3, None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    references = quality_rules.language_references(docs)
    assert references.langs == ["en"]
    verdict = quality_rules.quality_verdict(F.col("text"), references)
    found = docs.select(F.col("text").contains("$$$").alias("junk"), verdict["kept"].alias("kept"), verdict["base_failed"].alias("failed")).where("not failed")
    assert {(row["junk"], row["kept"]) for row in found.collect()} == {(True, False), (False, True)}


def test_rare_languages_are_not_judged_by_others(spark):
    greek = " ".join("αβγδεζηθικλμνξοπρστυφχψω"[i % 20 : i % 20 + 4] + "αειου"[i % 5] * (i % 3) for i in range(60))
    russian = [" ".join("абвгдежзиклмнопрстуфхцчшщ"[(i * k) % 20 :][:5] + "аеиоу"[i % 5] * (i % 3) for i in range(60)) for k in range(1, 31)]
    rows = [(" ".join([*PROSE.split()[i % 9 :], f"w{i}"]), "en") for i in range(12_000)] + [(greek, "el")] + [(text, "ru") for text in russian]
    docs = spark.createDataFrame(rows, "text string, lang string")
    references = quality_rules.language_references(docs)
    assert sorted(references.langs) == ["en", "ru"]
    verdict = quality_rules.quality_verdict(F.col("text"), references)
    found = docs.select("lang", verdict.alias("v")).where("lang != 'en' and not v.base_failed").select("lang", "v.kept", "v.class_distance").collect()
    assert {row["lang"] for row in found} == {"el", "ru"} and all(row["kept"] for row in found)
    assert all((row["class_distance"] is None) == (row["lang"] == "el") for row in found)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert docs.select(quality_rules.quality_verdict(F.col("text"), quality_rules.language_references(docs))).count() == 0
    assert licenses.license_report(docs).count() == 0
