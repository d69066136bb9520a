"""Quality rules: how far a text's make-up is from that of its language.

For every language, the corpus itself gives two reference histograms: of
character classes and of very common words.  Only texts that could be prose
count, each with equal weight, so neither junk nor a few endless texts can shape
a reference.  A text is compared with the references by Jensen-Shannon distance
and judged by the closest language, so a wrong language label does no harm.
Short texts have ragged histograms; each distance therefore applies only from a
minimum length on.  Texts without a language, or in one with too little text for
a reference, can't be compared: they need only look like prose in some script.
The plain rules on length and repetition come first for all.

Words are what lies between ASCII white space.  A null or empty text has no
words and fails.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.words import word_runs

LEAST_WORDS = 10
MOST_REPEATED = 20
CLASS_CHARS = 200
COMMON_WORDS = 100
CLASS_DISTANCE = 0.28
WORD_DISTANCE = 0.34
#: Characters of text that a language needs for a reference.
REFERENCE_CHARS = 25 * CLASS_CHARS
#: References are kept for this many languages, those with most text.
MOST_LANGUAGES = 5000
#: In prose of any script, letters are at least this share of what isn't white space, and symbols at most that.
LEAST_LETTERS = 0.6
MOST_SYMBOLS = 0.1
#: Weight of a text in the references, spread over its histograms.
TEXT_WEIGHT = 10_000

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

#: Very common words of several languages.
COMMON = """
the of and to in a is that it for on was with as be at by are this from or an have not which you were but all
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach
de la le et les des en un du une que est pour qui dans a par plus pas au sur se ne ce il sont avec son
de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este
"""
_COMMON = np.unique([word_runs(word.encode(), 1)[0] for word in set(COMMON.split())])

_CLASSES = 8
_CLASS = np.full(256, 7, np.uint8)
_CLASS[128:] = 0
for _number, _members in enumerate(["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", SPACES, ".,;:!?", "'\"()-/"]):
    _CLASS[[ord(c) for c in _members]] = _number
_CLASS[128:192] = 8  # later bytes of a character aren't counted


def measure(text: str | None) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Base counts of a text, and its histograms of character classes and common words.

    The counts are n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words.  Histogram places: letters beyond ASCII, small letters,
    capitals, digits, white space, stops, other punctuation, symbols; and each
    common word, then all others.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if len(words) >= 5:
        _, which, count = np.unique(word_runs(b" ".join(words), 5), return_inverse=True, return_counts=True)
        again = np.concatenate((count[which] > 1, np.zeros(4, bool)))
        covered = again.copy()
        for shift in range(1, 5):
            covered[shift:] |= again[:-shift]
        repeated = int(covered.sum())
    counts = [
        len(words), len(text) - sum(text.count(c) for c in SPACES), sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), repeated,
    ]
    classes = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=_CLASSES + 1)[:_CLASSES]
    plain = b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(None, b".,;:!?\"()").split())
    common = np.zeros(len(_COMMON) + 1, np.int64)
    if plain:
        runs = word_runs(plain, 1)
        at = np.searchsorted(_COMMON, runs).clip(max=len(_COMMON) - 1)
        np.add.at(common, np.where(_COMMON[at] == runs, at, len(_COMMON)), 1)
    return counts, classes, common


def base_failure(counts: list[int]) -> bool:
    """Too few words, or too many of them in repeated runs of five."""
    return counts[0] < LEAST_WORDS or 100 * counts[4] > MOST_REPEATED * counts[0]


def like_prose(classes: np.ndarray) -> bool:
    """Whether a histogram of character classes could be that of prose, whatever its script."""
    seen = max(classes.sum() - classes[4], 1)
    return bool(classes[:3].sum() >= LEAST_LETTERS * seen and classes[7] <= MOST_SYMBOLS * seen)


def distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of a histogram to each reference."""
    p = counts / max(counts.sum(), 1)
    middle = (p + references) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        part = lambda x: np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=-1)
        return np.sqrt(np.clip((part(np.broadcast_to(p, references.shape)) + part(references)) / 2, 0, 1))


class References(NamedTuple):
    """Languages, and one row for each with both histograms as shares."""

    langs: list[str]
    table: np.ndarray


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Histograms added up over each language's sound texts, per task, and the characters of these texts."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            counts, classes, common = measure(text.as_py())
            if lang is not None and not base_failure(counts) and like_prose(classes):
                shares = [np.rint(part * (TEXT_WEIGHT / max(part.sum(), 1))).astype(np.int64) for part in (classes, common)]
                both = np.concatenate((*shares, [classes.sum()]))
                sums[lang] = sums[lang] + both if lang in sums else both
    langs = list(sums)
    places = np.arange(_CLASSES + len(_COMMON) + 2)
    yield pa.record_batch(
        [
            pa.array([lang for lang in langs for _ in places], pa.string()),
            pa.array(np.tile(places, len(langs)), pa.int64()),
            pa.array(np.concatenate([sums[x] for x in langs]) if langs else [], pa.int64()),
        ],
        names=["lang", "place", "n"],
    )


def language_references(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> References:
    """References of all languages with at least REFERENCE_CHARS characters of text.

    Texts that fail the base rules or aren't like prose don't count, nor do
    those without a language.
    """
    texts = docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text"))
    sums = texts.mapInArrow(_totals, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    by_lang = sums.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("place", "n"))).alias("places"), F.max(F.when(F.col("place") > _CLASSES + len(_COMMON), F.col("n"))).alias("chars")
    )
    rows = by_lang.where(F.col("chars") >= REFERENCE_CHARS).orderBy(F.desc("chars"), "lang").limit(MOST_LANGUAGES).select("lang", "places.n").collect()
    table = np.array([row["n"][:-1] for row in rows], float).reshape(len(rows), _CLASSES + len(_COMMON) + 1)
    for part in (table[:, :_CLASSES], table[:, _CLASSES:]):
        part /= np.maximum(part.sum(axis=1, keepdims=True), 1)
    return References([row["lang"] for row in rows], table)


def judge(text: str | None, lang: str | None, references: References) -> dict:
    """Base counts, distances to the closest language and verdict.

    A distance is null below its minimum length, and if ``lang`` has no
    reference; a text of CLASS_CHARS or more must then be like prose.
    """
    counts, classes, common = measure(text)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = dict(zip(names, counts, strict=True)) | {"base_failed": base_failure(counts), "class_distance": None, "word_distance": None}
    far = False
    if lang not in references.langs:
        far = classes.sum() >= CLASS_CHARS and not like_prose(classes)
    else:
        if classes.sum() >= CLASS_CHARS:
            found["class_distance"] = float(distance(classes, references.table[:, :_CLASSES]).min())
        if common.sum() >= COMMON_WORDS:
            found["word_distance"] = float(distance(common, references.table[:, _CLASSES:]).min())
        far = (found["class_distance"] or 0) > CLASS_DISTANCE or (found["word_distance"] or 0) > WORD_DISTANCE
    return found | {"kept": not found["base_failed"] and not far}


VERDICT = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,"
    " base_failed: boolean, kept: boolean, class_distance: double, word_distance: double>"
)
_VERDICT = pa.struct(
    [*((x, pa.int64()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
     ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("class_distance", pa.float64()), ("word_distance", pa.float64())]
)


def quality_verdict(text: Column, references: References, lang_column: str = "lang") -> Column:
    """The verdict of ``judge`` on a text column and its language, as a struct."""

    @F.arrow_udf(VERDICT)
    def verdict(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, langs in parts:
            yield pa.array([judge(text.as_py(), lang, references) for text, lang in zip(texts, langs.to_pylist(), strict=True)], _VERDICT)

    return verdict(text.cast("string"), F.col(lang_column).cast("string"))
