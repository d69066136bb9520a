"""Detection of licences in texts by ordered signature rules.

A text is reduced to its words; a phrase of interest is found wherever its
words stand in a row.  Around these phrases, several hundred signature rules
name licences: each is a regular expression over the words, tried only if a
text holds plain words that every match of it must contain.  Rules have a priority; a detection that lies within one of
higher priority (or the same priority and greater length) is suppressed, so
"apache license version 2" doesn't also count as a bare mention.

Words are runs of ASCII letters and digits and of all characters beyond
ASCII, with A-Z lower-cased.  A null or empty text has no words and no
detections.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label; name; short name; words of its web address.  All but the label are
#: regular expressions over lower-case words.  Each of their alternatives begins
#: with plain words, by which texts are searched first.
LICENSES = """
mit; mit; mit; opensource org licenses mit
mit-0; mit no attribution; mit 0; opensource org licenses mit 0
apache-1.1; apache(?: software)? licen[sc]e(?: version)? 1 1; apache 1 1; apache org licenses license 1 1
apache-2; apache(?: software)? licen[sc]e(?: version)? v?2(?: 0)?; apache 2 0; apache org licenses license 2 0
bsd-2-clause; simplified bsd|bsd 2 clause|2 clause bsd; bsd 2 clause; opensource org licenses bsd 2 clause
bsd-3-clause; new bsd|modified bsd|bsd 3 clause|3 clause bsd; bsd 3 clause; opensource org licenses bsd 3 clause
isc; isc; isc; opensource org licenses isc
zlib; zlib(?: libpng)?; zlib; opensource org licenses zlib
boost-1.0; boost software licen[sc]e(?: version 1 0)?; bsl 1 0; boost org license 1 0
gpl-1; gnu general public licen[sc]e(?: version| v)? ?1(?: 0)?; gpl 1 0(?: only| or later)?; gnu org licenses gpl 1 0
gpl-2; gnu general public licen[sc]e(?: version| v)? ?2(?: 0)?; gpl 2 0(?: only| or later)?; gnu org licenses(?: old licenses)? gpl 2 0
gpl-3; gnu general public licen[sc]e(?: version| v)? ?3(?: 0)?; gpl 3 0(?: only| or later)?; gnu org licenses gpl 3 0
lgpl-2.1; gnu lesser general public licen[sc]e(?: version| v)? ?2(?: 1)?; lgpl 2 1(?: only| or later)?; gnu org licenses(?: old licenses)? lgpl 2 1
lgpl-3; gnu lesser general public licen[sc]e(?: version| v)? ?3(?: 0)?; lgpl 3 0(?: only| or later)?; gnu org licenses lgpl 3 0
agpl-3; gnu affero general public licen[sc]e(?:(?: version| v)? ?3(?: 0)?)?; agpl 3 0(?: only| or later)?; gnu org licenses agpl 3 0
gfdl-1.3; gnu free documentation licen[sc]e(?: version 1 [123])?; gfdl 1 [123]; gnu org licenses fdl
mpl-1.1; mozilla public licen[sc]e(?: version| v)? ?1 1; mpl 1 1; mozilla org mpl 1 1
mpl-2; mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?; mpl 2 0; mozilla org mpl 2 0
epl-1; eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?; epl 1 0; eclipse org legal epl v10
epl-2; eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?; epl 2 0; eclipse org legal epl 2 0
cddl-1; common development and distribution licen[sc]e(?: version 1 0)?; cddl 1 [01]; opensource org licenses cddl 1 0
cpl-1; common public licen[sc]e(?: version 1 0)?; cpl 1 0; opensource org licenses cpl1 0
eupl-1.2; european union public licen[sc]e(?: version| v)?(?: 1 [12])?; eupl 1 [12]; joinup ec europa eu software page eupl
artistic-1; artistic licen[sc]e(?: version)? 1 0; artistic 1 0; opensource org licenses artistic 1 0
artistic-2; artistic licen[sc]e(?: version)? 2(?: 0)?; artistic 2 0; opensource org licenses artistic 2 0
ofl-1.1; sil open font licen[sc]e(?: version 1 1)?; ofl 1 1; scripts sil org ofl
unlicense; unlicense; unlicense; unlicense org
wtfpl; do what the [a-z*]+ you want to public licen[sc]e; wtfpl; wtfpl net
python-2; python software foundation licen[sc]e(?: version 2)?; psf 2 0; docs python org 3 license
postgresql; postgresql licen[sc]e; postgresql; opensource org licenses postgresql
openssl; openssl licen[sc]e; openssl; openssl org source license
php-3; php licen[sc]e(?: version 3(?: 01)?)?; php 3 0(?: 1)?; php net license 3
ruby; ruby licen[sc]e; ruby; ruby lang org en about license
json; json licen[sc]e; json; json org license
ms-pl; microsoft public licen[sc]e; ms pl; opensource org licenses ms pl
ms-rl; microsoft reciprocal licen[sc]e; ms rl; opensource org licenses ms rl
elastic-2; elastic licen[sc]e(?: version)? 2(?: 0)?; elastic 2 0; elastic co licensing elastic license
sspl-1; server side public licen[sc]e(?: version 1)?; sspl 1 0; mongodb com licensing server side public license
busl-1.1; business source licen[sc]e(?: version)?(?: 1 1)?; busl 1 1; mariadb com bsl11
cc0-1; creative commons cc0(?: 1 0)?(?: universal)?|cc0(?: 1 0)?(?: universal)?; cc0 1 0; creativecommons org publicdomain zero 1 0
cc-by; creative commons attribution(?! non| share| no)(?: international| unported)?|cc by(?! nc| sa| nd)(?: international| unported)?; cc by [1234] [05]; creativecommons org licenses by [1234] [05]
cc-by-sa; creative commons attribution share ?alike|cc by sa; cc by sa [1234] [05]; creativecommons org licenses by sa
cc-by-nd; creative commons attribution no ?deriv[a-z]*|cc by nd; cc by nd [1234] [05]; creativecommons org licenses by nd
cc-by-nc; creative commons attribution non ?commercial(?! share| no)|cc by nc(?! sa| nd); cc by nc [1234] [05]; creativecommons org licenses by nc(?! sa| nd)
cc-by-nc-sa; creative commons attribution non ?commercial share ?alike|cc by nc sa; cc by nc sa [1234] [05]; creativecommons org licenses by nc sa
cc-by-nc-nd; creative commons attribution non ?commercial no ?deriv[a-z]*|cc by nc nd; cc by nc nd [1234] [05]; creativecommons org licenses by nc nd
odbl-1; open (?:data commons open )?database licen[sc]e(?: v?1 0)?; odbl 1 0; opendatacommons org licenses odbl
ogl-3; open government licen[sc]e(?: v?[123](?: 0)?)?; ogl uk [123] 0; nationalarchives gov uk doc open government licence
"""

#: Sentences by which a full licence text shows: label; expression.
SENTENCES = """
mit; permission is hereby granted free of charge to any person obtaining a copy
isc; permission to use copy modify and or distribute this software for any purpose with or without fee
bsd; redistribution and use in source and binary forms with or without modification
gpl; you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e
unlicense; this is free and unencumbered software released into the public domain
proprietary; all rights reserved
"""

#: How a licence may be named: priority, score, letters that every match holds,
#: and the expression around a column of LICENSES (1 name, 2 short name, 3 address).
FORMS = (
    (5, 1.0, "spdx", "spdx licen[sc]e identifier (?:{2})"),
    (4, 0.95, " under ", "(?:licensed|released|distributed|published|made available|available|provided) under (?:the )?(?:terms of )?(?:the |a )?(?:{1}|{2})(?: licen[sc]e)?"),
    (4, 0.95, "", "(?:https? )?(?:www )?(?:{3})"),
    (3, 0.8, "licen", "(?:licen[sc]e|licen[sc]ed) (?:is )?(?:the )?(?:{1}|{2})"),
    (2, 0.7, "licen", "(?:{1}|{2}) licen[sc]e"),
)


@dataclass(frozen=True)
class Rule:
    """A match holds ``sign``, and at the start of a word one of ``openings``."""

    label: str
    priority: int
    score: float
    sign: bytes
    openings: tuple[bytes, ...]
    pattern: re.Pattern[bytes]


def openings(expression: str) -> list[str]:
    """The plain words with which each alternative of an expression begins."""
    alternatives = re.split(r"\|(?![^(]*\))", expression)
    return [re.match(r"(?:[a-z0-9 ](?![?*]))*", x)[0] for x in alternatives]


def _rule(label: str, priority: int, score: float, sign: str, parts: list[str], expression: str) -> Rule:
    words = tuple(f" {x}".encode() for part in parts for x in openings(part))
    return Rule(label, priority, score, sign.encode(), words, re.compile(f"(?<![^ ])(?:{expression})(?![^ ])".encode()))


def signature_rules() -> list[Rule]:
    """All rules, those of highest priority first."""
    rules = []
    for line in LICENSES.strip().splitlines():
        columns = line.split("; ")
        for priority, score, sign, form in FORMS:
            parts = [columns[i] for i in (1, 2, 3) if f"{{{i}}}" in form]
            rules.append(_rule(columns[0], priority, score, sign, parts, form.format(*columns)))
    for line in SENTENCES.strip().splitlines():
        label, expression = line.split("; ")
        rules.append(_rule(label, 3, 0.9 if label != "proprietary" else 0.3, "", [expression], expression))
    return sorted(rules, key=lambda rule: -rule.priority)


_NOT_WORD = bytes(c for c in range(128) if not (48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122))
_WORDS = bytes.maketrans(bytes(range(65, 91)) + _NOT_WORD, bytes(range(97, 123)) + b" " * len(_NOT_WORD))


def outermost(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Detections (start, end, rule) not contained in one of higher priority, or in a longer one of the same, in text order.

    Of equal ones the first label stays.  One pass in text order per priority
    compares each end with the furthest end of all that began before.
    """
    kept, starts, reach = [], [], []
    found = sorted(found, key=lambda x: (x[0], -x[1], x[2].label))
    for priority in sorted({rule.priority for _, _, rule in found}, reverse=True):
        furthest = -1
        for start, end, rule in found:
            if rule.priority == priority:
                before = bisect_right(starts, start)
                if end > furthest and (not before or end > reach[before - 1]):
                    kept.append((start, end, rule))
                furthest = max(furthest, end)
        above = [x for x in found if x[2].priority >= priority]
        starts, reach = [x[0] for x in above], list(accumulate((x[1] for x in above), max))
    return sorted(kept, key=lambda x: x[:2])


class Scanner:
    """Finds phrases and signatures in texts."""

    def __init__(self, phrases: dict[str, str]):
        self.phrases = [(label, phrase.encode(), re.compile(f"(?<![^ ])(?={re.escape(phrase)}(?![^ ]))".encode())) for phrase, label in phrases.items()]
        self.rules = signature_rules()
        self.gates = []
        for sign in sorted({rule.sign for rule in self.rules}):
            rules = [rule for rule in self.rules if rule.sign == sign]
            words = sorted({x[1:] for rule in rules for x in rule.openings})
            self.gates.append((sign, re.compile(b" (?:" + b"|".join(words) + b")"), rules))

    def candidates(self, data: bytes) -> list[Rule]:
        """The rules that may match in ``data``, words parted by single spaces."""
        data = b" " + data
        return [
            rule for sign, gate, rules in self.gates if sign in data and gate.search(data)
            for rule in rules if any(words in data for words in rule.openings)
        ]

    def scan(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        """Number of words, places of phrases, and detections that no other suppresses."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
        data = b" ".join(words)
        spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        index = lambda at: int(np.searchsorted(spaces, at))
        places = [
            {"label": label, "word": index(m.start())}
            for label, phrase, pattern in self.phrases if phrase in data
            for m in pattern.finditer(data)
        ]
        found: list[tuple[int, int, Rule]] = []
        for rule in self.candidates(data):
            found += [(m.start(), m.end(), rule) for m in rule.pattern.finditer(data)]
        detections = [{"label": rule.label, "first": index(start), "last": index(end), "score": rule.score} for start, end, rule in outermost(found)]
        return len(words), places, detections


_SCHEMA = "n_words long, phrases array<struct<label: string, word: long>>, detections array<struct<label: string, first: long, last: long, score: double>>"
_TYPES = [
    pa.int64(),
    pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])),
    pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])),
]


def _scan(phrases: dict[str, str]) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases)
        for batch in batches:
            rows = [scanner.scan(text.as_py()) for text in batch["text"]]
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch(
                [batch["id"], *(pa.array(c, kind) for c, kind in zip(columns, _TYPES, strict=True))], names=["id", "n_words", "phrases", "detections"]
            )

    return scan


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find licences in every text.

    Returns one row per row of ``docs``: the id, n_words, phrases (label and
    first word of every place where one of ``phrases`` stands) and detections
    (label, first and last word, and score from 0 to 1 of the signatures that
    remain after suppression), both in text order.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    scanned = texts.mapInArrow(_scan(phrases), f"id {dict(docs.dtypes)[id_column]}, {_SCHEMA}")
    return scanned.withColumnRenamed("id", id_column)


def license_report(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per document: places of the phrases, labels with and without the signatures', and the best score."""
    words = F.transform("phrases", lambda p: p["word"])
    base = F.transform("phrases", lambda p: p["label"])
    found = F.transform("detections", lambda d: d["label"])
    listed = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    sure = F.when(F.size("phrases") > 0, 0.9).otherwise(0.0)
    return scan_licenses(docs, phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, found)).alias("labels"),
        F.greatest(sure, F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0))).alias("score"),
    )
