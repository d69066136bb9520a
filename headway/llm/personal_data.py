"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their scores.

E-mail and IP addresses, payment cards and phone numbers are recognised by
form (cards by the Luhn checksum too) and always reported; IBANs must have
their country's length and leave 1 modulo 97; long random strings count as
secrets only if a word such as "token" or "password" stands nearby.  Words near
a span raise its score ("call", "card") or lower it ("version", "isbn"), so
that users can set their own threshold.

Every pattern takes linear time, also on texts that are one endless word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds recognised by form alone, in the order of reports; all others follow.
FORMAL_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FORMAL_KINDS, "iban", "secret")
LEAST_SCORE = 0.5
NEARBY = 40

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+")

#: Length of an IBAN by country.
IBAN_LENGTHS = dict(re.findall(r"(\w\w)(\d\d)", """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 ES24 FI18 FO18 FR27
    GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IS26 IT27 JO30 KW30 KZ20 LB28 LI21 LT20 LU20 LV21 MC27 MD24
    ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SE24 SI19 SK24 SM27 TN24 TR26 UA29
"""))

#: Score of a span whose form and checksum are right.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "secret": 0.3}
#: Words that speak for a kind when they stand within NEARBY characters, and words that speak against any.
FOR = {
    "email": "mail contact write schreib écri escrib",
    "ip": "ip address server host client login adresse dirección",
    "card": "card visa mastercard amex credit payment karte carte tarjeta",
    "phone": "phone call tel mobile fax whatsapp telefon téléphone teléfono",
    "iban": "iban account bank konto compte cuenta rekening",
    "secret": "token secret password passwd api_key apikey api-key access_key private_key credential bearer",
}
AGAINST = "version isbn issn doi sample placeholder"
_FOR = {kind: re.compile(rf"(?<![^\W_])(?:{'|'.join(map(re.escape, words.split()))})") for kind, words in FOR.items()}
_AGAINST = re.compile(rf"\b(?:{'|'.join(AGAINST.split())})\b")

Span = tuple[str, int, int, float]


def luhn(digits: str) -> bool:
    """Whether the last digit is right by the Luhn formula."""
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an IBAN without blanks leaves 1 modulo 97."""
    return int("".join(str(int(x, 36)) for x in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back over the characters of a name, but not into the address before."""
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        end = found.end() if found else at + 1
        at = text.find("@", end)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for found in _IP.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            yield found.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 13:
            digits = found[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if 9 <= sum(map(found[0].count, "0123456789")) <= 15:
            yield found.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for found in _IBAN.finditer(text):
        places = [at for at, x in enumerate(found[0]) if x != " "]
        size = int(IBAN_LENGTHS.get(found[0][:2], 99))
        if size <= len(places):
            end = places[size - 1] + 1
            whole = not text[found.start() + end : found.start() + end + 1].isalnum()
            if whole and mod_97(found[0][:end].replace(" ", "")):
                yield found.start(), found.start() + end


def _secrets(text: str) -> Iterator[tuple[int, int]]:
    """Long strings that mix letters and digits as random ones do."""
    for found in _SECRET.finditer(text):
        digits = sum(map(found[0].count, "0123456789"))
        if 8 * digits >= len(found[0]) > digits:
            yield found.span()


_PROPOSE = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones, "iban": _ibans, "secret": _secrets}


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = f"{text[max(0, start - NEARBY) : start]} \n {text[end : end + NEARBY]}".lower()
    return round(min(1.0, SCORES[kind] + 0.3 * bool(_FOR[kind].search(near)) - 0.3 * bool(_AGAINST.search(near))), 2)


def find_spans(text: str | None, least: float = LEAST_SCORE) -> list[Span]:
    """Spans (kind, start, end, score) in code points, end exclusive, by kind as in KINDS and then by start.

    Spans of one kind never overlap; those of different kinds may.  Spans of
    the formal kinds are returned whatever their score, others from ``least``.
    """
    text = text or ""
    found = ((kind, start, end, _score(text, kind, start, end)) for kind in KINDS for start, end in _PROPOSE[kind](text))
    return [span for span in found if span[0] in FORMAL_KINDS or span[3] >= least]


def personal_data(text: Column, least: float = LEAST_SCORE) -> Column:
    """Personal data in a text column: an array of (kind, start, end, score); empty for null and empty texts."""
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]

    def spans(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            found = [[dict(zip(("kind", "start", "end", "score"), span, strict=True)) for span in find_spans(text.as_py(), least)] for text in part]
            yield pa.array(found, pa.list_(pa.struct(fields)))

    return F.arrow_udf(spans, "array<struct<kind: string, start: int, end: int, score: double>>")(text.cast("string"))


def span_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: counts of the formal kinds, a digest of their spans, and all spans as ``kind:start:end``."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda x: x["kind"].isin(*kinds))

    found = docs.select(F.col(id_column), personal_data(F.col(text_column)).alias("found"))
    return found.select(
        id_column,
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in FORMAL_KINDS],
        F.sha2(listed(of(*FORMAL_KINDS)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda x: x["score"])).alias("highest_score"),
    )
