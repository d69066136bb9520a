"""Token counts by a two-tier lookup, without shuffling a single word.

Counting tokens needs only the length of each word's encoding, and few words
make up most of any text.  Each task counts the words of all its texts and
reports its most frequent ones; the lengths of the most frequent words overall
travel to every task in one compact table.  Words missing there are encoded by
the tokenizer and kept in a cache of the Python worker.
Both tiers only save time: every word of every text is counted with the
length that the tokenizer gives it.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_WORDS = 50_000
REPORTED_WORDS = 10_000
COUNTED_WORDS = 500_000
CACHED_WORDS = 400_000
CACHED_CHARS = 64

#: Characters that every tokenizer here treats as white space between words.
_SPACES = re.compile("[\t\n\r]")


class WordLengths(dict):
    """Token counts of words, filled from a tokenizer as words come up."""

    def __init__(self, model: str, known: dict[str, int] | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.known = known or {}
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        sizes = [[e.ids for e in self.tokenizer.encode_batch_fast(x, add_special_tokens=False)] for x in (["Ab É", "x.", "é,"], ["ab é"])]
        self.lower = sizes[0][0] == sizes[1][0]
        apart = [self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("x", ".", "é", ",")]
        self.marks = ".," if sizes[0][1:] == [apart[0] + apart[1], apart[2] + apart[3]] else ""

    def count(self, text: str | None) -> int:
        """Tokens of the whole text, without added begin or end tokens."""
        text = text or ""
        if not any(x in text for x in ("<|", "Σ", "İ", "\u0307")):  # special strings, final sigmas and dots above I depend on case
            text = text.lower() if self.lower else text
        words = Counter(_SPACES.sub(" ", text).split(" "))
        words.pop("", None)
        known, marks, total, misses = self.known, self.marks, 0, Counter()
        for word, times in words.items():
            length = known.get(word) or self.get(word)
            if length is None and word[-1] in marks and word[-2:-1].lower()[-1:].isalpha():  # the mark is a token of its own
                total += times
                word = word[:-1]
                length = known.get(word) or self.get(word)
            if length is None:
                misses[word] += times
            else:
                total += length * times
        if misses:
            if len(self) > CACHED_WORDS:
                self.clear()
            encoded = self.tokenizer.encode_batch_fast(list(misses), add_special_tokens=False)
            for (word, times), ids in zip(misses.items(), encoded, strict=True):
                total += len(ids) * times
                if len(word) <= CACHED_CHARS:
                    self[word] = len(ids)
        return total


def splits_at_spaces(model: str) -> bool:
    """Whether the tokenizer encodes words apart: it drops white space and trims special tokens nowhere."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    parts = ["The end.", "<|endoftext|>", "x1!", "'s", "́a", "ΣΣ"]
    whole = tokenizer.encode(" \n".join(parts), add_special_tokens=False).ids
    return whole == [i for part in parts for i in tokenizer.encode(part, add_special_tokens=False).ids]


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent words of one task's texts; of too many words the rarer ones are forgotten on the way."""
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update((text.as_py() or "").split())
            if len(counts) > COUNTED_WORDS:
                counts = Counter(dict(counts.most_common(COUNTED_WORDS // 2)))
    words, times = zip(*[x for x in counts.most_common(REPORTED_WORDS) if len(x[0]) <= CACHED_CHARS] or [("", 0)], strict=True)
    yield pa.record_batch([pa.array(words, pa.string()), pa.array(times, pa.int64())], names=["word", "n"])


_WORKER: dict[str, WordLengths] = {}


def _counts(model, known) -> Callable:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _WORKER.get(model.value)
        if lengths is None:
            _WORKER.clear()
            lengths = _WORKER[model.value] = WordLengths(model.value)
        lengths.known = known.value
        for batch in batches:
            tokens = [lengths.count(text.as_py()) for text in batch["text"]]
            yield pa.record_batch([*(batch[c] for c in ("id", "n_bytes")), pa.array(tokens, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    return counts


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every text with the tokenizer stored in ``tokenizer_file``.

    Returns one row per row of ``docs``: the id, n_bytes (UTF-8), n_tokens and
    over_limit (more than ``limit`` tokens).  A null or empty text has none.
    Special strings inside a text count as the tokenizer's own tokens.  The
    tokenizer must drop white space between words, else ValueError.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    if not splits_at_spaces(text):
        raise ValueError(f"{tokenizer_file}: tokens of this tokenizer depend on the white space around words")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    seen = texts.select("text").mapInArrow(_frequent, "word string, n long").where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = seen.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    lengths = WordLengths(text)
    frequent = frequent["word"].to_pylist()
    encoded = lengths.tokenizer.encode_batch_fast(frequent, add_special_tokens=False)
    known = {word: len(ids) for word, ids in zip(frequent, encoded, strict=True)}
    broadcast = spark.sparkContext.broadcast
    return (
        texts.select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
        .mapInArrow(_counts(broadcast(text), broadcast(known)), f"id {dict(docs.dtypes)[id_column]}, n_bytes long, n_tokens long")
        .select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
