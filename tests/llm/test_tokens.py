"""Encoding and counting against the tokenizer libraries."""

import hashlib
import os
import random

import pytest

from headway.llm.piece_encoding import digests, encode_texts, table_for
from headway.llm.token_counts import count_tokens

PARTS = [
    "a", "b", "the", " ", "  ", "\n", "é", "ß", "世界", "🙂", "ing", "<s>", "▁", "\t", "xxxxxxxxx", "=", "-", "1", "2024", "!!", "\x00", "́",
    "aaaa", "....", "Σ", "ΟΔΟΣ", "It's", "don't", "<|endoftext|>", "<|startoftext|>", "\xa0", "\x1c", "\x85", ",", ".", "İ", "I", "\u0307", "\u0327",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    rows = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(3000)]
    return [None, "", " ", *(" " * k + "x" for k in range(40)), "ab" * 20_000, "word " * 20_000, *rows]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = encode_texts(docs, _file("piece_bpe_32k.model"))
    with open(_file("piece_bpe_32k.model"), "rb") as file:
        library = table_for(file.read()).processor
    for row in encoded.collect():
        ids = library.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == ids and row["decoded"] == library.decode(ids)
    first = digests(encoded).where("doc_id = 30").first()
    ids = library.encode(texts[30])
    assert first["n_tokens"] == len(ids)
    assert first["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert first["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_counts_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in count_tokens(docs, _file("word_bpe_49k.json")).collect():
        text = texts[row["doc_id"]] or ""
        tokens = len(library.encode(text, add_special_tokens=False))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), tokens, tokens > 2048)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, _file("word_bpe_49k.json")).count() == digests(encode_texts(docs, _file("piece_bpe_32k.model"))).count() == 0


def test_tokenizers_that_keep_white_space_are_refused(spark):
    with pytest.raises(ValueError):
        count_tokens(spark.createDataFrame([], "doc_id long, text string"), _file("byte_bpe_50k.json"))
