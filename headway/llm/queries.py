"""The training-data operators applied to a folder of tables.

Every job takes a session and a folder with the tables ``documents`` (doc_id,
text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), and returns a
DataFrame over all their rows.  Tokenizer files are read from the folder in
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import filter_audit, jaccard_join, licenses, mixing, personal_data, piece_encoding, quality_model, quality_rules, token_counts, toxicity, url_trust, vector_join
from headway.llm.common import held_out

TOXIC_FROM = 0.5
QUALITY_FROM = 0.3
URL_RULES = """
allow org/
block example.org/es/
block example.org/en/1
allow com/fr/
block com/de/
"""


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _scored(docs: DataFrame, score, least: float) -> DataFrame:
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document (score, predicted), and whether its label was held out."""
    docs = _read(spark, folder, "documents")
    learned = toxicity.learn_insults(docs, _read(spark, folder, "labels"))
    return _scored(docs, toxicity.toxicity_of(F.col("text"), learned), TOXIC_FROM)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels found in every document."""
    return licenses.license_report(_read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document (score, predicted), and whether its label was held out."""
    docs = _read(spark, folder, "documents")
    weights = quality_model.fit_quality(docs, _read(spark, folder, "labels"))
    return _scored(docs, quality_model.quality_of(F.col("text"), weights), QUALITY_FROM)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be used, by rules on its URL and by its host's standing in the link graph."""
    return url_trust.judge_pages(_read(spark, folder, "pages"), url_trust.parse_rules(URL_RULES))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _read(spark, folder, "documents")
    verdict = quality_rules.quality_verdict(F.col("text"), quality_rules.language_references(docs))
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    encoded = piece_encoding.encode_texts(_read(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return piece_encoding.digests(encoded)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and keeper of every vector, for a cosine of 0.95 or more."""
    return vector_join.link_vectors(_read(spark, folder, "embeddings"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and keeper of every document, for a shingle similarity of 0.8 or more."""
    return jaccard_join.link_texts(_read(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.count_tokens(_read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mix takes whose sources and languages are evened out."""
    return mixing.mix_documents(_read(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove at each step of each order, per source."""
    counts = filter_audit.count_failures(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
    return filter_audit.audit_filters(counts, "ABCDE")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.span_report(_read(spark, folder, "documents"))
