"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame: documents with
toxic content go, then those that fail the quality rules, then all but one of
each group of near copies; the rest is sampled to even out its sources and
languages, and encoded.  All stages but the last return the columns that they
were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import jaccard_join, mixing, piece_encoding, quality_rules, toxicity
from headway.llm.common import columns_of, settle
from headway.llm.queries import TOXIC_FROM


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    learned = toxicity.learn_insults(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity_of(F.col("text"), learned) < TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(quality_rules.quality_verdict(F.col("text"), quality_rules.language_references(docs))["kept"])


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or the first of several with that id.

    Rows are told apart by a key of their own, as ids may repeat or be null.
    """
    rows = settle(docs.withColumn("__row", F.monotonically_increasing_id()))
    keyed = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("__row").alias("row")).alias("key"), "text")
    copies = jaccard_join.link_texts(keyed, "key").where(~F.col("kept")).select(F.col("key.row").alias("__row"))
    return rows.join(copies, "__row", "left_anti").select(*columns_of(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which sources and languages are evened out."""
    return mixing.sample_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.encode_texts(docs, model).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each to what the one before has kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, folder))
    return docs
