"""Prepares a raw text corpus for training, in stages that each write their result.

Each stage takes ``(spark, docs, data_dir)`` and works on everything that the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, language, mixing, near_dedup, secret_scan
from tessera.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the language that the network gives them in ``lang``; text without letters goes."""
    # Other names for the caller's columns, so that the prediction replaces none of them.
    apart = docs.select(*[F.col(f"`{c}`").alias(c if c == "text" else f"own {c}") for c in docs.columns])
    judged = language.predicted(apart, language.train(docs)).where(language.has_letters(F.col("text")))
    kept = {"text": F.col("text"), "lang": F.col("lang_pred")}
    return judged.select(*[kept.get(c, F.col(f"`own {c}`")).alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secret_scan.redacted(docs, path="source")


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned so that every source reaches its weight."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, ready for packing."""
    return bpe.encoded(docs, bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("secrets", without_secrets),
    ("source weights", weighted_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
