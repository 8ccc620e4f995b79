"""The operators applied to a folder of Parquet tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, curves, disclosure, divergence, filter_audit, inner_product, language, lattice, mixing, near_dedup, passages, secret_scan
from tessera.llm.vectors import is_finite


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, on four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), width=4)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 1, 2, 3 by source takes."""
    mix = mixing.mixture(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode_digests(_table(spark, data_dir, "documents"), vocabulary)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out quarter."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.predicted(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, in steps of 1/256."""
    # Rounding would turn infinite components into whole numbers, so such vectors go first.
    vectors = _table(spark, data_dir, "embeddings").where(is_finite(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("embedding"))
    return inner_product.largest_products(vectors, "id % 50 = 0", k=5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector, by cosine."""
    return curves.nearest(_table(spark, data_dir, "embeddings"), "id % 50 = 0", k=5)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    return passages.without_repeats(_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything in the documents that looks like a secret, judged; values only as digests."""
    found = secret_scan.scanned(_table(spark, data_dir, "documents"), path="source")
    return found.select("doc_id", "place", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"),
                        F.concat(F.substring("value", 1, 4), F.lit("...")).alias("preview"), "score", "is_secret")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them is not learned from."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    return lattice.scored(docs, lattice.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in each of their 120 orders."""
    return filter_audit.audit(filter_audit.document_failures(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the vocabulary of every source differs from the other sources of its language."""
    return divergence.divergences(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the documents hold personal data and terms that reveal it, without any text."""
    return disclosure.digests(disclosure.sanitised(_table(spark, data_dir, "documents")))
