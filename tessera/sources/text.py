"""Readers for the raw text exports: adjacency lines, profile lines,
'::'-delimited records, dense item vectors, saved news responses and the
CSV training corpus.  Each declares its schema and returns the same columns
as the matching Parquet table, so every operator accepts either source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tessera.functions import id_token
from tessera.sources.tables import SCHEMAS

_NO_QUOTE = "\u0000"


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """'user<TAB>f1,f2,...' lines as ``user_id bigint, friends string``.

    Lines whose user id is not an integer are dropped; the list text is kept
    raw for :func:`tessera.operators.graph.friend_edges` to clean.
    """
    raw = spark.read.schema(_strings("user", "friends")).options(sep="\t", quote=_NO_QUOTE).csv(path)
    return raw.select(id_token(F.col("user")).alias("user_id"), "friends").where(F.col("user_id").isNotNull())


def read_profiles_text(spark: SparkSession, path: str) -> DataFrame:
    """Unquoted comma-separated profile lines with the ``profiles`` table columns."""
    names = [f.name for f in SCHEMAS["profiles"].fields]
    raw = spark.read.schema(_strings(*names)).options(
        sep=",", quote=_NO_QUOTE, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)
    return raw.select(id_token(F.col("user_id")).alias("user_id"), *names[1:]).where(F.col("user_id").isNotNull())


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "::") -> DataFrame:
    """Records split on ``sep``; the leading fields are named by ``schema``, later
    fields are ignored and a value that does not cast becomes null."""
    raw = spark.read.schema(_strings(*schema.fieldNames())).options(
        sep=sep, quote=_NO_QUOTE, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        mode="PERMISSIVE",
    ).csv(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_item_vectors_text(spark: SparkSession, path: str) -> DataFrame:
    """'id v1 v2 ...' lines as ``item_id int, features array<double>``, of any width."""
    parts = spark.read.text(path).select(F.split(F.trim(F.col("value")), r"\s+").alias("parts"))
    return parts.select(
        F.element_at("parts", 1).try_cast(IntegerType()).alias("item_id"),
        F.transform(F.slice("parts", 2, F.lit(1 << 30)), lambda v: v.try_cast("double")).alias("features"),
    ).where(F.col("item_id").isNotNull())


def read_news_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved news-API pages, one JSON document per line, with the nested schema
    of the ``news_pages`` table."""
    return spark.read.schema(SCHEMAS["news_pages"]).json(path)


def read_news_responses_files(spark: SparkSession, path: str) -> DataFrame:
    """API responses saved one to a file, as ``response_id, body``.

    ``response_id`` is the file's path, so files named by time are in order of arrival.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("response_id"), F.col("value").alias("body"))


CORPUS_SCHEMA = StructType([StructField("text", StringType(), True), StructField("label", IntegerType(), True)])

CORPUS_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The corpus holds only ASCII text, so no text can look like this null marker.
    "nullValue": "\u2400",
}


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """The labelled training corpus: headerless CSV, text first, then label."""
    return spark.read.schema(CORPUS_SCHEMA).options(**CORPUS_OPTIONS).csv(path)
