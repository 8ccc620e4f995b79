"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema keeps the jobs independent of what a file
happens to infer, and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ARTICLE = _struct(
    ("id", StringType()),
    ("sectionName", StringType()),
    ("webPublicationDate", StringType()),
    ("fields", _struct(("headline", StringType()), ("bodyText", StringType()))),
)

NEWS_RESPONSE = _struct(
    ("status", StringType()),
    ("currentPage", IntegerType()),
    ("pageSize", IntegerType()),
    ("results", ArrayType(ARTICLE, True)),
)

SCHEMAS: dict[str, StructType] = {
    "friend_lists": _struct(("user_id", LongType()), ("friends", StringType())),
    "profiles": _struct(
        ("user_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("address", StringType()), ("city", StringType()), ("state", StringType()),
        ("zipcode", StringType()), ("country", StringType()), ("username", StringType()),
        ("dob", StringType()),
    ),
    "businesses": _struct(
        ("business_id", StringType()), ("full_address", StringType()), ("categories", StringType()),
    ),
    "reviewers": _struct(("user_id", StringType()), ("name", StringType()), ("since", StringType())),
    "reviews": _struct(
        ("review_id", StringType()), ("user_id", StringType()), ("business_id", StringType()),
        ("stars", StringType()),
    ),
    "news_pages": _struct(
        ("page_id", LongType()), ("fetched_at", TimestampType()), ("response", NEWS_RESPONSE),
    ),
    "news_responses": _struct(
        ("response_id", LongType()), ("saved_at", TimestampType()), ("body", StringType()),
    ),
    "news_messages": _struct(
        ("kpartition", IntegerType()), ("msg_offset", LongType()), ("ts", TimestampType()),
        ("key", StringType()), ("value", BinaryType()),
    ),
    **{f"news_live_{delivery}": _struct(
        ("msg_id", LongType()), ("ts", TimestampType()), ("key", StringType()), ("value", BinaryType()),
    ) for delivery in (1, 2, 3)},
    "ratings": _struct(
        ("user_id", IntegerType()), ("item_id", IntegerType()), ("rating", DoubleType()),
        ("rated_at", LongType()),
    ),
    "movies": _struct(("item_id", IntegerType()), ("title", StringType()), ("genre_list", StringType())),
    "movie_vectors": _struct(("item_id", IntegerType()), ("features", ArrayType(DoubleType(), True))),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


_SIMPLE_TYPES = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "binary": BinaryType(), "timestamp": TimestampType(),
}


def simple_schema(spec: str) -> StructType:
    """A flat schema from 'name type, ...' with scalar types; needs no session."""
    fields = []
    for part in spec.split(","):
        name, dtype = part.split()
        fields.append(StructField(name, _SIMPLE_TYPES[dtype], True))
    return StructType(fields)
