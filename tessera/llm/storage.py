"""Intermediate tables in the shared work folder, and joins that choose by measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_output

# Tables of at most this many rows (of a few short columns) are sent to every task.
SMALL_ROWS = 20_000
SALTS = 64


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps neither repeat its work nor depend on an executor that held it,
    and Spark knows its true size when it plans their joins.
    """
    spark = df.sparkSession
    path = new_output(spark, "llm")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_group_facts(rows: DataFrame, facts: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Adds the columns of ``facts`` (one stored row per ``key``, no null keys) to ``rows``.

    Up to ``SMALL_ROWS`` facts are broadcast.  Beyond that every key is spread over
    ``SALTS`` tasks by a hash of ``spread_by``, so a key with a third of all rows
    never meets in one task.
    """
    if len(facts.select(key).take(SMALL_ROWS + 1)) <= SMALL_ROWS:
        return rows.join(F.broadcast(facts), key)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    copies = facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [key, "_salt"]).drop("_salt")
