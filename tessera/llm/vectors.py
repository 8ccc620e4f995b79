"""Helpers for searches of many query vectors against all vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most vectors of either side that one task compares at a time, on average.
BLOCK_ROWS = 8192


def is_finite(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    v = vector.cast("array<double>")
    return v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, v`` (array of doubles) of the rows that can take part.

    Rows with a null id, a null vector or a null or non-finite component are left
    out.  Of rows that repeat an id the smallest vector counts.
    """
    return (rows.where(is_finite(F.col(vector_col)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull())
            .groupBy("id").agg(F.min("v").alias("v")))


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    width = max(width, int(lengths.max(initial=0)))
    if (lengths == width).all():
        return flat.reshape(len(lists), width)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def compare_in_blocks(candidates: DataFrame, queries: DataFrame, score: Callable[[dict, dict], tuple], kind: str) -> DataFrame:
    """Scores queries against the candidates of their region: ``query_id, vec_id, score``.

    Both inputs have ``region`` (a bounded number of values), ``id``, ``v`` and
    ``floor`` (double).  Every region is cut into blocks of about ``BLOCK_ROWS``
    candidates and as many queries by a hash of the id, and each pair of blocks is
    one group.  So no task grows with the table or with a region, and equal vectors
    don't gather anywhere.  ``score`` gets both blocks as dictionaries of arrays.
    """
    sizes = candidates.groupBy("region").agg((F.floor(F.count("*") / BLOCK_ROWS) + 1).cast("int").alias("own")).join(
        queries.groupBy("region").agg((F.floor(F.count("*") / BLOCK_ROWS) + 1).cast("int").alias("asked")), "region")

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    sizes = F.broadcast(sizes)  # one row per region
    left = candidates.join(sizes, "region").select("region", "id", "v", "floor", F.lit(False).alias("query"), block("own").alias("c"), "asked").withColumn("q", every("asked"))
    right = queries.join(sizes, "region").select("region", "id", "v", "floor", F.lit(True).alias("query"), block("asked").alias("q"), "own").withColumn("c", every("own"))
    names = ["region", "c", "q", "query", "id", "v", "floor"]

    def compare(group: pa.Table) -> pa.Table:
        asked = group.column("query").to_numpy()
        width = int(pa.compute.max(pa.compute.list_value_length(group.column("v"))).as_py())
        sides = []
        for part in (group.filter(pa.array(~asked)), group.filter(pa.array(asked))):
            sides.append({"id": part.column("id").to_numpy(), "v": matrix(part.column("v"), width) if part.num_rows else np.zeros((0, width)),
                          "floor": part.column("floor").to_numpy()})
        q, c, s = score(*sides) if all(len(x["id"]) for x in sides) else ([], [], [])
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(c, pa.int64()),
                         "score": pa.array(s, pa.int64() if kind == "long" else pa.float64())})

    return left.select(*names).unionByName(right.select(*names)).groupBy("region", "c", "q").applyInArrow(
        compare, f"query_id long, vec_id long, score {kind}")


def best(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))
