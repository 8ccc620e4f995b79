"""Exact search for the largest inner products by buckets of vector length.

An inner product is the cosine times both lengths.  Vectors are grouped by length,
longest first.  Each query first meets the longest vectors of all, which gives it a
score that its answers must reach.  A bucket whose longest vector can't reach that
score is skipped; in the others the score becomes a least cosine.  Where that is
high, candidates are pruned by their coordinates, elsewhere by their length, and the
products of what remains are computed in full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.vectors import best, compare_in_blocks, usable

BUCKETS = 24
# The longest vectors, which every query meets first.
LONGEST = 2048
# From this least cosine on, coordinates prune better than lengths.
COORDINATES_FROM = 0.6
FOCUS = 4


def top_products(candidates: dict, queries: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query among those that reach its ``floor``."""
    c, q = candidates["v"], queries["v"]
    exact = np.abs(c).max(initial=0) * np.abs(q).max(initial=0) * max(1, c.shape[1]) < 2 ** 53
    length = np.sqrt((c * c).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    c, length, ids = c[order], length[order], candidates["id"][order]
    if not exact:  # products that doubles can't hold
        c, q = c.astype(np.int64), q.astype(np.int64)
    unit = c / np.maximum(length, 1e-300)[:, None]
    found: list[list] = [[], [], []]
    for row, own, floor in zip(q, queries["id"], queries["floor"]):
        size = np.sqrt((row.astype(float) ** 2).sum())
        keep = np.arange(len(c))
        if floor > 0 and size > 0:
            # A little below the true bound, so that rounding drops nothing.
            least = floor / size * (1 - 1e-9)
            keep = keep[:np.searchsorted(-length, -least, "right")]
            if len(keep) and least / length[0] >= COORDINATES_FROM:
                reach = np.arccos(min(1.0, least / length[0])) + 1e-6
                for f in np.argsort(-np.abs(row))[:FOCUS]:
                    angle = np.arccos(np.clip(row[f] / size, -1, 1))
                    part = unit[keep, f]
                    keep = keep[(part >= np.cos(min(np.pi, angle + reach)) - 1e-9) & (part <= np.cos(max(0.0, angle - reach)) + 1e-9)]
        keep = keep[ids[keep] != own]
        score = (c[keep] if len(keep) < len(c) else c) @ row
        if len(keep) > k:
            high = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
            keep, score = keep[high], score[high]
        top = np.lexsort((ids[keep], -score))[:k]
        found[0].append(np.full(len(top), own))
        found[1].append(ids[keep[top]])
        found[2].append(score[top].astype(np.int64))
    return tuple(np.concatenate(x) for x in found)


def largest_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    ``vectors`` has ``vec_id`` and ``embedding`` with whole-number components;
    ``is_query`` is an SQL condition on ``id``.  A query isn't compared with itself.
    Ties go to the smaller id.  Rows that can't take part (see ``usable``) are left
    out, shorter vectors count as filled up with zeros, and scores must fit a long.
    Other columns are ignored; an empty table gives no rows.
    """
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    rows = usable(vectors, "vec_id", "embedding").withColumn("length", F.sqrt(square))
    ranged = stored(rows.repartitionByRange(BUCKETS, F.desc("length"), "id").withColumn("region", F.spark_partition_id()))
    none = F.lit(float("-inf"))

    queries = ranged.where(is_query)
    longest = ranged.orderBy(F.desc("length"), "id").limit(LONGEST).select(F.lit(0).alias("region"), "id", "v", none.alias("floor"))
    first = compare_in_blocks(longest, queries.select(F.lit(0).alias("region"), "id", "v", none.alias("floor")),
                              lambda c, q: top_products(c, q, k), "long")
    floors = first.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)

    buckets = F.broadcast(ranged.groupBy("region").agg(F.max("length").alias("longest")))  # BUCKETS rows
    asked = queries.drop("region").join(floors, queries.id == floors.query_id, "left").select(
        "id", "v", "length", F.coalesce(F.col("floor").cast("double"), none).alias("floor"))
    worth = F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("floor")
    wanted = asked.join(buckets, worth).select("region", "id", "v", "floor")
    scored = compare_in_blocks(ranged.select("region", "id", "v", none.alias("floor")), stored(wanted),
                               lambda c, q: top_products(c, q, k), "long")
    return best(scored, k)
