"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are turned at random and cut into groups of a few coordinates.  In each
group a Hilbert curve, shifted at random, puts all vectors in one order in which
near vectors tend to be near.  Each order is cut into ranges with equal shares of the
vectors.  A query meets the vectors of its own range and of the nearest ranges on
every curve; the cosines are then computed on the original vectors.

The windows are shares of the table, not fixed numbers of rows, so recall doesn't
fall as the table grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.vectors import best, compare_in_blocks, matrix, usable

CURVES = 12
AXES = 8
BITS = 4
RANGES = 40
# Ranges on either side of a query's own that it also meets.
REACH = 2
# Vectors, chosen by a hash of their id, that fix the ranges' borders.
SAMPLE = 8000
# Vectors that a range should hold at least; a small table has fewer ranges.
LEAST_ROWS = 64


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of grid cells (rows x axes, each below ``2**bits``)."""
    x = cells.T.astype(np.int64).copy()
    # From the coarsest bit on, each axis mirrors or swaps the finer bits of the first.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            high = (axis >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def curve_keys(unit: np.ndarray, seed: int) -> np.ndarray:
    """Keys of unit vectors on every curve (rows x curves)."""
    width = unit.shape[1]
    rng = np.random.default_rng(seed)
    axes = min(AXES, max(1, width))
    turned: list[np.ndarray] = []
    keys = []
    for _ in range(CURVES):
        if not turned:
            turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
            turned = [turn[:, i:i + axes] for i in range(0, width - axes + 1, axes)]
        # Most coordinates of a unit vector lie within three standard deviations.
        place = (unit @ turned.pop() * np.sqrt(width) / 6 + 0.5 + rng.uniform(-0.5, 0.5, axes) / (1 << BITS)) * (1 << BITS)
        keys.append(hilbert_keys(np.clip(place, 0, (1 << BITS) - 1).astype(np.int64), BITS))
    return np.stack(keys, axis=1)


def top_cosines(candidates: dict, queries: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` candidates with the largest cosines for each query."""
    c, q, ids = candidates["v"], queries["v"], candidates["id"]
    size = np.sqrt((c * c).sum(axis=1))
    unit = c / size[:, None]
    found: list[list] = [[], [], []]
    for at in range(0, len(q), 256):
        part = q[at:at + 256]
        lengths = np.sqrt((part * part).sum(axis=1))
        near = (part / lengths[:, None]) @ unit.T
        near[queries["id"][at:at + 256, None] == ids] = -np.inf
        for row, length, own, close in zip(part, lengths, queries["id"][at:], near):
            if len(ids) > k:
                # The last digits of the product depend on the block; these are settled below.
                high = np.flatnonzero(close >= np.partition(close, len(close) - k)[len(close) - k] - 1e-9)
            else:
                high = np.arange(len(ids))
            high = high[ids[high] != own]
            score = (c[high] * row).sum(axis=1) / (size[high] * length)
            top = np.lexsort((ids[high], -score))[:k]
            found[0].append(np.full(len(top), own))
            found[1].append(ids[high[top]])
            found[2].append(score[top])
    return tuple(np.concatenate(x) for x in found)


def nearest(vectors: DataFrame, is_query: str, k: int = 5, seed: int = 3) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is an SQL condition on
    ``id``.  A query isn't compared with itself; ties go to the smaller id.  Zero
    vectors and rows that can't take part (see ``usable``) are left out, and shorter
    vectors count as filled up with zeros.  Other columns are ignored; an empty table
    gives no rows.
    """
    rows = stored(usable(vectors, "vec_id", "embedding").where(F.exists("v", lambda x: x != 0)))
    shape = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width = shape["width"] or 1
    ranges_each = min(RANGES, max(1, shape["n"] // max(LEAST_ROWS, 2 * k)))
    small = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, SAMPLE / max(1, shape["n"])))
    sample = rows.where(small).select("v").toArrow()
    if sample.num_rows:
        some = matrix(sample.column("v"), width)
        keys = curve_keys(some / np.sqrt((some * some).sum(axis=1))[:, None], seed)
        # A key shared by many vectors takes one range, however many they are.
        borders = [np.unique(b) for b in np.quantile(keys, np.arange(1, ranges_each) / ranges_each, axis=0).T]
    else:
        borders = [np.zeros(1)] * CURVES

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = matrix(pa.chunked_array([batch.column("v")]), width)
                keys = curve_keys(own / np.sqrt((own * own).sum(axis=1))[:, None], seed)
                ranges = [np.searchsorted(b, x, "right") + i * RANGES for i, (b, x) in enumerate(zip(borders, keys.T))]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(list(np.stack(ranges, axis=1)), pa.list_(pa.int64()))], ["id", "v", "ranges"])

    placed = stored(rows.select("id", "v").mapInArrow(locate, "id long, v array<double>, ranges array<long>"))
    floor = F.lit(0.0).alias("floor")
    candidates = placed.select(F.explode("ranges").alias("region"), "id", "v", floor)
    first = F.floor(F.col("own") / RANGES) * RANGES
    window = F.sequence(F.greatest(first, F.col("own") - REACH), F.least(first + RANGES - 1, F.col("own") + REACH))
    queries = placed.where(is_query).select(F.explode("ranges").alias("own"), "id", "v").select(
        F.explode(window).alias("region"), "id", "v", floor)
    scored = compare_in_blocks(candidates, queries, lambda c, q: top_cosines(c, q, k), "double")
    return best(scored.distinct(), k)
