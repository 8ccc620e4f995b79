"""Near-duplicate documents by MinHash with tensored banding.

Texts become sets of word shingles.  Ordinary banding needs ``tables * width``
minhashes; here two small collections of band values are computed and every pair
of one value from each is a table key, so ``2 * SIDE`` values of ``HALF``
minhashes serve ``SIDE ** 2`` tables of width ``2 * HALF``.  Two texts of
similarity 0.8 miss each other in all tables with a chance of about 1 in 1,700.

Documents that share a key are only candidates: links are confirmed on the full
shingle sets.  Inside a key nothing is compared all with all.  Every member is held
against one other at a time, and what confirmed links have joined needs no further
comparison.  Once that joins nothing more, members still outside a key's main group
are settled by their rarest shingles: similar sets must have one of these in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import textbytes
from tessera.llm.components import connected_components
from tessera.llm.storage import stored

SIDE = 8
HALF = 2
HASHES = 2 * SIDE * HALF
VALUES = [f"v{i}" for i in range(2 * SIDE)]

_U64 = np.uint64


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct ``width``-word shingles of each text as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    found = textbytes.words(texts)
    hashed = textbytes.hashes(found)
    runs = np.zeros(max(0, len(hashed) - width + 1), _U64)
    for i in range(width):
        runs = textbytes.mix(runs + hashed[i:i + len(runs)] + _U64(i + 1))
    for lo, hi in zip(found.first[:-1], found.first[1:]):
        if hi - lo >= width:
            yield np.unique(runs[lo:hi - width + 1])
        elif hi > lo:
            whole = np.zeros(1, _U64)
            for i, word in enumerate(hashed[lo:hi]):
                whole = textbytes.mix(whole + word + _U64(i + 1))
            yield textbytes.mix(whole + _U64(hi - lo))
        else:
            yield hashed[:0]


def minhashes(shingles: np.ndarray, seeds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of one shingle set under every hash function."""
    least = np.full(len(seeds), ~_U64(0))
    for at in range(0, len(shingles), 1 << 14):
        part = shingles[at:at + (1 << 14), None]
        least = np.minimum(least, ((part ^ seeds) * factors).min(axis=0))
    return textbytes.mix(least)


def band_values(least: np.ndarray) -> np.ndarray:
    """The ``2 * SIDE`` band values, each from ``HALF`` minhashes."""
    bands = least.reshape(-1, HALF)
    value = bands[:, 0]
    for i in range(1, HALF):
        value = textbytes.mix(value) + bands[:, i]
    return textbytes.mix(value)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit fingerprint of the set, and its band values."""
    names = ["doc_id", "n_shingles", "print_a", "print_b", *VALUES]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = textbytes.mix(np.arange(1, HASHES + 1, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
        factors = textbytes.mix(seeds) | _U64(1)
        for batch in batches:
            for part in textbytes.slices(batch, "text"):
                rows = np.zeros((part.num_rows, 3 + len(VALUES)), _U64)
                for row, own in zip(rows, shingle_sets(part.column("text"), width)):
                    row[0] = len(own)
                    if len(own):
                        row[1] = textbytes.mix(own).sum()
                        row[2] = textbytes.mix(own ^ seeds[0]).sum()
                        row[3:] = band_values(minhashes(own, seeds, factors))
                columns = [pa.array(np.ascontiguousarray(rows[:, i]).view(np.int64)) for i in range(rows.shape[1])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(sketch, ", ".join(f"{n} long" for n in names))


def full_sets(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``id, shingles`` of the documents in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch, "text"):
                own = [x.view(np.int64) for x in shingle_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(own, pa.list_(pa.int64()))], ["id", "shingles"])

    wanted = docs.select("doc_id", "text").join(ids.withColumnRenamed("id", "doc_id"), "doc_id")
    return wanted.mapInArrow(sets, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full shingle sets are similar enough."""
    x, y = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(x, "a").join(y, "b").where(both * 100 >= (F.size("x") + F.size("y") - both) * percent).select("a", "b")


def _table_key() -> Column:
    """All table keys of a row: every value of the first half with every one of the second."""
    first, second = VALUES[:SIDE], VALUES[SIDE:]
    return F.explode(F.array(*[F.xxhash64(F.lit(i * SIDE + j), a, b)
                               for i, a in enumerate(first) for j, b in enumerate(second)]))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` marks that document.  A null,
    empty or blank text has no shingles and is linked with nothing.  Rows with a
    null ``doc_id`` are left out; rows that repeat a ``doc_id`` are returned each
    with the id's component.  Other columns are ignored, an empty table gives no rows.
    """
    docs = docs.where("doc_id IS NOT NULL")
    sketched = stored(sketches(docs, width))
    # Equal sets (exact copies above all) are one text from here on.
    texts = stored(sketched.where("n_shingles > 0").groupBy("print_a", "print_b").agg(
        F.min("doc_id").alias("id"), F.min("n_shingles").alias("n"), *[F.min(v).alias(v) for v in VALUES]))
    keys = texts.select("id", "n", _table_key().alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    groups = stored(keys.join(shared.select("key", "first"), "key"))

    sets = stored(full_sets(groups.select("id").distinct(), docs, width))

    tried = stored(groups.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    links = stored(confirmed(tried, sets, percent))
    components = connected_components(links)
    turn = 0
    while True:
        turn += 1
        apart = _outside_main(groups, components)
        again = stored(_one_partner(apart, turn).join(tried, ["a", "b"], "left_anti"))
        more = stored(confirmed(again, sets, percent))
        if more.isEmpty():
            break
        tried, links = tried.unionAll(again), links.unionAll(more)
        components = connected_components(links)
    rest = stored(_by_rare_shingles(apart, sets, percent).join(tried.unionAll(again), ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        components = connected_components(links.unionAll(confirmed(rest, sets, percent)))

    label = texts.join(components, "id", "left").select(
        "print_a", "print_b", F.coalesce("component", "id").alias("component"))
    label = stored(label)
    return (
        sketched.join(label, ["print_a", "print_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _outside_main(groups: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of all keys that hold several components, with the key's ``main`` one.

    A key's main component is the one with most of its members.
    """
    placed = stored(groups.join(components, "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("part")))
    sizes = placed.groupBy("key", "part").agg(F.count("*").alias("rows"))
    main = sizes.groupBy("key").agg(F.max_by("part", F.struct("rows", "part")).alias("main"),
                                    F.count("*").alias("parts"), F.sum("rows").alias("rows"))
    # With two members the only pair has been tried already.
    return stored(placed.join(stored(main.where("parts > 1 AND rows > 2").select("key", "main")), "key"))


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _one_partner(apart: DataFrame, turn: int) -> DataFrame:
    """Each member outside the main component with one member of it, another in every turn."""
    chosen = apart.where("part = main").groupBy("key").agg(F.min_by("id", F.xxhash64("id", "key", F.lit(turn))).alias("partner"))
    return apart.where("part != main").join(chosen, "key").select(*_pair("id", "partner")).distinct()


def _by_rare_shingles(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that can still be similar, one of them outside its main.

    With all shingles in one order, here by how many of these texts have them, sets of
    similarity ``percent`` share one of their first ``(100 - percent)`` percent and one
    more.  A copy with many changes has only shingles of its own there and drops out.
    What is left of both sets after the first shingle in common must suffice as well.
    """
    members = stored(apart.groupBy("id").agg(F.max(F.col("part") != F.col("main")).alias("outside"), F.max("part").alias("part")))
    each = stored(sets.join(members, "id").select("id", F.explode("shingles").alias("shingle")))
    common = stored(each.groupBy("shingle").agg(F.count("*").alias("texts")))
    ordered = each.join(common, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("all"))
    n = F.size("all")
    first = F.slice("all", F.lit(1), n - F.ceil(n * percent / 100).cast("int") + 1)
    rare = ordered.select("id", n.alias("n"), F.posexplode(first).alias("place", "s"))
    rare = stored(rare.where("s.texts > 1").select("id", "n", (F.col("n") - F.col("place")).alias("left"), "s.shingle").join(members, "id"))
    outside = rare.where("outside").select("shingle", F.col("id").alias("x"), F.col("n").alias("nx"), F.col("left").alias("xleft"), F.col("part").alias("px"))
    near = F.least("left", "xleft") * (100 + percent) >= (F.col("n") + F.col("nx")) * percent
    return outside.join(rare, "shingle").where((F.col("part") != F.col("px")) & near).select(*_pair("id", "x")).distinct()


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: one document of each group stays.

    All rows of a kept ``doc_id`` stay as they are, and so do rows with a null id.
    """
    dropped = stored(near_duplicates(docs, width, percent).where("NOT kept").select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti")
