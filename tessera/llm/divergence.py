"""How the vocabulary of every source differs from that of the others in its language.

1. A language keeps the terms that enough of its documents hold.
2. The kept terms are sorted over the cluster and built into minimal acyclic transducers,
   each of at most ``SHARD_TERMS`` terms.
3. The texts run through the transducers, which count only kept terms and give their
   places in the sorted list.
4. The shares of each term in two sources are compared, in blocks of consecutive terms.

All arithmetic is on whole numbers.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.terms import document_counts, terms
from tessera.llm.textbytes import slices
from tessera.llm.transducer import Transducer, build, joined, places

SHARD_TERMS = 100_000
# Transducers that every task holds at a time.  A language with more than that is read
# once for each such bundle.
BUNDLE_BYTES = 64 << 20
# Numbers in one block of terms and sources.
BLOCK_CELLS = 1 << 18
ARRAYS = {"key": np.int64, "target": np.int64, "before": np.int64, "final": bool}
SHARD = "lang string, first binary, terms long, key binary, target binary, before binary, final binary, root long"


def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transducers of sorted ``lang, term`` rows, each within one language."""
    lang, words = None, []

    def shard() -> pa.RecordBatch:
        graph = build(words)
        cells = [lang, words[0], len(words), *(getattr(graph, name).astype(kind).tobytes() for name, kind in ARRAYS.items()), graph.root]
        kinds = [pa.string(), pa.binary(), pa.int64(), *[pa.binary()] * len(ARRAYS), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(cells, kinds)], ["lang", "first", "terms", *ARRAYS, "root"])

    for batch in batches:
        for own, word in zip(batch.column("lang").to_pylist(), batch.column("term").cast(pa.binary()).to_pylist()):
            if words and (own != lang or len(words) == SHARD_TERMS):
                yield shard()
                words = []
            lang = own
            words.append(word)
    if words:
        yield shard()


def recount(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """``lang, source, place, term, n``: occurrences of the terms that ``shards`` hold."""
    rows = shards.orderBy("lang", "first").toArrow().to_pylist()
    graph, roots = joined([Transducer(*(np.frombuffer(r[name], kind) for name, kind in ARRAYS.items()), r["root"]) for r in rows])
    index: dict[str, tuple[list, list]] = {}
    for r, root in zip(rows, roots):
        firsts, starts = index.setdefault(r["lang"], ([], []))
        firsts.append(r["first"])
        starts.append((root, r["offset"]))
    sent = docs.sparkSession.sparkContext.broadcast((graph, index))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, index = sent.value
        for batch in batches:
            for part in slices(batch, "text"):
                row, code, names = terms(part.column("text"))
                groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"]).to_pylist()
                numbers = {g: i for i, g in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in groups))}
                group = np.array([numbers[g["lang"], g["source"]] for g in groups], np.int64)
                pairs, n = np.unique(group[row] * max(1, len(names)) + code, return_counts=True)
                for (lang, source), i in numbers.items():
                    lo, hi = np.searchsorted(pairs, [i * max(1, len(names)), (i + 1) * max(1, len(names))])
                    if lo == hi or lang not in index:
                        continue
                    words = names.take(pa.array(pairs[lo:hi] - i * len(names)))
                    firsts, starts = index[lang]
                    own = [bisect_right(firsts, w) - 1 for w in words.cast(pa.binary()).to_pylist()] if len(firsts) > 1 else [0] * len(words)
                    root, offset = np.array(starts, np.int64)[np.maximum(own, 0)].T
                    place = places(graph, words, root)
                    kept = np.flatnonzero(place >= 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(kept), pa.string()), pa.array([source] * len(kept), pa.string()), pa.array((place + offset)[kept]),
                         words.take(pa.array(kept)), pa.array(n[lo:hi][kept], pa.int64())], ["lang", "source", "place", "term", "n"])

    langs = docs.where(F.col("lang").isin(list(index)))
    found = langs.mapInArrow(count, "lang string, source string, place long, term string, n long")
    counted = stored(found.groupBy("lang", "source", "place", "term").agg(F.sum("n").alias("n")))
    sent.destroy()
    return counted


def share(n: np.ndarray, total: np.ndarray | int, kinds: int) -> np.ndarray:
    """1 + floor(10**9 * (n + 2) / (total + 2 * kinds)), by long division in steps of 1000."""
    whole = np.asarray(total, np.int64) + 2 * kinds
    out, rest = np.divmod(n + 2, whole)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digit
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def compare_block(width: int, top: int):
    """A function that compares all sources of a language on one block of terms.

    Its input has a row for every source (without ``place``) and one for every count above
    0.  It gives the summed distance of each pair of sources once, and the ``top`` terms of
    each source that it uses more than its language does.
    """

    def compare(rows: pa.Table) -> pa.Table:
        lang, block = rows.column("lang")[0].as_py(), rows.column("block")[0].as_py()
        member = rows.column("place").is_null().to_numpy()
        members, counts = rows.filter(pa.array(member)), rows.filter(pa.array(~member))
        names = members.column("source").to_pylist()
        total, kinds = members.column("n").to_numpy(), members.column("kinds")[0].as_py()
        number = {name: i for i, name in enumerate(names)}
        table = np.zeros((len(names), max(0, min(width, kinds - block * width))), np.int64)
        source = np.array([number[s] for s in counts.column("source").to_pylist()], np.int64)
        column = counts.column("place").to_numpy() - block * width
        table[source, column] = counts.column("n").to_numpy()
        spelt = np.full(table.shape[1], None, object)
        spelt[column] = counts.column("term").to_pylist()
        out: list[tuple] = []
        if table.shape[1]:
            p = share(table, total[:, None], kinds)
            q = share(table.sum(axis=0), total.sum(), kinds)
            for i, name in enumerate(names):
                out += [(lang, name, "pair", other, int(value), 0) for other, value in zip(names[i + 1:], distance(p[i], p[i + 1:]).sum(axis=1))]
                more = np.flatnonzero((table[i] > 0) & (p[i] > q))
                value = distance(p[i, more], q[more])
                best = np.lexsort((more, -value))[:top]
                out += [(lang, name, "term", spelt[more[j]], int(value[j]), int(more[j]) + block * width) for j in best]
        else:
            out = [(lang, name, "pair", other, 0, 0) for i, name in enumerate(names) for other in names[i + 1:]]
        columns = list(zip(*out)) or [()] * 6
        return pa.table({name: pa.array(c, kind) for name, kind, c in zip(
            ("lang", "source", "part", "item", "value", "place"), [pa.string()] * 4 + [pa.int64()] * 2, columns)})

    return compare


def divergences(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs within its language.

    ``docs`` has ``text, lang, source``; nulls count as ``''``, other columns are ignored.  A
    language keeps the terms that at least ``least_documents`` of its rows hold; rows that
    repeat count each.  Part ``pair`` ranks all other sources of the language by the summed
    distance of the terms' shares, the most different first; part ``term`` has the ``top``
    terms by which the source stands out.  Ties go to the smaller item by its bytes.
    Sources without any kept term are compared too.  An empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = document_counts(texts, "lang").where(F.col("documents") >= least_documents).select("lang", "term")
    shards = stored(kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(build_shards, SHARD))
    # One row for each SHARD_TERMS terms or part of the sorted list.
    earlier = Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    size = sum((F.length(name) for name in ARRAYS), F.length("first")).cast("long")
    filled = Window.orderBy("lang", "first").rowsBetween(Window.unboundedPreceding, 0)
    sizes = stored(shards.select("lang", "first", "terms", size.alias("size")).select(
        "lang", "first", F.coalesce(F.sum("terms").over(earlier), F.lit(0)).alias("offset"),
        F.floor(F.sum("size").over(filled) / BUNDLE_BYTES).alias("bundle")))
    bundles = [r.bundle for r in sizes.select("bundle").distinct().orderBy("bundle").collect()]
    counted = [recount(texts, shards.join(sizes.where(F.col("bundle") == b), ["lang", "first"])) for b in bundles]
    empty = docs.sparkSession.createDataFrame([], "lang string, source string, place long, term string, n long")
    counts = reduce(DataFrame.unionByName, counted, empty)

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kinds = shards.groupBy("lang").agg(F.sum("terms").alias("kinds"))
    groups = stored(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kinds, "lang", "left").select(
        "lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("kinds", F.lit(0)).alias("kinds")))
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = max(1, BLOCK_CELLS // most)
    members = groups.select("lang", "source", F.lit(None).cast("long").alias("place"), F.lit(None).cast("string").alias("term"), "n", "kinds",
                            F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.greatest(F.col("kinds") - 1, F.lit(0)) / width))).alias("block"))
    cells = counts.select("*", F.lit(None).cast("long").alias("kinds"), F.floor(F.col("place") / width).alias("block"))
    compared = stored(members.unionByName(cells).groupBy("lang", "block").applyInArrow(
        compare_block(width, top), "lang string, source string, part string, item string, value long, place long"))

    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    mirrored = pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    own = Window.partitionBy("lang", "source")
    all_pairs = mirrored.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(own.orderBy(F.desc("value"), "item")).alias("rank"))
    best = compared.where("part = 'term'").withColumn("rank", F.row_number().over(own.orderBy(F.desc("value"), "place"))).where(F.col("rank") <= top)
    return all_pairs.unionByName(best.select(*all_pairs.columns))
