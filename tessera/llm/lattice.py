"""Language-model scores of texts from a lattice of subwords.

A word can be cut into entries of an existing subword vocabulary in many ways.  Its
probability is the sum over all of them, found by a forward recursion in log space.
The vocabulary lists its entries by frequency, which gives their first scores; they
are then fitted to the words of the training texts until they settle.  Two more paths lead through a
word: seen in training, it may be one piece, weighted by its own count; and it may
repeat a word of the same text, with the share it has there so far.

The frequent words, a bounded number, go to every task.  The others are rare by that,
so joining them by word can't overload a task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import textbytes
from tessera.llm.bpe import END, byte_letters
from tessera.llm.storage import stored

# Words whose scores every task holds at most.
FREQUENT = 200_000
# Bytes of words that are scored at a time; a longer word is still scored whole.
GROUP_BYTES = 1 << 17
# Weight of the first scores against the expected uses, in pieces.
PRIOR = 10_000.0
# Growth of the log probability at which the scores have settled.
SETTLED = 1e-3
# Repeated and new words that every text is taken to begin with.  Their share, with the
# text's own words so far, is the chance that the next word repeats an earlier one.
REPEATED, NEW = 0.2, 2.0

_U64 = np.uint64
LN10 = math.log(10)
_FACTOR = _U64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Subword entries by the hash of their bytes; a blank marks the end of a word."""

    key: np.ndarray
    score: np.ndarray  # natural logarithms, in the order of the keys
    begins: np.ndarray  # by the first 20 bits of a hash: whether an entry can begin so
    whole: np.ndarray  # by the same bits: whether it can be a whole entry
    longest: int


def read_pieces(path: str) -> Pieces:
    """The entries of a byte-level vocabulary file, scored by their rank."""
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    value = {x: b for b, x in enumerate(byte_letters())}
    entries = {}
    for token, rank in ids.items():
        ends = token.endswith(END) and token != END
        letters = token[:-len(END)] if ends else token
        entries[bytes(value[x] for x in letters) + b" " * ends] = 1.0 / (rank + 100)
    begins, whole = np.zeros(1 << 20, bool), np.zeros(1 << 20, bool)
    hashed: dict[bytes, int] = {}
    for n in range(1, max(map(len, entries)) + 1):
        parts = [*{entry[:n] for entry in entries if len(entry) >= n}]
        found = _hash(np.frombuffer(b"".join(parts), np.uint8).reshape(-1, n).T)
        begins[found >> _U64(44)] = True
        hashed.update(zip(parts, found.tolist()))
    keys = np.array([hashed[entry] for entry in entries], _U64)
    whole[keys >> _U64(44)] = True
    order = np.argsort(keys)
    score = np.log(np.array([*entries.values()]) / sum(entries.values()))
    return Pieces(keys[order], score[order], begins, whole, max(map(len, entries)))


def _hash(x: np.ndarray) -> np.ndarray:
    """Hashes of equally long byte strings (positions x strings)."""
    total = np.zeros(x.shape[1], _U64)
    for row in x:
        total = _extend(total, row)
    return total


def _extend(total: np.ndarray, row: np.ndarray) -> np.ndarray:
    total = (total + row.astype(_U64) + _U64(1)) * _FACTOR
    return total ^ (total >> _U64(29))


class Edges(NamedTuple):
    """Entries that fit into words, in the order of where they begin.

    Word ``w`` of ``width`` equally long ones has position ``p`` at place ``p * width + w``.
    """

    begin: np.ndarray  # place of the first byte
    end: np.ndarray  # place after the last byte
    entry: np.ndarray


def edges(pieces: Pieces, x: np.ndarray) -> Edges:
    """Everywhere that an entry fits into the words ``x`` (positions x words)."""
    size, width = x.shape
    flat = x.ravel()
    place, total = np.arange(x.size), np.zeros(x.size, _U64)
    found = []
    for n in range(1, min(size, pieces.longest) + 1):
        within = np.searchsorted(place, (size - n + 1) * width)
        place, total = place[:within], total[:within]
        total = _extend(total, flat[place + (n - 1) * width])
        # Most places soon go on like no entry.
        on = np.flatnonzero(pieces.begins[total >> _U64(44)])
        place, total = place[on], total[on]
        some = np.flatnonzero(pieces.whole[total >> _U64(44)])
        at = np.minimum(np.searchsorted(pieces.key, total[some]), len(pieces.key) - 1)
        fits = pieces.key[at] == total[some]
        begin = place[some[fits]]
        found.append((begin, begin + n * width, at[fits]))
    begin, end, entry = map(np.concatenate, zip(*found))
    order = np.argsort(begin, kind="stable")
    return Edges(begin[order], end[order], entry[order])


def forward(pieces: Pieces, x: np.ndarray, found: Edges) -> np.ndarray:
    """Log probability of every beginning of every word, over all ways to cut it."""
    size, width = x.shape
    reach = np.full((size + 1) * width, -np.inf)
    reach[:width] = 0
    score = pieces.score[found.entry]
    steps = np.searchsorted(found.begin, np.arange(size + 1) * width).tolist()
    # Entries that begin at one position of the words end at different places.
    for lo, hi in zip(steps, steps[1:]):
        end = found.end[lo:hi]
        reach[end] = np.logaddexp(reach[end], reach[found.begin[lo:hi]] + score[lo:hi])
    return reach.reshape(size + 1, width)


def expected_counts(pieces: Pieces, x: np.ndarray) -> tuple[np.ndarray, float]:
    """How often each entry is used in the words ``x``, over all ways to cut them, and their log probability."""
    size, width = x.shape
    found = edges(pieces, x)
    reach = forward(pieces, x, found).ravel()
    rest = np.full_like(reach, -np.inf)
    rest[-width:] = 0
    order = np.argsort(found.end, kind="stable")
    begin, end, score = found.begin[order], found.end[order], pieces.score[found.entry[order]]
    steps = np.searchsorted(end, np.arange(1, size + 2) * width).tolist()
    for lo, hi in zip(steps[-2::-1], steps[:0:-1]):
        start = begin[lo:hi]
        rest[start] = np.logaddexp(rest[start], rest[end[lo:hi]] + score[lo:hi])
    whole = reach[-width:]
    uses = np.exp(reach[begin] + score + rest[end] - whole[begin % width])
    return np.bincount(found.entry[order], uses, len(pieces.key)), float(whole.sum())


def word_groups(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words with their end mark in groups of equal length, positions x words, and their places.

    A group holds about ``GROUP_BYTES``, or one longer word.
    """
    body, bounds = textbytes.plain(words)
    size = np.diff(bounds).astype(np.int64) + 1
    marked = np.full(len(body) + len(size), 32, np.uint8)
    begin = np.cumsum(size) - size
    marked[np.arange(len(body)) + np.repeat(np.arange(len(size)), size - 1)] = body
    for n in np.unique(size):
        which = np.flatnonzero(size == n)
        step = max(1, GROUP_BYTES // int(n))
        for at in range(0, len(which), step):
            some = which[at:at + step]
            yield marked[begin[some] + np.arange(n)[:, None]], some


def vocabulary(docs: DataFrame) -> DataFrame:
    """``key, word, trained, total``: every distinct word with its counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch, "text"):
                found = textbytes.words(part.column("text"))
                keys, first, where = np.unique(textbytes.hashes(found), return_index=True, return_inverse=True)
                trains = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), np.diff(found.first))
                start, end, data = found.start[first], found.end[first], found.data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), pa.array([data[a:b] for a, b in zip(start, end)], pa.binary()),
                    pa.array(np.bincount(where, trains, len(keys)).astype(np.int64)), pa.array(np.bincount(where, minlength=len(keys)))],
                    ["key", "word", "trained", "total"])

    words = docs.select("text", "held_out").mapInArrow(count, "key long, word binary, trained long, total long")
    return words.groupBy("key", "word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total"))


def fitted(pieces: Pieces, words: DataFrame) -> Pieces:
    """Scores from the expected use of every entry in all distinct training words.

    Every round uses the scores of the one before, until the words' log probability grows
    by less than ``SETTLED`` of itself.  The first scores count as ``PRIOR`` uses throughout.
    """
    trained = words.where("trained > 0").select("word")
    prior, before = PRIOR * np.exp(pieces.score), -math.inf
    while True:
        # One row per entry of the vocabulary at most, and one for the log probability.
        uses = trained.mapInArrow(_uses(pieces), "entry long, uses double").groupBy("entry").agg(F.sum("uses").alias("uses")).toArrow()
        entry, used = uses.column("entry").to_numpy(), uses.column("uses").to_numpy()
        now, weight = float(used[entry < 0].sum()), prior.copy()
        weight[entry[entry >= 0]] += used[entry >= 0]
        pieces = pieces._replace(score=np.log(weight / weight.sum()))
        if now - before <= SETTLED * abs(now):
            return pieces
        before = now


def _uses(pieces: Pieces) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums the uses of entries in a task's words; entry -1 has their log probability."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, chance = np.zeros(len(pieces.key)), 0.0
        for batch in batches:
            for x, _ in word_groups(batch.column("word")):
                uses, own = expected_counts(pieces, x)
                total, chance = total + uses, chance + own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], chance))], ["entry", "uses"])

    return count


def with_spelling(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds ``spelled``, the natural log probability of each word over all ways to cut it."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for x, place in word_groups(batch.column("word")):
                score[place] = forward(pieces, x, edges(pieces, x))[-1]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("trained"), batch.column("total"), pa.array(score)],
                                             ["key", "trained", "total", "spelled"])

    return words.select("key", "word", "trained", "total").mapInArrow(spell, "key long, trained long, total long, spelled double")


def scored(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Scores every row of ``docs`` (``doc_id, text, held_out``) from the rows not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the words, in lower case for A-Z, and one end for every text; a null
    text is an empty one.  ``base_score`` is the add-one unigram score and ``score``
    the lattice's log10 probability of the whole text.  Rows that repeat are scored
    each, a null ``held_out`` counts as false, and an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    # Many parts of equal size, as each word takes long to score.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = stored(vocabulary(docs).repartition(parts, "key"))
    trained_docs = docs.where("NOT held_out").count()
    sums = words.agg(F.coalesce(F.sum("trained"), F.lit(0)).alias("words"), F.count_if(F.col("trained") > 0).alias("kinds"),
                     F.count_if(F.col("trained") == 1).alias("once")).first()
    tokens, kinds = sums["words"] + trained_docs, sums["kinds"] + (trained_docs > 0)
    # As much is left for unseen words as training words seen only once take.
    unseen = min(0.999, max(1e-6, (sums["once"] + 1) / (sums["words"] + 2)))
    ends = (trained_docs + 1) / (tokens + 2)
    seen = (1 - unseen) / max(1, sums["words"])

    spelled = with_spelling(words, fitted(pieces, words))
    chance = F.log10(F.col("trained") * seen + unseen * F.exp("spelled"))
    # A long word's spelling may be too unlikely for a double; its logarithm isn't.
    chance = F.when((F.col("trained") == 0) | (F.col("spelled") > -600), F.when(F.col("trained") == 0, math.log10(unseen) + F.col("spelled") / LN10).otherwise(chance)).otherwise(
        F.log10(F.col("trained") * seen))
    values = stored(spelled.select("key", "total", (F.col("trained") > 0).cast("double").alias("known"),
                                   F.log10(F.col("trained") + 1).alias("base"), (chance + math.log10(1 - ends)).alias("score")))
    frequent, rare = _split(values)
    parts = _document_parts(docs, frequent)
    # In a row of one word, base and score are the chances of a new and of this repeated word.
    words_left = parts.where("key IS NOT NULL").select("row", "key", F.col("base").alias("new"), F.col("score").alias("again"))
    mixed = F.when(F.col("again") > 0, F.log10(F.col("new") * F.pow(F.lit(10.0), "score") + F.col("again"))).otherwise(F.col("score") + F.log10("new"))
    joined = words_left.join(rare, "key").select("row", "known", "base", mixed.alias("score"))
    own = parts.where("key IS NULL").select("row", "doc_id", "held_out", "n_words", "known", "base", "score")
    by_row = own.unionByName(joined, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_words").alias("n_words"), F.count("held_out").alias("rows"),
        *[F.sum(c).alias(c) for c in ("known", "base", "score")])
    # Rows that are equal were added up together.
    each = by_row.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    n_tokens = F.col("n_words") + 1
    return each.select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"),
        (F.round(F.col("known") / F.col("rows")) + int(trained_docs > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("rows") + math.log10(trained_docs + 1) - n_tokens * math.log10(tokens + kinds + 1)).alias("base_score"),
        (F.col("score") / F.col("rows") + math.log10(ends)).alias("score"))


def repeats(text: np.ndarray, keys: np.ndarray, spot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word the chance that it is new, and that it is this word repeated.

    ``text`` and ``spot`` say in which text a word stands and how many words precede it.
    The words of a text stand together and in order.
    """
    order = np.lexsort((spot, keys, text))
    first = np.ones(len(keys), bool)
    first[1:] = (keys[order][1:] != keys[order][:-1]) | (text[order][1:] != text[order][:-1])
    place = np.arange(len(keys))
    earlier = np.empty(len(keys))
    earlier[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    repeated = np.concatenate([[0], np.cumsum(earlier > 0)])
    so_far = repeated[place] - repeated[place - spot]
    chance = np.where(spot > 0, (so_far + REPEATED) / (spot + REPEATED + NEW), 0.0)
    return 1 - chance, chance * earlier / np.maximum(spot, 1)


def _split(values: DataFrame) -> tuple[pa.Table, DataFrame]:
    """The most frequent words, ``FREQUENT`` at most, and the table of all others."""
    level = F.floor(F.log2("total") * 16)
    most, floor = 0, None
    for row in values.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # under 1,100 rows
        most += row["count"]
        if most > FREQUENT:
            break
        floor = row["level"]
    often = level >= floor if floor is not None else F.lit(False)
    return values.where(often).select("key", "known", "base", "score").toArrow(), values.where(~often).drop("total")


def _document_parts(docs: DataFrame, frequent: pa.Table) -> DataFrame:
    """For every text the sums over its frequent words, and a row for each other word.

    ``row`` identifies a text by a hash of its id and words.  Sums have no ``key``.  The
    other rows have the chance that the word is new in ``base`` and the chance that it
    repeats an earlier one in ``score``.
    """
    order = np.argsort(frequent.column("key").to_numpy())
    known_keys = frequent.column("key").to_numpy()[order]
    values = np.stack([frequent.column(c).to_numpy()[order] for c in ("known", "base", "score")], axis=1)
    names = ["row", "doc_id", "held_out", "key", "n_words", "known", "base", "score"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch, "text"):
                found = textbytes.words(part.column("text"))
                n, keys = part.num_rows, textbytes.hashes(found)
                text = np.repeat(np.arange(n), np.diff(found.first))
                ids = part.column("doc_id").cast(pa.int64())
                spot = np.arange(len(keys), dtype=np.int64) - found.first[text]
                print_ = np.zeros(n, _U64)
                np.add.at(print_, text, textbytes.mix(keys + spot.astype(_U64)))
                row = textbytes.mix(print_ + textbytes.mix(ids.fill_null(-1).to_numpy().view(_U64) + _FACTOR)).view(np.int64)
                signed = keys.view(np.int64)
                at = np.minimum(np.searchsorted(known_keys, signed), max(0, len(known_keys) - 1))
                often = known_keys[at] == signed if len(known_keys) else np.zeros(len(signed), bool)
                new, again = repeats(text, keys, spot)
                sums = np.zeros((n, 3))
                if often.any():
                    own, chance = text[often], values[at[often]]
                    with np.errstate(divide="ignore"):
                        chance[:, 2] = np.logaddexp(chance[:, 2] * LN10 + np.log(new[often]), np.log(again[often])) / LN10
                    sums = np.stack([np.bincount(own, chance[:, i], n) for i in range(3)], axis=1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row), ids, part.column("held_out"), pa.nulls(n, pa.int64()), pa.array(np.diff(found.first).astype(np.int64)),
                    *[pa.array(sums[:, i]) for i in range(3)]], names)
                seldom = np.flatnonzero(~often)
                if len(seldom):
                    m = len(seldom)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row[text[seldom]]), pa.nulls(m, pa.int64()), pa.nulls(m, pa.bool_()), pa.array(signed[seldom]),
                        pa.nulls(m, pa.int64()), pa.nulls(m, pa.float64()), pa.array(new[seldom]), pa.array(again[seldom])], names)

    return docs.mapInArrow(split, "row long, doc_id long, held_out boolean, key long, n_words long, known double, base double, score double")
