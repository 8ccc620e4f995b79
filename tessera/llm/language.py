"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word byte by byte in both directions and gives every
position a probability for each language; a document's probabilities are the mean
over all its positions.  A word always gets the same result, so a task computes it
once and counts it as often as the word occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.llm import textbytes

UNKNOWN = "und"
HIDDEN = 16
# Longer words are read in pieces of this many bytes.
PIECE = 48
# Training reads one excerpt from this many labelled documents of each language.
DOCS_PER_LANGUAGE = 400
EXCERPT = 400
EPOCHS = 4
BATCH = 256
RATE = 0.01
# Words whose results a task remembers.
REMEMBERED = 600_000


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: dict[str, np.ndarray]


def gate_steps(x: np.ndarray, table: np.ndarray, inner: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one gated recurrent layer for bytes ``x`` (positions x words)."""
    size = inner.shape[0]
    state = np.zeros((x.shape[1], size), np.float32)
    states = np.empty((*x.shape, size), np.float32)
    for t, now in enumerate(x):
        seen, own = table[now], state @ inner
        gates = np.tanh((seen[:, :2 * size] + own[:, :2 * size]) * np.float32(0.5))
        gates = gates * np.float32(0.5) + np.float32(0.5)
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(seen[:, 2 * size:] + reset * own[:, 2 * size:])
        if keep is not None:
            keep.append((state, update, reset, new, own[:, 2 * size:]))
        state = new + update * (state - new)
        states[t] = state
    return states


def position_probabilities(weights: dict[str, np.ndarray], x: np.ndarray, keep: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of every position, and the states they come from."""
    ahead = gate_steps(x, weights["ahead_table"], weights["ahead_inner"], keep and keep[0])
    back = gate_steps(x[::-1], weights["back_table"], weights["back_inner"], keep and keep[1])[::-1]
    states = np.concatenate([ahead, back], axis=2)
    scores = states @ weights["out"] + weights["bias"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True), states


def _gate_gradients(x: np.ndarray, inner: np.ndarray, kept: list, d_states: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time for :func:`gate_steps`."""
    size = inner.shape[0]
    d_table, d_inner = np.zeros((rows, 3 * size), np.float32), np.zeros_like(inner)
    d_state = np.zeros_like(d_states[0])
    for t in range(len(x) - 1, -1, -1):
        before, update, reset, new, own_new = kept[t]
        d_state = d_state + d_states[t]
        d_new = d_state * (1 - update) * (1 - new * new)
        d_update = d_state * (before - new) * update * (1 - update)
        d_reset = d_new * own_new * reset * (1 - reset)
        d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        np.add.at(d_table, x[t], np.concatenate([d_update, d_reset, d_new], axis=1))
        d_inner += before.T @ d_own
        d_state = d_state * update + d_own @ inner.T
    return d_table, d_inner


def gradients(weights: dict[str, np.ndarray], x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all positions of the words ``x``."""
    kept: tuple[list, list] = ([], [])
    error, states = position_probabilities(weights, x, kept)
    error[:, np.arange(x.shape[1]), labels] -= 1
    error /= x.size
    size, flat = weights["ahead_inner"].shape[0], error.reshape(-1, error.shape[2])
    d_states = error @ weights["out"].T
    rows = len(weights["ahead_table"])
    ahead = _gate_gradients(x, weights["ahead_inner"], kept[0], d_states[:, :, :size], rows)
    back = _gate_gradients(x[::-1], weights["back_inner"], kept[1], d_states[::-1, :, size:], rows)
    return {"ahead_table": ahead[0], "ahead_inner": ahead[1], "back_table": back[0], "back_inner": back[1],
            "out": states.reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0)}


def by_length(found: textbytes.Words, which: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of the chosen words in groups of equal length, positions x words, with their owners.

    A word longer than ``PIECE`` comes as several pieces with the same owner.
    """
    start, end = found.start[which], found.end[which]
    pieces = (end - start + PIECE - 1) // PIECE
    owner = np.repeat(np.arange(len(which)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = start[owner] + nth * PIECE
    length = np.minimum(end[owner] - start, PIECE)
    for size in np.unique(length):
        own = np.flatnonzero(length == size)
        for at in range(0, len(own), 8192):
            some = own[at:at + 8192]
            yield found.data[start[some] + np.arange(size)[:, None]], owner[some]


def fit(texts: list[str], languages: list[str], seed: int = 5) -> LanguageModel:
    """Trains the network on labelled excerpts."""
    names = sorted(set(languages))
    found = textbytes.words(pa.array(texts, pa.string()))
    label = np.repeat([names.index(x) for x in languages], np.diff(found.first)).astype(int)
    rng = np.random.default_rng(seed)
    shape = {"ahead_table": (256, 3 * HIDDEN), "ahead_inner": (HIDDEN, 3 * HIDDEN), "back_table": (256, 3 * HIDDEN),
             "back_inner": (HIDDEN, 3 * HIDDEN), "out": (2 * HIDDEN, len(names)), "bias": (len(names),)}
    weights = {k: (rng.standard_normal(s) * 0.2).astype(np.float32) for k, s in shape.items()}
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    spread = {k: np.zeros_like(w) for k, w in weights.items()}
    batches = []
    for x, owner in by_length(found, np.arange(len(found.start))):
        order = rng.permutation(x.shape[1])
        batches += [(x[:, order[i:i + BATCH]], label[owner[order[i:i + BATCH]]]) for i in range(0, len(order), BATCH)]
    steps = EPOCHS * len(batches)
    for step in range(steps):
        if step % len(batches) == 0:
            order = rng.permutation(len(batches))
        rate = RATE * (1 - step / steps)
        for k, g in gradients(weights, *batches[order[step % len(batches)]]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            scale = np.sqrt(spread[k] / (1 - 0.99 ** (step + 1))) + 1e-8
            weights[k] -= (rate * mean[k] / (1 - 0.9 ** (step + 1)) / scale).astype(np.float32)
    return LanguageModel(names, weights)


def train(docs: DataFrame, seed: int = 5) -> LanguageModel:
    """Trains on excerpts of at most ``DOCS_PER_LANGUAGE`` documents per value of ``lang``.

    The documents are chosen by a hash of their id, the excerpt's place likewise.
    Rows without text or ``lang`` are left out; without any labelled text the model has no languages.
    """
    labelled = docs.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").select(
        "lang", "text", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)).alias("place"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {})
    # A hash threshold keeps about three times the wanted rows before they are ranked.
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, (3.0 * DOCS_PER_LANGUAGE + 50) / n))])
    few = labelled.where(F.col("place") < share[F.col("lang")] * float(1 << 40))
    at = F.pmod(F.col("place"), F.greatest(F.lit(1), F.length("text") - EXCERPT)).cast("int") + 1
    excerpts = few.select("lang", "place", F.substring("text", at, F.lit(EXCERPT)).alias("text"))
    ranked = excerpts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place", "text")))
    rows = ranked.where(F.col("rank") <= DOCS_PER_LANGUAGE).orderBy("lang", "rank").select("lang", "text").collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows], seed)


class WordMemory:
    """Summed position probabilities of words by hash, kept in sorted arrays."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known = np.zeros(0, np.uint64)
        self.sums = np.zeros((0, len(model.languages)), np.float32)

    def lookup(self, found: textbytes.Words) -> np.ndarray:
        """A row of sums for every word."""
        distinct, first, where = np.unique(textbytes.hashes(found), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known, self.sums = self.known[:0], self.sums[:0]
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            sums = np.zeros((int(new.sum()), self.sums.shape[1]), np.float32)
            for x, owner in by_length(found, first[new]):
                np.add.at(sums, owner, position_probabilities(self.model.weights, x)[0].sum(axis=0))
            self.known = np.insert(self.known, at[new], distinct[new])
            self.sums = np.insert(self.sums, at[new], sums, axis=0)
        return self.sums[np.searchsorted(self.known, distinct)][where]


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to ``docs``, from the whole text alone.

    ``score`` is the mean probability of the predicted language over all positions.
    A text that is null, empty or without a letter is ``und`` with score 0, and so is
    every text if the model has no languages.  All
    rows and other columns stay; existing columns of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    names = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(model)
        languages = np.array(model.languages, object)
        for batch in batches:
            for part in textbytes.slices(batch, "text"):
                found = textbytes.words(part.column("text"))
                sums = np.concatenate([np.zeros((1, len(languages))), np.cumsum(memory.lookup(found), axis=0, dtype=float)])
                total = sums[found.first[1:]] - sums[found.first[:-1]]
                share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-30)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(languages[share.argmax(axis=1)], pa.string()), pa.array(share.max(axis=1))],
                    [*names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    rows = docs.mapInArrow(predict, schema)
    letters = has_letters(F.col("text"))
    return rows.withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN)).withColumn(
        "score", F.when(letters, F.least(F.col("score"), F.lit(1.0))).otherwise(0.0))
