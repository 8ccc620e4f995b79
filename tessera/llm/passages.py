"""Removal of passages that repeat across documents, by sliding spans of words.

There are two kinds of spans.  Sentence spans: texts are cut into parts, after
. ! ? ; : , (also with symbols behind them) or a line break, and from every part on, the
shortest run of at least ``PARTS`` parts and ``WORDS`` words is one span.  Word spans hold
``LONG`` words each, wherever sentences end: of every ``WINDOW`` neighbouring ones, the
one with the smallest hash counts, so copies of a passage choose the same ones.  A
repeated passage of ``LONG + WINDOW - 1`` words or more is therefore always found, and at
most ``WINDOW - 1`` words at either end of it stay.

Spans are hashed and joined over all documents.  The first document with a span
(smallest id) keeps it, and all others lose every word that such a span covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import textbytes
from tessera.llm.storage import stored

PARTS = 3
WORDS = 12
STOPS = b".!?;:,"
LONG = 40
WINDOW = 8

_U64 = np.uint64


class Spans(NamedTuple):
    """Spans of several texts, as ranges of words in the order of their first word."""

    found: textbytes.Words
    begin: np.ndarray  # first word of each span
    end: np.ndarray  # the word after its last
    text: np.ndarray  # the text it stands in
    key: np.ndarray  # hash of its words


def spans(texts: pa.Array) -> Spans:
    """All spans of every text; a text with too few words has none."""
    found = textbytes.words(texts)
    total = len(found.start)
    # The hash of a span follows from running sums of its words' hashes.
    step = 0x9E3779B97F4A7C15
    running = np.zeros(total + 1, _U64)
    np.cumsum(textbytes.hashes(found) * textbytes.powers(total, step), out=running[1:])
    inverse = textbytes.powers(total + 1, pow(step, -1, 1 << 64))

    def keys(begin: np.ndarray, end: np.ndarray, kind: int) -> np.ndarray:
        return textbytes.mix((running[end] - running[begin]) * inverse[begin] + (end - begin).astype(_U64) + _U64(kind << 32))

    begin, end = _sentence_spans(found)
    last = np.repeat(found.first[1:], np.diff(found.first))
    whole = np.flatnonzero(np.arange(total) + LONG <= last)
    hashed = keys(whole, whole + LONG, 1)
    chosen = _smallest(hashed, whole + LONG + WINDOW - 1 <= last[whole])
    key = np.concatenate([keys(begin, end, 0), hashed[chosen]])
    begin, end = np.concatenate([begin, whole[chosen]]), np.concatenate([end, whole[chosen] + LONG])
    order = np.argsort(begin, kind="stable")
    begin = begin[order]
    return Spans(found, begin, end[order], np.searchsorted(found.first, begin, "right") - 1, key[order])


def _sentence_spans(found: textbytes.Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest span from every sentence part on."""
    total = len(found.start)
    first = np.zeros(total + 1, bool)
    first[found.first] = True
    if total:
        breaks = np.flatnonzero(found.data == 10)
        gap = np.searchsorted(breaks, found.end[:-1]) != np.searchsorted(breaks, found.start[1:])
        first[1:total] |= _ends_part(found)[:-1] | gap
    first[total] = True
    part = np.flatnonzero(first)
    end = np.maximum(np.arange(len(part) - 1) + PARTS, np.searchsorted(part, part[:-1] + WORDS))
    text = np.searchsorted(found.first, part[:-1], "right") - 1
    fits = end <= np.searchsorted(part, found.first[1:])[text]
    return part[:-1][fits], part[end[fits]]


def _ends_part(found: textbytes.Words) -> np.ndarray:
    """Whether each word has one of ``STOPS`` behind its last letter or digit."""
    stop, letter = np.zeros(256, bool), np.zeros(256, bool)
    stop[list(STOPS)] = True
    letter[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
    stops, letters = np.flatnonzero(stop[found.data]), np.flatnonzero(letter[found.data])
    # Position after the last stop, and after the last letter, ahead of each word's end.
    after_stop = np.append(0, stops + 1)[np.searchsorted(stops, found.end)]
    after_letter = np.append(0, letters + 1)[np.searchsorted(letters, found.end)]
    return after_stop > np.maximum(after_letter, found.start)


def _smallest(values: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Places of the smallest value of each window of ``WINDOW`` values that ``opens`` marks."""
    if not opens.any():
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(values, WINDOW)
    at = np.flatnonzero(opens)
    return np.unique(at + windows[at].argmin(axis=1))


def span_keys(docs: DataFrame) -> DataFrame:
    """``key, doc_id`` for every distinct span of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in textbytes.slices(batch, "text"):
                own = spans(piece.column("text"))
                ids = piece.column("doc_id").cast(pa.int64()).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(own.key.view(np.int64)), pa.array(ids[own.text])], ["key", "doc_id"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(hashed, "key long, doc_id long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, text, removed`` for every row of ``docs``.

    ``text`` lacks the words covered by a span that an earlier document or an
    earlier place of the same text has; what stays is unchanged, byte by byte.
    ``removed`` lists the cut ranges as ``start, length`` in bytes of the UTF-8 text.
    Null and empty texts stay as they are, rows with a null ``doc_id`` are neither
    compared nor changed, and rows that repeat a ``doc_id`` count as one document.
    Other columns are ignored; an empty table gives no rows.
    """
    keys = span_keys(docs)
    shared = stored(keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first != last").select("key", "first"))
    repeats = stored(keys.join(shared, "key").where("doc_id != first").groupBy("doc_id").agg(F.collect_set("key").alias("keys")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in textbytes.slices(batch, "text"):
                yield _cleaned(piece)

    return docs.select("doc_id", "text").join(repeats, "doc_id", "left").mapInArrow(
        clean, "doc_id long, text string, removed array<struct<start: long, length: long>>")


def _cleaned(piece: pa.RecordBatch) -> pa.RecordBatch:
    """Cuts the repeated spans out of a few texts."""
    own = spans(piece.column("text"))
    body, bounds = textbytes.plain(piece.column("text"))
    ids, known = piece.column("doc_id"), piece.column("keys")
    known_flat = known.flatten().to_numpy(zero_copy_only=False).view(_U64)
    known_ends = np.cumsum(known.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    first = np.searchsorted(own.text, np.arange(piece.num_rows + 1))
    # Byte where each word begins; a span that ends a text ends with its last byte.
    at = np.append(own.found.start, len(body))
    texts, removed = [], []
    for i in range(piece.num_rows):
        lo, hi = first[i], first[i + 1]
        cuts: list[list[int]] = []
        if hi > lo and ids[i].is_valid:
            keys = own.key[lo:hi]
            again = np.ones(hi - lo, bool)
            again[np.unique(keys, return_index=True)[1]] = False
            elsewhere = known_flat[known_ends[i - 1] if i else 0:known_ends[i]]
            for j in np.flatnonzero(again | np.isin(keys, elsewhere)):
                begin, end = int(at[own.begin[lo + j]]), min(int(at[own.end[lo + j]]), int(bounds[i + 1]))
                if cuts and begin <= cuts[-1][1]:
                    cuts[-1][1] = max(end, cuts[-1][1])
                else:
                    cuts.append([begin, end])
        edges = [int(bounds[i]), *[x for cut in cuts for x in cut], int(bounds[i + 1])]
        valid = piece.column("text")[i].is_valid
        texts.append(b"".join(body[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "replace") if valid else None)
        removed.append([{"start": a - int(bounds[i]), "length": b - a} for a, b in cuts])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(texts, pa.string()), pa.array(removed, kind)], ["doc_id", "text", "removed"])
