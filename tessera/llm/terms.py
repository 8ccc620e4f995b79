"""Terms of whole texts: runs of the letters A-Z, a-z and all characters beyond ASCII.

Only A-Z are lower-cased.  Terms are found on an Arrow column's own bytes and compared
by value in Arrow's dictionaries, so nothing is created per term in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textbytes import plain, slices


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every term its text's row and its place in the list of distinct terms, and that list."""
    data, bounds = plain(texts)
    codes = np.arange(256)
    letter = (codes >= 128) | (codes >= 65) & (codes <= 90) | (codes >= 97) & (codes <= 122)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint8)
    inside = letter[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    # A term never runs over from one text into the next.
    edges = bounds[bounds < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    size = int(inside.sum())
    offsets = np.append(np.cumsum(inside)[start] - 1, size).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(lower[data[inside]])])
    coded = found.dictionary_encode()
    return np.searchsorted(bounds, start, "right") - 1, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def document_counts(docs: DataFrame, by: str) -> DataFrame:
    """``by, term, documents``: how many rows of each ``by`` (a string, not null) hold a term in ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, code, names = terms(part.column("text"))
                groups = part.column(by).dictionary_encode()
                once = np.unique(row * max(1, len(names)) + code)
                group = groups.indices.to_numpy(zero_copy_only=False).astype(np.int64)[once // max(1, len(names))]
                pairs, n = np.unique(group * max(1, len(names)) + once % max(1, len(names)), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [groups.dictionary.take(pa.array(pairs // max(1, len(names)))), names.take(pa.array(pairs % max(1, len(names)))), pa.array(n, pa.int64())],
                    [by, "term", "documents"])

    found = docs.select(by, "text").mapInArrow(count, f"{by} string, term string, documents long")
    return found.groupBy(by, "term").agg(F.sum("documents").alias("documents"))
