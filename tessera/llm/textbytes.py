"""Words of whole texts as numpy arrays over an Arrow column's own bytes.

A word is a run of bytes other than the six ASCII white-space characters, and
A-Z count as a-z.  Nothing is created per word in Python, which keeps a pass over
all texts at a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text that one step works on; a longer text is still handled whole.
SLICE_BYTES = 1 << 20

_U64 = np.uint64
_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


class Words(NamedTuple):
    """Words of several texts: byte ranges in ``data`` and where each text's words begin."""

    data: np.ndarray  # lower-cased bytes of all texts, end to end
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``SLICE_BYTES`` of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = np.frombuffer(plain(batch.column(column))[1], np.int32)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def plain(texts: pa.Array) -> tuple[bytes, bytes]:
    """Bytes and 32-bit offsets of a string column; null texts are empty."""
    texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    _, offsets, data = texts.buffers()
    lo = texts.offset
    bounds = np.frombuffer(offsets, np.int32)[lo:lo + len(texts) + 1]
    body = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, (bounds - bounds[0]).astype(np.int32)


def words(texts: pa.Array) -> Words:
    """Finds the words of every text; a null text has none."""
    data, bounds = plain(texts)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    blank = np.zeros(256, bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    solid = ~blank[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True  # a word never runs over from one text into the next
    start = np.flatnonzero(solid & (np.concatenate([[True], ~solid[:-1]]) | edge[:-1])) if len(data) else np.zeros(0, np.int64)
    end = np.flatnonzero(solid & (np.concatenate([~solid[1:], [True]]) | edge[1:])) + 1 if len(data) else start
    return Words(lower[data], start, end, np.searchsorted(start, bounds))


def hashes(found: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes, the same wherever the word stands."""
    n = len(found.data) + 1
    table = mix(np.arange(1, 257, dtype=_U64) * _U64(_STEP))
    base, inverse = powers(n, _STEP), powers(n, pow(_STEP, -1, 1 << 64))
    total = np.zeros(n, _U64)
    np.cumsum(table[found.data] * base[:-1], out=total[1:])
    sums = (total[found.end] - total[found.start]) * inverse[found.start]
    return mix(sums + (found.end - found.start).astype(_U64) * _U64(_STEP))


def powers(n: int, step: int) -> np.ndarray:
    """The first ``n`` powers of ``step`` modulo 2**64."""
    powers = np.full(n, _U64(step), _U64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)
