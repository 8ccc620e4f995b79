"""Minimal acyclic transducers: sorted words as one small graph that numbers them.

Words share beginnings and endings, so the graph is much smaller than the list.  Every
transition carries how many words of its state come before it; their sum along a
word's path is the word's place in the sorted list.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Transducer(NamedTuple):
    """Transitions sorted by ``state * 256 + byte``, with their targets and the words before them."""

    key: np.ndarray
    target: np.ndarray
    before: np.ndarray
    final: np.ndarray  # whether a word ends in the state
    root: int


def build(words: Iterable[bytes]) -> Transducer:
    """The smallest transducer of ``words``, which must be distinct and sorted by their bytes."""
    known: dict[tuple, int] = {}
    key, target, before, final, size = [], [], [], [], []

    def settle(ends: bool, edges: list[tuple[int, int]]) -> int:
        # States with equal futures are one state.
        state = known.setdefault((ends, *edges), len(final))
        if state == len(final):
            words_before = int(ends)
            for byte, to in edges:
                key.append(state << 8 | byte)
                target.append(to)
                before.append(words_before)
                words_before += size[to]
            size.append(words_before)
            final.append(ends)
        return state

    # The states along the last word can still get transitions; all others are settled.
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = settle(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        close(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    close(0)
    root = settle(*path[0])
    return Transducer(np.array(key, np.int64), np.array(target, np.int64), np.array(before, np.int64), np.array(final, bool), root)


def joined(parts: Sequence[Transducer]) -> tuple[Transducer, np.ndarray]:
    """Several transducers side by side in one, and the root of each."""
    shift = np.cumsum([0, *(len(p.final) for p in parts)])
    return Transducer(np.concatenate([p.key + (s << 8) for p, s in zip(parts, shift)]), np.concatenate([p.target + s for p, s in zip(parts, shift)]),
                      np.concatenate([p.before for p in parts]), np.concatenate([p.final for p in parts]), 0), shift[:-1] + [p.root for p in parts]


def places(graph: Transducer, words: pa.Array, state: np.ndarray) -> np.ndarray:
    """The place of every word in the list that its root ``state`` stands for, -1 if it isn't there.

    All words take a step at a time, together.
    """
    bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    state, place = state.astype(np.int64), np.zeros(len(words), np.int64)
    alive, depth = np.arange(len(words)), 0
    if not len(graph.key):  # it knows the empty word at most
        place[np.diff(bounds) > 0], alive = -1, alive[:0]
    while len(alive):
        at = bounds[alive] + depth
        ended = at == bounds[alive + 1]
        alive, at = alive[~ended], at[~ended]
        wanted = state[alive] << 8 | data[at]
        edge = np.minimum(np.searchsorted(graph.key, wanted), len(graph.key) - 1)
        leads = graph.key[edge] == wanted
        place[alive[~leads]] = -1
        alive, edge = alive[leads], edge[leads]
        state[alive] = graph.target[edge]
        place[alive] += graph.before[edge]
        depth += 1
    return np.where((place >= 0) & graph.final[state], place, -1)
