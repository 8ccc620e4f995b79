"""Byte-pair encoding by guess and proof, and decoding.

Words are first cut greedily into the longest vocabulary entries.  A cut is the
true encoding exactly when no merge would ever have crossed one of its borders,
and that can be told from each adjacent pair of tokens alone.  All pairs of a
batch are tested at once in numpy; only words with a failing pair are merged step
by step.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import textbytes

END = "</w>"
# How words are cut before merging; white space belongs to no word.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
# Encoded words that a task remembers before it starts afresh.
REMEMBERED = 400_000
NEVER = 1 << 40
LONG = 100


class Vocabulary(NamedTuple):
    """A lower-casing byte-level BPE whose last token of a word ends in ``</w>``."""

    ids: dict[str, int]
    special: dict[str, int]
    tokens: list[str]  # by id
    ranks: dict[tuple[int, int], tuple[int, int]]  # pair -> (rank, merged id)
    pairs: np.ndarray  # sorted keys of the pairs, and their ranks
    pair_ranks: np.ndarray
    merges_to: np.ndarray  # by rank: the merged id
    letters: np.ndarray  # by character code: ids of single bytes, within a word and at its end
    made: np.ndarray  # by id: rank of the merge that makes it, -1 for single bytes
    left: np.ndarray
    right: np.ndarray
    starts: dict[str, int]  # beginnings of the entries that encode to themselves; a blank marks a word's end


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a ``tokenizers`` JSON file of this kind."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    ids = parts["model"]["vocab"]
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    size = max([*ids.values(), *special.values()]) + 1
    tokens = [""] * size
    for token, i in [*ids.items(), *special.items()]:
        tokens[i] = token
    made, left, right = np.full(size, -1), np.full(size, -1), np.full(size, -1)
    ranks = {}
    for rank, (a, b) in enumerate(parts["model"]["merges"]):
        a, b, ab = ids[a], ids[b], ids[a + b]
        ranks[a, b] = rank, ab
        made[ab], left[ab], right[ab] = rank, a, b
    keys = np.array([a << 32 | b for a, b in ranks])
    order = np.argsort(keys)
    letters = np.full((2, 512), -1)
    for x in byte_letters():
        letters[:, ord(x)] = ids[x], ids[x + END]
    merges_to = np.array([ab for _, ab in ranks.values()])
    found = Vocabulary(ids, special, tokens, ranks, keys[order], order, merges_to, letters, made, left, right, {})
    for token, i in ids.items():
        if merged(found, _symbols(found, token)) == [i]:
            entry = token[:-len(END)] + " " if token.endswith(END) and token != END else token
            for size in range(1, len(entry)):
                found.starts.setdefault(entry[:size], -1)
            found.starts[entry] = i
    return found


def _symbols(v: Vocabulary, word: str) -> list[int]:
    """Ids of a word's single bytes; the last one carries the word's end if the word does."""
    if word.endswith(END) and len(word) > len(END):
        letters = [*word[:-len(END) - 1], word[-len(END) - 1:]]
    else:
        letters = [*word]
    return [v.ids[x] for x in letters]


def merged(v: Vocabulary, symbols: list[int]) -> list[int]:
    """Exact merging: always the pair of lowest rank, the leftmost first."""
    if len(symbols) > LONG:
        return _merged_by_queue(v, symbols)
    ranks, symbols = v.ranks, [*symbols]
    open_pairs = [ranks.get(p, (NEVER, 0)) for p in zip(symbols, symbols[1:])]
    while open_pairs and (best := min(open_pairs))[0] < NEVER:
        i = open_pairs.index(best)
        symbols[i:i + 2] = [best[1]]
        del open_pairs[i]
        if i:
            open_pairs[i - 1] = ranks.get((symbols[i - 1], best[1]), (NEVER, 0))
        if i < len(open_pairs):
            open_pairs[i] = ranks.get((best[1], symbols[i + 1]), (NEVER, 0))
    return symbols


def merged_together(v: Vocabulary, pieces: list[str]) -> list[list[int]]:
    """Exact merging of many pieces at once, one merge in each of them a step."""
    out: list[list[int]] = [[]] * len(pieces)
    sizes = np.array([len(p) for p in pieces])
    order = np.argsort(sizes, kind="stable")
    short = order[sizes[order] <= LONG]
    for i in order[len(short):]:
        out[i] = merged(v, _symbols(v, pieces[i] + END))
    for at in range(0, len(short), 8192):
        which = short[at:at + 8192]
        n = sizes[which]
        letters = np.frombuffer("".join([pieces[i] for i in which]).encode("utf-32-le"), np.uint32)
        place = np.arange(n.max())
        inside = place < n[:, None]
        symbols = np.full(inside.shape, -1)
        symbols[inside] = v.letters[0, letters]
        symbols[np.arange(len(n)), n - 1] = v.letters[1, letters[np.cumsum(n) - 1]]
        ranks = _pair_ranks(v, symbols[:, :-1], symbols[:, 1:])
        while True:
            first = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(which), np.int64)
            best = ranks[np.arange(len(which)), first] if ranks.shape[1] else np.full(len(which), NEVER)
            done = best == NEVER
            for i, row in zip(which[done], symbols[done].tolist()):
                out[i] = row[:row.index(-1)] if row[-1] < 0 else row
            go = ~done
            if not go.any():
                break
            which, symbols, ranks, first, best = which[go], symbols[go], ranks[go], first[go], best[go]
            rows = np.arange(len(which))
            keep = np.ones(symbols.shape, bool)
            keep[rows, first + 1] = False
            symbols = symbols[keep].reshape(len(rows), -1)
            symbols[rows, first] = v.merges_to[best]
            keep = np.ones(ranks.shape, bool)
            keep[rows, first] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            for left in (first - 1, first):
                some = np.flatnonzero((left >= 0) & (left < ranks.shape[1]))
                ranks[some, left[some]] = _pair_ranks(v, symbols[some, left[some]], symbols[some, left[some] + 1])
    return out


def _pair_ranks(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rank of the merge of each pair, or ``NEVER``; negative ids merge with nothing."""
    key = a << 32 | b
    at = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
    return np.where(v.pairs[at] == key, v.pair_ranks[at], NEVER)


def _merged_by_queue(v: Vocabulary, symbols: list[int]) -> list[int]:
    """The same for long words, in little more than linear time."""
    after = [*range(1, len(symbols)), -1]
    before = [*range(-1, len(symbols) - 1)]
    symbols = [*symbols]
    queue = [(v.ranks[p][0], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in v.ranks]
    heapq.heapify(queue)
    while queue:
        rank, i = heapq.heappop(queue)
        j = after[i]
        pair = v.ranks.get((symbols[i], symbols[j])) if symbols[i] >= 0 and j >= 0 else None
        if pair is None or pair[0] != rank:
            continue  # one of the two has changed since
        symbols[i], symbols[j], after[i] = pair[1], -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for x, y in ((before[i], i), (i, after[i])):
            if x >= 0 and y >= 0 and (symbols[x], symbols[y]) in v.ranks:
                heapq.heappush(queue, (v.ranks[symbols[x], symbols[y]][0], x))
    return [x for x in symbols if x >= 0]


def guess(starts: dict[str, int], word: str) -> list[int]:
    """The greedy cut of ``word`` into the longest entries.

    ``starts`` holds every beginning of an entry, with the entry's id or -1.
    """
    out, at, last = [], 0, len(word) - 1
    while at < last:
        end = at + 1
        while end <= last + 1 and (token := starts.get(word[at:end])) is not None:
            if token >= 0 and end != last:  # the mark of the end can't stand alone
                found, to = token, end
            end += 1
        out.append(found)
        at = to
    return out


def pairs_hold(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether tokens ``a`` and ``b`` stay apart when their bytes are merged together.

    Goes back in time from the finished tokens, undoing whichever part at the border
    was made last.  The border is crossed if the two parts now beside it have a merge
    that comes before the merges in which they vanish.  Of equal ranks the left merge
    goes first.
    """
    holds = np.ones(len(a), bool)
    live = np.arange(len(a))
    a, b = a.copy(), b.copy()
    a_ends, b_ends = np.full(len(a), NEVER), np.full(len(b), NEVER)
    while len(live):
        rank = _pair_ranks(v, a, b)
        crossed = (rank < a_ends) & (rank <= b_ends) & (rank < NEVER)
        holds[live[crossed]] = False
        go = ~crossed & ((v.made[a] >= 0) | (v.made[b] >= 0))
        live, a, b, a_ends, b_ends = live[go], a[go], b[go], a_ends[go], b_ends[go]
        undo_a = v.made[a] > v.made[b]
        a_ends, b_ends = np.where(undo_a, v.made[a], a_ends), np.where(undo_a, b_ends, v.made[b])
        a, b = np.where(undo_a, v.right[a], a), np.where(undo_a, b, v.left[b])
    return holds


class Encoder:
    """Encodes words and remembers them, for the texts of one task."""

    def __init__(self, v: Vocabulary):
        self.v = v
        self.known: dict[str, tuple[int, ...]] = {}
        self.pieces = regex.compile(PIECES)
        self.special = regex.compile("(" + "|".join(map(regex.escape, v.special)) + ")") if v.special else None
        self.letters = {b: x for b, x in enumerate(byte_letters())}

    def encode(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, all of them known afterwards."""
        # split() also cuts at four control characters that are part of words here.
        cut = [regex.split(r"\p{White_Space}+", t) if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([w for w in set().union(*cut) if w not in self.known])
        return cut

    def learn(self, words: list[str]) -> None:
        split: list[list[str | int]] = []
        for word in words:
            if word.isascii() and word.isalpha():
                split.append([word.lower()])
                continue
            parts: list[str | int] = []
            for text in self.special.split(word) if self.special and "<" in word else (word,):
                if text in self.v.special:
                    parts.append(self.v.special[text])
                    continue
                if not text.isascii():
                    # One letter at a time: a final capital sigma becomes an ordinary one.
                    text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
                parts += self.pieces.findall(text.lower())
            split.append(parts)
        pieces = list({p for parts in split for p in parts if isinstance(p, str)})
        # Tuples of numbers, unlike lists, cost the garbage collector nothing.
        coded: dict[str | int, tuple[int, ...]] = {i: (i,) for i in self.v.special.values()}
        coded.update(zip(pieces, map(tuple, self.tokens([
            p if p.isascii() and p.isprintable() else p.encode("utf-8", "replace").decode("latin-1").translate(self.letters) for p in pieces]))))
        for word, parts in zip(words, split):
            self.known[word] = coded[parts[0]] if len(parts) == 1 else tuple(chain.from_iterable(map(coded.__getitem__, parts)))

    def tokens(self, pieces: list[str]) -> list[list[int]]:
        """Encodes pieces given in the vocabulary's byte letters."""
        cuts = [guess(self.v.starts, p + " ") for p in pieces]
        flat = np.fromiter((i for c in cuts for i in c), np.int64)
        owner = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[inner] << 32 | flat[inner + 1], return_inverse=True)
        fails = ~pairs_hold(self.v, pairs >> 32, pairs & 0xFFFFFFFF)[where]
        wrong = np.unique(owner[inner[fails]]).tolist()
        for i, cut in zip(wrong, merged_together(self.v, [pieces[i] for i in wrong])):
            cuts[i] = cut
        return cuts


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids`` with the token ids of every whole text; none for null or empty ones.

    Special tokens written out in a text get their own ids, as the ``tokenizers``
    library does.  Repeated rows are encoded each; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for part in textbytes.slices(batch, "text"):
                lists = []
                for words in encoder.encode(part.column("text").fill_null("").to_pylist()):
                    ids: list[int] = []
                    for found in map(encoder.known.__getitem__, words):
                        ids += found
                    lists.append(np.array(ids, np.int32))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(lists, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds ``decoded``, the vocabulary entries of ``ids`` joined by spaces, to ``doc_id, ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(vocabulary.tokens, pa.string())
        for batch in batches:
            step = 500
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids = part.column("ids")
                lengths = pc.list_value_length(ids).to_numpy(zero_copy_only=False).astype(np.int32)
                bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                names = pa.ListArray.from_arrays(pa.array(bounds), tokens.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pc.binary_join(names, " ")], ["doc_id", "ids", "decoded"])

    return rows.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def encode_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the decoded text."""
    rows = decoded(encoded(docs, vocabulary), vocabulary)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
