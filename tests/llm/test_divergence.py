"""Vocabulary audit against plain Python, and transducers against sorted lists."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import divergence, transducer
from tests.conftest import data_root

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least=10):
    """All rows in plain Python; ``rows`` are (text, lang, source)."""
    held, counts = {}, {}
    for text, lang, source in rows:
        found = [t.translate(LOWER) for t in TERM.findall(text or "")]
        held.setdefault(lang or "", Counter()).update(set(found))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
    out = set()
    for lang, groups in counts.items():
        terms = [t for t, n in held[lang].items() if n >= least]

        def shares(found):
            total = sum(found[t] for t in terms)
            return {t: 1 + 10**9 * (found[t] + 2) // (total + 2 * len(terms)) for t in terms}

        def far(p, q):
            return (p - q) * (p - q) // (p + q)

        q = shares(sum(groups.values(), Counter()))
        p = {source: shares(found) for source, found in groups.items()}
        for source in groups:
            pairs = [(-sum(far(p[source][t], p[o][t]) for t in terms), o.encode(), o) for o in groups if o != source]
            best = [(-far(p[source][t], q[t]), t.encode(), t) for t in terms if groups[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(best)[:10])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("terms, size", [(100_000, 64 << 20), (3, 400)])
def test_small_rows(spark, monkeypatch, terms, size):
    monkeypatch.setattr(divergence, "SHARD_TERMS", terms)
    monkeypatch.setattr(divergence, "BUNDLE_BYTES", size)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 2 * terms)
    names = ["Éa", "éa", "the", "THE", "漢字", "😀x", "a-b", "b\x7fc", "it's", "x1y", "zebra", "zebras", "É"]
    rows = [(" ".join(names[j] for j in range(len(names)) if (i * (j + 3)) % 7 < 4) + " the" * (i % 3), ("en", None, "", "fr")[i % 4], (None, "a", "", "é", "b")[i % 5])
            for i in range(150)]
    rows += [(None, "en", "empty"), ("1 2", "de", "x"), ("1", "de", "y"), ("rare", "it", "alone"), ("w" * 100_000 + " the", "en", "a")] + rows[:20]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(3)
    assert set(map(tuple, divergence.divergences(table).collect())) == expected(rows)


def test_tables(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "odd", "documents.parquet"))
    got = divergence.divergences(docs).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected([tuple(r) for r in docs.select("text", "lang", "source").collect()])
    assert divergence.divergences(docs.limit(0)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.sets(st.text("abé", max_size=6)), st.sets(st.text("abé", max_size=6)))
def test_transducers_number_exactly_their_words(words, others):
    listed = sorted(w.encode() for w in words)
    graph = transducer.build(listed)
    asked = sorted(words | others)
    got = transducer.places(graph, pa.array(asked, pa.string()), np.full(len(asked), graph.root))
    assert got.tolist() == [listed.index(w.encode()) if w in words else -1 for w in asked]


def test_equal_endings_are_stored_once():
    words = sorted(a + b for a in (b"walk", b"talk", b"jump") for b in (b"", b"ed", b"er", b"ing"))
    # 5 states for all endings, 3 inside "walk" and "talk", 3 inside "jump", and the root.
    assert len(transducer.build(words).final) == 12
