"""The filter audit against filters that are really applied one after the other."""

import os
from itertools import permutations

import pytest

from tessera.llm import filter_audit
from tests.conftest import data_root


def applied(rows, labels):
    """All steps in plain Python; ``rows`` are (doc_id, text, source)."""
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    docs = {}
    for i, text, source in rows:
        text = text or ""
        words = [w for w in text.translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": i is not None and smallest[text] < i}
        docs.setdefault(source or "", []).append((fails, *labels.get(i, (0, 0))))
    out, shares = {}, {}
    for part, members in docs.items():
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone, kept = [d for d in left if d[0][f]], [d for d in left if not d[0][f]]
                earlier = sum(d[0][f] for d in members) - len(gone)
                unique = sum(d[0][f] and sum(d[0].values()) == 1 for d in members)
                out[part, "".join(order), step] = [len(kept), len(gone), earlier, unique, sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
                shares[part, f] = shares.get((part, f), 0) + len(gone)
                left = kept
    return {(*key, *row, shares[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_steps_equal_filters_applied_in_turn(spark):
    words = " ".join(f"w{i}" for i in range(250))
    texts = [words, words, None, "", " \t", "A B", "a#b", words + " *", "x " * 300, words.upper(), words.replace(" ", "\x0b"), "漢字" * 500, "\x85 " * 200]
    rows = [(i, t, (None, "", "a", "b")[i % 4]) for i, t in enumerate(texts * 3, 1)] + [(5, " \t", ""), (None, words, "b"), (90, words, "only copies")]
    labels = {i: (i % 2, i % 3 % 2) for i in range(1, 30)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, part int, A string").repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(1, 1, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.document_failures(docs, marks)).collect()
    assert len(got) == 4 * 600 and set(map(tuple, got)) == applied(rows, labels)
    assert filter_audit.audit(filter_audit.document_failures(docs.limit(0), marks)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables(spark, folder):
    docs, marks = (spark.read.parquet(os.path.join(data_root(), folder, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = [tuple(r) for r in docs.select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in marks.collect()}
    assert set(map(tuple, filter_audit.audit(filter_audit.document_failures(docs, marks)).collect())) == applied(rows, labels)


def test_shares_are_exact():
    assert filter_audit.share_weights(2) == [[0, 1, -1, 1], [0, -1, 1, 1]]
