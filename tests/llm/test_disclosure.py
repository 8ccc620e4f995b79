"""Personal data against plain regular expressions, and terms that reveal it."""

import hashlib
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import disclosure
from tests.conftest import data_root

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def expected(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            fits = {"email": True, "ip": all(int(p) < 256 for p in m.group().split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if fits[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


# Made-up numbers and addresses that look like personal data.
PIECES = ["a@b.co", "x.y%z@mail-1.example.com", "@", "a", ".", "-", " ", "+", "(", ")", "1", "0", "255", "256", "10.0.0.1", "4111 1111 1111 1111",
          "+1 (555) 010-9999", "5500-0000-0000-0004", "é", "😀", "00001", "_"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_patterns(text):
    assert [f[:3] for f in disclosure.personal_data(text)] == expected(text)


def test_long_runs_take_no_longer_than_their_length():
    for run in ("a" * 2_000_000, "1" * 200_000, "+1" * 300_000, "1.1." * 200_000, "a@" * 300_000):
        disclosure.personal_data(run)


def test_terms_that_reveal_an_address_are_hidden(spark):
    # Made-up people: "Quillfeather" stands only near one address, "often" also elsewhere.
    filler = [f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(300)]
    texts = [f"{' '.join(filler[i * 9:i * 9 + 9])} often Quillfeather writes from q@mail.example.com to {filler[i]}" for i in range(6)]
    texts += ["copied Rareword text u@mail.example.com again"] * 9  # one passage is one piece of evidence
    texts += [f"{filler[i]} often writes from home to {filler[i + 50]}" for i in range(60)] + [None, "", "😀 +1 555 010 9999 é " + "long " * 50_000]
    docs = spark.createDataFrame([(i, t, "mine", 7) for i, t in enumerate(texts)], "doc_id long, text string, spans string, row int").repartition(3)
    changes = disclosure.sanitised(docs)
    got = {r.doc_id: r for r in changes.collect()}
    for i, text in enumerate(texts):
        spans = [(s.kind, s.start, s.end) for s in got[i].spans]
        assert [s for s in spans if s[0] != "term"] == expected(text)
        assert [text[a:b] for kind, a, b in spans if kind == "term"] == (["Quillfeather"] if i < 6 else [])
    assert got[0].text == texts[0].replace("Quillfeather", "").replace("q@mail.example.com", "[email]") and got[20].text is None
    whole = {r.doc_id: r for r in disclosure.with_changes(docs, changes).collect()}
    assert len(whole) == len(texts) and whole[20].text == texts[20] and whole[0].text == got[0].text and whole[3].spans == "mine" and whole[3].row == 7
    assert disclosure.sanitised(docs.limit(0)).count() == 0


def test_tables(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "odd", "documents.parquet"))
    got = {r.doc_id: r for r in disclosure.digests(disclosure.sanitised(docs)).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        want = expected(text)
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
        assert got[doc_id].base_sha256 == digest and got[doc_id].n_email == sum(k == "email" for k, _, _ in want)
