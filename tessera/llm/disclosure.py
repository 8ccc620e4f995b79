"""Personal data in texts, and the words around it that give it away.

Addresses, numbers and the like are found by their form.  Hiding them isn't enough where
a word near them, such as a name, stands almost only near this one address.  How much a
term reveals of an entity is measured on the whole corpus: their pointwise mutual
information as a share of the entity's own information, which is 1 where the term never
occurs without the entity and 0 where the two are independent.  Terms that reveal too
much are replaced by a general word, or removed where they name the entity for certain.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import join_group_facts, stored
from tessera.llm.terms import document_counts

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Terms on either side of an entity that count as near it.
REACH = 20
# Different surroundings in which a term must stand near an entity before it counts;
# copies of one passage are no further evidence.
LEAST_CONTEXTS = 3
GENERALISE_FROM = 0.9
REMOVE_FROM = 1.0

SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("entity", pa.string())]))
NEAR = pa.list_(pa.struct([("entity", pa.string()), ("context", pa.string()), ("term", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPAN_SQL = "array<struct<kind:string,start:long,end:long,entity:string>>"
NEAR_SQL = "array<struct<entity:string,context:string,term:string,start:long,end:long>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can't begin inside another one, which keeps long runs of digits cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_DIGITS = re.compile(r"[^0-9]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their ``@`` so that long words cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int, str]]:
    """``kind, start, end, value`` of all personal data in order; values without their punctuation."""
    found = [(start, 0, end, text[start:end].translate(_LOWER)) for start, end in emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((m.start(), 1, m.end(), ".".join(parts)))
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least:
                digits = _DIGITS.sub("", m.group())
                if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                    found.append((m.start(), kind, m.end(), digits))
    return [(KINDS[kind], start, end, value) for start, kind, end, value in sorted(found)]


def surroundings(text: str, found: list[tuple[str, int, int, str]]) -> list[dict]:
    """The terms near every entity, as many as ``REACH`` on either side, without personal data."""
    terms, i = [], 0
    for m in _TERM.finditer(text):
        while i < len(found) and found[i][2] <= m.start():
            i += 1
        if i == len(found) or m.end() <= found[i][1]:
            terms.append((m.start(), m.end(), m.group().translate(_LOWER)))
    begins = [t[0] for t in terms]
    out = []
    for kind, start, end, value in found:
        before, after = bisect_left(begins, start), bisect_left(begins, end)
        near = terms[max(0, before - REACH):before] + terms[after:after + REACH]
        entity = hashlib.sha256(f"{kind}:{value}".encode()).hexdigest()
        context = hashlib.sha256(" ".join(t for _, _, t in near).encode()).hexdigest()
        out += [{"entity": entity, "context": context, "term": t, "start": s, "end": e} for s, e, t in near]
    return out


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``spans`` and ``near`` to texts; only texts with personal data are passed on."""
    for batch in batches:
        spans, near, kept = [], [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = personal_data(text)
            spans.append([{"kind": k, "start": s, "end": e, "entity": hashlib.sha256(f"{k}:{v}".encode()).hexdigest()} for k, s, e, v in found])
            near.append(surroundings(text, found) if found else [])
            kept.append(text if found else None)
        columns = [pa.array(kept, pa.string()) if name == "text" else batch.column(name) for name in batch.schema.names]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, SPAN), pa.array(near, NEAR)], [*batch.schema.names, "spans", "near"])


def disclosures(found: DataFrame, docs: DataFrame, least: float = GENERALISE_FROM) -> DataFrame:
    """``key, disclosure``: how much each term reveals of an entity near it, from ``least`` on.

    ``key`` names entity and term.  Both are counted once for every document.
    """
    once = found.select("row", F.explode("near").alias("n")).groupBy("row", "n.entity", "n.term").agg(F.min("n.context").alias("context"))
    together = once.groupBy("entity", "term", "context").agg(F.count("*").alias("n")).groupBy("entity", "term").agg(
        F.sum("n").alias("both"), F.count("*").alias("contexts")).where(F.col("contexts") >= LEAST_CONTEXTS)
    entities = found.select(F.explode(F.array_distinct("spans.entity")).alias("entity")).groupBy("entity").agg(F.count("*").alias("entity_rows"))
    terms = document_counts(docs.select(F.lit("").alias("all"), "text"), "all").select("term", F.col("documents").alias("term_rows"))
    total = found.count()
    information = F.log(total / F.col("entity_rows"))
    shared = F.log(F.col("both") * total / F.col("entity_rows") / F.col("term_rows"))
    # An entity of every document has no information to reveal.
    known = together.join(entities.where(F.col("entity_rows") < total), "entity").join(terms, "term")
    return known.select(F.concat_ws(" ", "entity", "term").alias("key"), F.round(shared / information, 9).alias("disclosure")).where(F.col("disclosure") >= least)


def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the spans in texts; of spans that overlap the first one gives the general word."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            pieces, end = [], 0
            for s in spans if text is not None else []:
                if s["start"] >= end:
                    general = "[name]" if text[s["start"]].isupper() else "[word]"
                    word = f"[{s['kind']}]" if s["kind"] != TERM else "" if s["disclosure"] >= REMOVE_FROM else general
                    pieces += [text[end:s["start"]], word]
                end = max(end, s["end"])
            out.append(None if text is None else "".join([*pieces, text[end:]]))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()) if n == "text" else batch.column(n) for n in batch.schema.names], batch.schema.names)


def sanitised(docs: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` for every row: what to hide, and the text without it.

    ``text`` is null where nothing changes, so that a corpus needn't be written again for a
    few texts; :func:`with_changes` puts the others in place.  ``spans`` has ``kind, start,
    end`` (characters, end exclusive) and ``disclosure``, by start and kind: personal data
    (``disclosure`` null) and revealing terms near it.  Null texts are empty.  Rows that
    repeat count each; other columns are ignored, and an empty table gives no rows.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(texts.mapInArrow(scan, f"row long, doc_id {kind}, text string, spans {SPAN_SQL}, near {NEAR_SQL}"))
    revealing = stored(disclosures(found, docs))
    near = found.select("row", F.explode("near").alias("n")).select(
        "row", "n.start", "n.end", F.concat_ws(" ", "n.entity", "n.term").alias("key"))
    # A term near several entities is listed once, with what it reveals most.
    terms = join_group_facts(near, revealing, "key", "row").groupBy("row", "start", "end").agg(F.max("disclosure").alias("disclosure"))
    hidden = terms.groupBy("row").agg(F.collect_list(F.struct(F.lit(TERM).alias("kind"), "start", "end", "disclosure")).alias("terms"))
    own = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast("double").alias("disclosure")))
    spans = in_order(F.concat(own, F.coalesce("terms", F.array().cast("array<struct<kind:string,start:long,end:long,disclosure:double>>"))))
    return found.join(hidden, "row", "left").select("doc_id", "text", spans.alias("spans")).mapInArrow(
        rewrite, f"doc_id {kind}, text string, spans array<struct<kind:string,start:long,end:long,disclosure:double>>")


def in_order(spans: Column) -> Column:
    """Spans by start, those of equal start by kind."""
    kinds = F.array(*map(F.lit, (*KINDS, TERM)))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("place"), s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def with_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """``docs`` with the new texts of :func:`sanitised`, found by ``doc_id``, which must be unique."""
    new = changes.where(F.col("text").isNotNull()).select("doc_id", F.col("text").alias("\0text"))
    text = F.coalesce(F.col("`\0text`"), F.col("text"))
    return docs.join(new, "doc_id", "left").select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def digests(changes: DataFrame) -> DataFrame:
    """Per document the number of personal data of each kind and where they stand; no text."""
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    # A list comprehension calls each lambda at once, while ``kind`` still has its value.
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return changes.select("doc_id", *counts, F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
