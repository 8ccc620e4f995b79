"""How quality filters overlap, and what each of them contributes in any order.

A set of filters (a coalition) removes every document that fails one of its members.
With the removals of all coalitions in one small table per part of the corpus, every
question about an order of filters is a difference of two entries, and no document
is looked at again.  The fair share of a filter is its Shapley value: the exact solution
of a least-squares problem over the coalitions in which the shares must add up to what
all filters remove together.
"""

from __future__ import annotations

import json
import math
from fractions import Fraction
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"


def share_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, the weight of every coalition's removals in ``n!`` times its share.

    The shares minimise the squared differences between a coalition's removals and the
    sum of its members' shares, each weighted by the Shapley kernel, under the condition
    that all shares add up to the removals of all filters.  The normal equations are
    solved once, in rational numbers, with one right-hand column for each coalition.
    """
    everything = (1 << n) - 1
    kernel = {s: Fraction(n - 1, math.comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, everything)}
    # Unknowns: the n shares and the multiplier of the condition in the last row.
    rows = [[sum((w for s, w in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)] + [Fraction(1)]
            + [kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(everything + 1)] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(int(s == everything)) for s in range(everything + 1)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * math.factorial(n)) for x in row[n + 1:]] for row in rows[:n]]


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, A, B, C, D, E, good, toxic`` of every document.

    A: under 200 words; B: less than half of the words distinct; C: over 2% capital
    letters A-Z; D: holds one of ``#$%&*|``; E: a smaller ``doc_id`` has the same text.
    Texts are compared by SHA-256.  A null text is empty, a null source is the part ``''``.
    Rows that repeat a ``doc_id`` count each; one without a ``doc_id`` is no copy.
    Documents without labels are neither good nor toxic.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    facts = stored(read.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 200).alias("A"),
        (F.size(F.array_distinct("words")) * 100 < F.size("words") * 50).alias("B"),
        (F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long") * 100 > F.length("text").cast("long") * 2).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D")))
    firsts = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return facts.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part", "A", "B", "C", "D", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))


def coalition_removals(failures: DataFrame, filters: str) -> DataFrame:
    """Per part its ``documents``, and in ``coalitions`` what every coalition of filters removes.

    Coalition ``s`` holds filter ``i`` if bit ``i`` of ``s`` is set.  Entry ``s`` of the array
    counts the documents that it removes, and the good and the toxic ones among them.
    """
    failed = sum((F.col(name).cast("int") * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    counts = failures.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("all"), F.sum(F.col("good").cast("long")).alias("good"), F.sum(F.col("toxic").cast("long")).alias("toxic"))
    hit = (F.col("failed").bitwiseAND(F.col("s")) != 0).cast("long")
    removals = counts.withColumn("s", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1)))).groupBy("part", "s").agg(
        F.sum("all").alias("documents"), F.sum(hit * F.col("all")).alias("removed"),
        F.sum(hit * F.col("good")).alias("good"), F.sum(hit * F.col("toxic")).alias("toxic"))
    return removals.groupBy("part").agg(F.max("documents").alias("documents"), F.sort_array(
        F.collect_list(F.struct("s", "removed", "good", "toxic"))).alias("coalitions"))


def audit(failures: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step.

    ``failures`` has ``part``, a boolean column for each letter of ``filters``, and ``good``
    and ``toxic``.  ``kept`` and ``removed`` tell what the step leaves and takes;
    ``redundant`` documents fail the step's filter but were gone before; ``unique_fails``
    fail no other filter; ``good_lost`` and ``toxic_lost`` are removed here; ``shapley`` is what
    the filter removes, summed over all orders.  An empty table gives no rows.
    """
    full = (1 << len(filters)) - 1
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(filters[j] for j in order), "step": step, "filter": i, "own": 1 << i, "before": before, "after": before | 1 << i})
            before |= 1 << i
    plan = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,filter:int,own:int,before:int,after:int>>")
    weights = F.from_json(F.lit(json.dumps(share_weights(len(filters)))), "array<array<bigint>>")
    shares = F.transform(weights, lambda w: F.aggregate(
        F.zip_with(w, "coalitions.removed", lambda x, y: x * y), F.lit(0).cast("long"), lambda a, b: a + b))
    rows = coalition_removals(failures, filters).withColumn("shares", shares).select("*", F.inline(plan))
    # What was gone before the step, is gone after it, and what its filter and all others remove alone.
    before, after, own, others, all_ = (F.get("coalitions", s) for s in (
        F.col("before"), F.col("after"), F.col("own"), F.lit(full) - F.col("own"), F.lit(full)))
    taken = after["removed"] - before["removed"]
    return rows.select(
        "part", "filter_order", "step", (F.col("documents") - after["removed"]).alias("kept"), taken.alias("removed"),
        (own["removed"] - taken).alias("redundant"), (all_["removed"] - others["removed"]).alias("unique_fails"),
        (after["good"] - before["good"]).alias("good_lost"), (after["toxic"] - before["toxic"]).alias("toxic_lost"),
        F.get("shares", F.col("filter")).alias("shapley"))
