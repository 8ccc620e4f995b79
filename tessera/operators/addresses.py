"""Pairs of texts that differ by at most two typing errors, found without comparing all.

An edit touches at most ``GRAM`` of a text's short pieces (its grams).  So of two texts two
edits apart, the ``2 * GRAM + TOGETHER`` rarest grams of one and of the other share at least
``TOGETHER``, wherever the edits lie.  A single gram stands in ever more texts as a table grows;
several together stay rare.  Texts too short for that are found by what is left after deleting up
to two characters, which is the same for both in some way.  Only such candidates are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import heavy_keys, salted_join

GRAM = 3
MOST_EDITS = 2
# Grams that make up one key, and those of a text from which they are taken.
TOGETHER = 3
RAREST = GRAM * MOST_EDITS + TOGETHER
# A text of this length or less has too few grams to be found by them.
SHORT = RAREST + GRAM - 2


def grams(text: Column) -> Column:
    """All runs of ``GRAM`` characters."""
    return F.transform(F.sequence(F.lit(1), F.length(text) - (GRAM - 1)), lambda i: F.substring(text, i, F.lit(GRAM)))


def shortened(text: Column) -> Column:
    """``text`` with each one of its characters deleted, and itself."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.array_distinct(F.array_append(F.transform(
        places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))), text))


def search_keys(texts: DataFrame) -> DataFrame:
    """``text, key``: two of the distinct ``texts`` within two edits share a key, a hash."""
    pieces = texts.where(F.length("text") > SHORT).select("text", F.explode(grams(F.col("text"))).alias("gram"))
    # A gram that a text repeats counts as often: its first, second ... occurrence.
    counted = pieces.groupBy("text", "gram").agg(F.count("*").alias("times"))
    common = counted.groupBy("gram").agg(F.count("*").alias("texts"))
    known = salted_join(counted, common, ["gram"], heavy_keys(common, ["gram"], "texts"), salt_by=["text"])
    occurrence = F.explode(F.sequence(F.lit(1).cast("long"), "times"))
    each = known.select("text", "texts", "gram", occurrence.alias("n")).groupBy("text").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("texts", "gram", "n"))), 1, RAREST).alias("rarest"))
    # In the order of their rarity, which is the same in all texts.
    hashes = each.select("text", F.transform("rarest", lambda r: F.xxhash64(r["n"], r["gram"])).alias("h"))
    places = F.array(*[F.array(*map(F.lit, chosen)) for chosen in combinations(range(RAREST), TOGETHER)])
    by_gram = hashes.select("text", F.explode(F.transform(places, lambda at: F.xxhash64(*[F.get("h", at[i]) for i in range(TOGETHER)]))).alias("key"))
    left = F.array_distinct(F.flatten(F.transform(shortened(F.col("text")), shortened)))
    by_rest = texts.where(F.length("text") <= SHORT + MOST_EDITS).select("text", F.explode(left).alias("rest"))
    return by_gram.unionByName(by_rest.select("text", F.xxhash64("rest").alias("key")))


def near_equal(texts: DataFrame) -> DataFrame:
    """``text_a, text_b, edits`` for all pairs of distinct ``texts`` with 1 or 2 edits, ``text_a`` first."""
    keys = search_keys(texts)
    one, two = (keys.select("key", F.col("text").alias(f"text_{side}")) for side in "ab")
    close = F.abs(F.length("text_a") - F.length("text_b")) <= MOST_EDITS
    pairs = one.join(two, "key").where((F.col("text_a") < F.col("text_b")) & close).select("text_a", "text_b").distinct()
    return pairs.withColumn("edits", F.levenshtein("text_a", "text_b")).where(F.col("edits") <= MOST_EDITS)


def near_equal_addresses(businesses: DataFrame) -> DataFrame:
    """``business_a, business_b, edits``: businesses whose addresses have at most two edits.

    Equal addresses have 0.  Rows that repeat a ``business_id`` count once; blank addresses
    take no part.
    """
    placed = businesses.where(F.col("full_address").rlike(r"\S")).groupBy("business_id").agg(F.min("full_address").alias("text"))
    texts = placed.select("text").distinct()
    pairs = near_equal(texts)
    # Both orders of unequal texts, and every text with itself.
    ways = (pairs.unionByName(pairs.select(F.col("text_b").alias("text_a"), F.col("text_a").alias("text_b"), "edits"))
            .unionByName(texts.select(F.col("text").alias("text_a"), F.col("text").alias("text_b"), F.lit(0).alias("edits"))))
    a, b = (placed.select(F.col("business_id").alias(f"business_{side}"), F.col("text").alias(f"text_{side}")) for side in "ab")
    return ways.join(a, "text_a").join(b, "text_b").where("business_a < business_b").select("business_a", "business_b", "edits")
