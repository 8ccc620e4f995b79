"""Mixing sources to target weights by repeating or thinning their documents.

The tokens of every source are summed first; only that small table decides the
rates.  A document is then taken ``floor(rate)`` times, and once more when a hash
of its id falls below the rate's fraction, so reruns take the same documents.  Of a few
such draws, each source takes the one that brings it nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import join_group_facts, stored

# No document is taken more often than this.
MOST_COPIES = 3
# Draws of which a source takes the best.
DRAWS = 32


def token_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source with ``source, source_size, weight``.

    All sizes together are shared by weight.  A source stops at ``most`` times its
    own size and what it can't take is shared again among the rest.  The result is
    ``least(most * size, level * weight)`` for one common level, found directly:
    in order of ``most * size / weight``, full sources come first.
    """
    room = (F.col("source_size") * most).cast("double")
    order = Window.orderBy(F.col("full_at"), F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranked = totals.withColumn("room", room).withColumn("full_at", F.col("room") / F.col("weight")).select(
        "*",
        F.coalesce(F.sum("room").over(before), F.lit(0.0)).alias("taken_before"),
        F.coalesce(F.sum("weight").over(before), F.lit(0)).alias("weight_before"),
        F.sum("source_size").over(whole).alias("all_size"), F.sum("weight").over(whole).alias("all_weight"))
    level = (F.col("all_size") - F.col("taken_before")) / (F.col("all_weight") - F.col("weight_before"))
    # It rises with every source that is full and falls from the first on that isn't.
    levelled = ranked.withColumn("level", F.max(level).over(whole))
    return levelled.select("source", "source_size", "weight", F.least(F.col("room"), F.col("level") * F.col("weight")).alias("target"))


def cyclic_weights(totals: DataFrame, cycle: int = 3) -> DataFrame:
    """Adds ``weight``: 1, 2, ... ``cycle`` and again, over sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return totals.withColumn("weight", (place - 1) % cycle + 1)


def taken_rows(docs: DataFrame, weights: DataFrame | None, seed: int) -> DataFrame:
    """``size, source_size, target, copies`` of every document, with the whole ``row`` beside them."""
    # A text key that also tells a null source from an empty one.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = docs.select("doc_id", key.alias("key"), token_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    sizes = stored(rows.select("doc_id", "key", "size", F.col("row.source").alias("source")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = cyclic_weights(totals)
    else:
        given = weights.select(F.col("source").alias("_source"), "weight")
        weighted = totals.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(MOST_COPIES)), F.col("target") / F.col("source_size"))).otherwise(F.lit(1.0))
    facts = stored(source_targets(weighted).select(key.alias("key"), "source_size", "target", rate.alias("rate")))

    def extra(draw: Column | int) -> Column:
        """Whether the draw takes the copy that the fraction of the rate stands for."""
        chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(draw) if isinstance(draw, int) else draw, "doc_id"), F.lit(1 << 32)) / F.lit(float(1 << 32))
        return chance < F.col("rate") - F.floor("rate")

    # Few or very unequal documents can miss their target by far, so every source takes the
    # draw that comes nearest.
    wanted = F.first("target") - F.floor(F.first("rate")) * F.first("source_size")
    misses = [F.struct(F.abs(F.sum(F.when(extra(i), F.col("size")).otherwise(0)) - wanted).alias("miss"), F.lit(i).alias("draw")) for i in range(DRAWS)]
    draws = join_group_facts(sizes, facts, "key", "doc_id").groupBy("key").agg(F.array_min(F.array(*misses))["draw"].alias("draw"))
    chosen = stored(facts.join(draws, "key"))
    return join_group_facts(rows, chosen, "key", "doc_id").withColumn("copies", (F.floor("rate") + extra(F.col("draw")).cast("int")).cast("int"))


def mixture(docs: DataFrame, weights: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` with ``size, source_size, target, copies`` added.

    ``weights`` holds ``source, weight`` (positive; a source without one gets
    nothing); by default sources weigh 1, 2, 3 in turn.  ``copies`` is how often
    the mix takes the document.  A null source is a source of its own.  Null and
    empty texts have size 0.  Rows that repeat a ``doc_id`` are taken equally often.
    Existing columns of the four names are replaced; an empty table gives no rows.
    """
    added = ["size", "source_size", "target", "copies"]
    return taken_rows(docs, weights, seed).select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added], *added)


def mixed(docs: DataFrame, weights: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its ``copies``, all columns and values unchanged."""
    taken = taken_rows(docs, weights, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
