"""Movie-rating operators: a reproducible hash split, baseline predictors,
matrix factorisation with ALS, error metrics and rank selection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import hash_bucket
from tessera.operators.skew import heavy_keys, salted_join

KEYS = ["user_id", "item_id"]


def split_by_hash(df: DataFrame, keys: Sequence[str] = KEYS, test_percent: int = 30,
                  seed: int = 0) -> DataFrame:
    """Adds ``split`` = 'test' or 'train' from a seeded MD5 bucket of ``keys``.

    All rows with equal keys land on the same side, whatever the partitioning.
    """
    bucket = hash_bucket(*keys, seed=seed, buckets=100)
    return df.withColumn("split", F.when(bucket < test_percent, "test").otherwise("train"))


def item_mean_predictions(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Baseline: ``user_id, item_id, prediction`` = mean train rating of the item,
    for each distinct wanted pair whose item has train rows."""
    means = train.groupBy("item_id").agg(F.avg("rating").alias("prediction"), F.count("*").alias("n"))
    # Blockbusters with more training rows than one task takes are spread over several tasks.
    popular = heavy_keys(means, ["item_id"], "n")
    wanted = pairs.select(*KEYS).distinct()
    return salted_join(wanted, means.drop("n"), ["item_id"], popular, salt_by=["user_id"]).select(*KEYS, "prediction")


def global_mean_predictions(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Baseline: every row predicted by the mean train rating (a single scalar)."""
    mean = train.agg(F.avg("rating")).first()[0]
    return rows.withColumn("prediction", F.lit(mean).cast("double"))


def match_predictions(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, prediction``: actual rows that have a prediction.

    ``predicted`` holds one row per pair, so repeated actual rows stay repeated
    and are never multiplied.
    """
    return actual.join(predicted.select(*KEYS, "prediction"), KEYS).select(*KEYS, "rating", "prediction")


def rating_rmse(matched: DataFrame) -> DataFrame:
    """One row: ``n`` matched rows and the root mean squared error over them."""
    err = F.col("rating") - F.col("prediction")
    return matched.agg(F.count("*").alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def train_recommender(train: DataFrame, rank: int, iterations: int = 20, reg: float = 0.1,
                      seed: int = 10, checkpoint_interval: int = 10, blocks: int = 16) -> ALSModel:
    """Explicit-feedback ALS; factors may be negative.  Pairs with an unseen user
    or item get no prediction when scored.

    ``blocks`` is the number of user and of item blocks.  The starting factors
    depend on it, so it is a parameter and never follows the machine: raise it with
    the data, and equal settings give equal models on any cluster.
    """
    als = ALS(
        rank=rank, maxIter=iterations, regParam=reg, seed=seed, nonnegative=False,
        implicitPrefs=False, userCol="user_id", itemCol="item_id", ratingCol="rating",
        coldStartStrategy="drop", checkpointInterval=checkpoint_interval,
        numUserBlocks=blocks, numItemBlocks=blocks,
    )
    return als.fit(train.select(*KEYS, "rating"))


def predict_ratings(model: ALSModel, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``prediction`` column (not clipped); rows the model cannot
    score drop out."""
    return model.transform(rows).withColumn("prediction", F.col("prediction").cast("double"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, rating``: a user's latest rating of each movie, of equally late ones the highest."""
    latest = ratings.groupBy(*KEYS).agg(F.max(F.struct("rated_at", "rating")).alias("latest"))
    return latest.select(*KEYS, F.col("latest.rating").alias("rating"))


def similar_items(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies most similar to each by the cosine of their ratings over all users.

    Returns ``item_id, title, similar_id, similar_title, similarity, rank``.  A user
    rates a movie once here, so one user's pairs are bounded by the catalogue and
    are added up by pair before any shuffle.
    """
    titles = movies.select("item_id", "title")
    rated = latest_ratings(ratings).join(titles, "item_id", "left_semi")
    norms = rated.groupBy("item_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("norm"))
    facts = titles.join(norms, "item_id")
    one = rated.select("user_id", F.col("item_id").alias("a"), F.col("rating").alias("rating_a"))
    two = rated.select("user_id", F.col("item_id").alias("b"), F.col("rating").alias("rating_b"))
    shared = one.join(two, "user_id").where("a < b").groupBy("a", "b").agg(
        F.sum(F.col("rating_a") * F.col("rating_b")).alias("product"))
    facts_a = facts.select(F.col("item_id").alias("a"), F.col("title").alias("title_a"), F.col("norm").alias("norm_a"))
    facts_b = facts.select(F.col("item_id").alias("b"), F.col("title").alias("title_b"), F.col("norm").alias("norm_b"))
    similarity = F.round(F.col("product") / F.sqrt(F.col("norm_a") * F.col("norm_b")), 6)
    pairs = shared.join(facts_a, "a").join(facts_b, "b").withColumn("similarity", similarity).where("similarity > 0")
    ends = [F.struct(F.col(x).alias("item_id"), F.col(f"title_{x}").alias("title"), F.col(y).alias("similar_id"),
                     F.col(f"title_{y}").alias("similar_title")) for x, y in ("ab", "ba")]
    both = pairs.select(F.explode(F.array(*ends)).alias("p"), "similarity").select("p.*", "similarity")
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def recommend_items(model: ALSModel, ratings: DataFrame, movies: DataFrame, k: int = 10,
                    block: int = 100_000) -> DataFrame:
    """The ``k`` unrated movies of the catalogue with the highest predictions for each user.

    Returns ``user_id, rank, item_id, title, prediction``; ties go to the smaller id.
    Each task holds the factors of ``block`` movies at most and keeps ``k`` of them for
    every user; a larger catalogue takes several passes.
    """
    seen = ratings.groupBy("user_id").agg(F.collect_set("item_id").alias("seen"))  # at most the catalogue
    users = model.userFactors.withColumnRenamed("id", "user_id").join(seen, "user_id")
    items = model.itemFactors.withColumnRenamed("id", "item_id").join(movies.select("item_id"), "item_id", "left_semi")
    passes = 1 + items.count() // block * 2  # more than needed, as hashing doesn't fill them evenly

    def best_of(part: DataFrame) -> DataFrame:
        table = part.orderBy("item_id").toPandas()
        ids = table["item_id"].to_numpy(np.int32)
        factors = np.array(table["features"].tolist(), np.float64).reshape(len(ids), -1)

        def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for user, own, rated in zip(batch["user_id"], batch["features"], batch["seen"]):
                    left = np.flatnonzero(~np.isin(ids, rated))
                    score = factors[left] @ np.asarray(own, np.float64)
                    top = np.argsort(-score, kind="stable")[:k]
                    rows.append(pd.DataFrame({"user_id": user, "item_id": ids[left[top]], "prediction": score[top]}))
                yield pd.concat(rows)

        if not len(ids):
            return users.select("user_id", F.lit(0).alias("item_id"), F.lit(0.0).alias("prediction")).limit(0)
        return users.mapInPandas(best, "user_id int, item_id int, prediction double")

    parts = [best_of(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)) for i in range(passes)]
    order = Window.partitionBy("user_id").orderBy(F.desc("prediction"), "item_id")
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(movies.select("item_id", "title"), "item_id").select("user_id", "rank", "item_id", "title", "prediction")


def earlier_means(ratings: DataFrame) -> DataFrame:
    """``ratings`` with ``earlier_ratings`` and ``earlier_mean``: the movie's strictly earlier ratings.

    Ratings of one second are added up first.  Totals then run within each day of a movie and
    over its days, so a blockbuster is spread over as many tasks as it has days, and no task
    gets more than a day's seconds.  Ratings without a time or movie have none before them.
    """
    seconds = ratings.groupBy("item_id", "rated_at").agg(F.count("*").alias("n"), F.sum("rating").alias("total")).withColumn(
        "day", F.floor(F.col("rated_at") / 86_400))
    days = seconds.groupBy("item_id", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def before(keys: list[str], order: str, column: str) -> Column:
        rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(rows), F.lit(0))

    offsets = days.select("item_id", "day", before(["item_id"], "day", "n").alias("days_n"), before(["item_id"], "day", "total").alias("days_total"))
    within = seconds.select("item_id", "day", "rated_at", before(["item_id", "day"], "rated_at", "n").alias("day_n"),
                            before(["item_id", "day"], "rated_at", "total").alias("day_total"))
    known = within.join(offsets, ["item_id", "day"]).select(
        "item_id", "rated_at", (F.col("days_n") + F.col("day_n")).alias("earlier"), (F.col("days_total") + F.col("day_total")).alias("earlier_total"))
    joined = ratings.join(known, ["item_id", "rated_at"], "left")
    return joined.select(*ratings.columns, F.coalesce("earlier", F.lit(0)).alias("earlier_ratings"),
                         F.when(F.col("earlier") > 0, F.col("earlier_total") / F.col("earlier")).alias("earlier_mean"))


def liked_together(ratings: DataFrame, one_in: int = 20, least_rating: float = 4.0) -> DataFrame:
    """``items, users``: all sets of two or more movies that one in ``one_in`` users likes in full.

    A user likes a movie whose latest rating is ``least_rating`` or more.  Spark's frequent-set
    search sends every user's list to groups of movies and counts there along shared
    prefixes; it never writes out the pairs of a long list.
    """
    latest = latest_ratings(ratings)
    # Movies that too few users like can't be in any set.
    users = ratings.select("user_id").distinct().count()
    least = max(1, -(-users // one_in))
    liked = latest.where(F.col("rating") >= least_rating)
    common = liked.groupBy("item_id").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("item_id")
    lists = liked.join(common, "item_id", "left_semi").groupBy("user_id").agg(F.collect_list("item_id").alias("items"))
    n = lists.count()
    # Half a user less than the least, so that rounding can't raise it.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, n))).fit(lists).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(F.array_sort("items").alias("items"), F.col("freq").alias("users"))


# Size of a month's summary: its rank error stays below 1% also after merging.
SKETCH_SIZE = 1_000


def monthly_summaries(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, month, ratings, sketch``: what quartiles of any period need, one row per genre and month.

    ``month`` is its first day in UTC.  A rating counts in every genre of its movie.
    """
    genres = movies.select("item_id", F.explode(F.array_distinct(F.split("genre_list", r"\|"))).alias("genre"))
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_at") / 86_400).cast("int")), "month")
    # One movie's ratings of a month are summarised before they meet its genres.
    own = ratings.groupBy("item_id", month.alias("month")).agg(
        F.count("*").alias("ratings"), F.kll_sketch_agg_double("rating", F.lit(SKETCH_SIZE)).alias("sketch"))
    return own.join(genres, "item_id").groupBy("genre", "month").agg(
        F.sum("ratings").alias("ratings"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def period_quartiles(summaries: DataFrame, period: Column) -> DataFrame:
    """``genre, period, ratings, q1, median, q3`` from :func:`monthly_summaries` alone.

    ``period`` names the period of a ``month``; months where it is null are left out.
    """
    merged = summaries.withColumn("period", period).where(F.col("period").isNotNull()).groupBy("genre", "period").agg(
        F.sum("ratings").alias("ratings"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return merged.select("genre", "period", "ratings", *quartiles)
