"""Business-review operators: category and region selections, star
aggregates, and who rated what.

Stars arrive as text; :func:`tessera.functions.parse_stars` reads them once.
A landmark business holds about a tenth of all reviews, so every aggregate by
business is combined map-side before its shuffle, and per-business means are
computed before joining to businesses rather than after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parse_stars
from tessera.operators.skew import heavy_keys, salted_join


def businesses_in_category(businesses: DataFrame, category: str = "Colleges & Universities") -> DataFrame:
    """Business rows whose ``categories`` text contains ``category`` (case-sensitive)."""
    return businesses.where(F.col("categories").contains(category))


def businesses_in_region(businesses: DataFrame, region: str = "NY") -> DataFrame:
    """Business rows whose address contains ``region`` (case-sensitive, so 'SONY'
    matches 'NY'; pass ', NY ' to match the state field only)."""
    return businesses.where(F.col("full_address").contains(region))


def distinct_businesses(businesses: DataFrame) -> DataFrame:
    """Whole-row duplicates removed."""
    return businesses.select("business_id", "full_address", "categories").distinct()


def parse_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with readable stars, as ``review_id, user_id, business_id, stars double``."""
    return reviews.select(
        "review_id", "user_id", "business_id", parse_stars(F.col("stars")).alias("stars")
    ).where(F.col("stars").isNotNull())


def unreadable_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose stars cannot be read, with their raw text, for quarantine."""
    return reviews.where(parse_stars(F.col("stars")).isNull()).select(
        "review_id", "user_id", "business_id", "stars"
    )


def business_ratings(reviews: DataFrame) -> DataFrame:
    """``business_id, star_sum, review_count, avg_rating`` over readable stars."""
    stars = parse_stars(F.col("stars"))
    return (
        reviews.select("business_id", stars.alias("stars"))
        .where(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.sum("stars").alias("star_sum"), F.count("*").alias("review_count"))
        .select("business_id", "star_sum", "review_count",
                (F.col("star_sum") / F.col("review_count")).alias("avg_rating"))
    )


def region_ratings(businesses: DataFrame, reviews: DataFrame, region: str = "NY") -> DataFrame:
    """Mean rating of every distinct business row of ``region`` with readable stars."""
    local = distinct_businesses(businesses_in_region(businesses, region))
    means = business_ratings(reviews).select("business_id", "avg_rating")
    return local.join(means, "business_id").select("business_id", "full_address", "categories", "avg_rating")


def lowest_rated(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` lowest mean ratings, ties by business id (byte order)."""
    return ratings.orderBy("avg_rating", "business_id").limit(k)


def category_reviews(businesses: DataFrame, reviews: DataFrame, reviewers: DataFrame,
                     category: str = "Colleges & Universities", dedupe: bool = False) -> DataFrame:
    """``user_id, name, rating`` for reviews of businesses in ``category``.

    By default every combination of matching rows is kept (bag semantics: a
    business listed twice doubles its reviews).  With ``dedupe`` each review
    row appears once however often its business or reviewer is repeated.
    Unreadable stars give a null rating; the row stays.
    """
    matching = businesses_in_category(businesses, category).select("business_id")
    rated = reviews.select("review_id", "user_id", "business_id", parse_stars(F.col("stars")).alias("rating"))
    people = reviewers.select("user_id", "name")
    # Both sides of these joins are plain rows, so adaptive execution can split a landmark
    # or a prolific reviewer over several tasks without counting first.
    if not dedupe:
        return rated.join(matching, "business_id").join(people, "user_id").select("user_id", "name", "rating")
    rated = rated.join(matching, "business_id", "left_semi")
    # It can't split beside an aggregate, so prolific reviewers are counted, in the category only.
    prolific = heavy_keys(rated.groupBy("user_id").agg(F.count("*").alias("n")), ["user_id"], "n")
    return salted_join(rated, people.dropDuplicates(["user_id"]), ["user_id"], prolific, salt_by=["review_id"]).select(
        "user_id", "name", "rating")


def distinct_reviewers_estimate(reviews: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """``business_id, reviewers_est``: distinct reviewers of every business.

    By default the count is exact, in two aggregations: distinct
    ``(business, reviewer)`` pairs (spread over the cluster by both keys), then
    a count per business combined map-side.  That shuffles at most one row per
    review.  ``exact=False`` uses HyperLogLog++ at relative error ``rsd``; its
    sketch is fixed-size per business and partition (about 13 KB at 1%), so it
    pays off only for few businesses with very many reviewers each.
    """
    if not exact:
        return reviews.groupBy("business_id").agg(
            F.approx_count_distinct("user_id", rsd=rsd).cast("double").alias("reviewers_est"))
    pairs = reviews.select("business_id", "user_id").distinct()
    return pairs.groupBy("business_id").agg(F.count("user_id").cast("double").alias("reviewers_est"))


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL ``query`` with each keyword DataFrame visible as a view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
