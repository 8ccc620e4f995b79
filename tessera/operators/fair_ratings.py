"""Business ratings that allow for strict reviewers and for few reviews.

A review's stars are explained as mean + effect of the business + effect of the reviewer.  The
effects minimise the squared errors plus ``shrink`` times the squared effects, so one harsh
review neither ruins a new business nor makes its author a harsh judge.

Reviewer effects follow directly from the business effects, which leaves one linear system with
an unknown per business.  Conjugate gradients solve it: a round is two joins and two partial
aggregations over the pairs of business and reviewer, and only sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.reach import written
from tessera.operators.reviews import parse_reviews
from tessera.operators.skew import heavy_keys, salted_join


def fair_ratings(reviews: DataFrame, shrink: float = 5.0, tolerance: float = 1e-4) -> DataFrame:
    """``business_id, reviews, rating`` of every business with readable stars.

    Rows of one ``review_id`` are copies and count once.  ``rating`` is the mean of all stars plus
    the business's effect, at most ``tolerance`` from the exact solution.  Without
    readable stars there are no rows.
    """
    # One row per business and reviewer, as all that follows needs only sums.
    cells = written(parse_reviews(reviews).dropDuplicates(["review_id"]).groupBy("business_id", "user_id").agg(
        F.count("*").alias("n"), F.sum("stars").alias("stars")))
    mean = cells.agg(F.sum("stars") / F.sum("n")).first()[0]
    if mean is None:
        return cells.select("business_id", F.col("n").alias("reviews"), F.col("stars").alias("rating"))
    # Every round sends all cells, so they carry short numbers instead of the ids.
    businesses, reviewers = (
        written(cells.groupBy(key).agg(F.count("*").alias("rows")).withColumn(number, F.monotonically_increasing_id()))
        for key, number in (("business_id", "business"), ("user_id", "reviewer")))
    busy = written(heavy_keys(businesses, ["business_id", "business"], "rows"))
    prolific = written(heavy_keys(reviewers, ["user_id", "reviewer"], "rows"))
    named = salted_join(cells, businesses.drop("rows"), ["business_id"], busy, "left", salt_by=["user_id"])
    named = salted_join(named, reviewers.drop("rows"), ["user_id"], prolific, "left", salt_by=["business_id"])
    cells = written(named.select("business", "reviewer", "n", "stars"))

    def per_business(by_user: DataFrame) -> DataFrame:
        """The reviewers' ``effect``, summed over the reviews of each business."""
        joined = salted_join(cells, by_user, ["reviewer"], prolific, salt_by=["business"])
        return joined.groupBy("business").agg(F.sum(F.col("n") * F.col("effect")).alias("given"))

    above = F.sum(F.col("stars") - F.col("n") * mean)
    size = F.sum("n") + shrink
    alone = per_business(cells.groupBy("reviewer").agg((above / size).alias("effect")))
    own = cells.groupBy("business").agg(F.sum("n").alias("reviews"), size.alias("size"), above.alias("above"))
    state = written(own.join(alone, "business").select(
        "business", "reviews", "size", F.lit(0.0).alias("effect"), (F.col("above") - F.col("given")).alias("rest"),
        ((F.col("above") - F.col("given")) / F.col("size")).alias("step")))
    # The system's diagonal outweighs the rest of each row by ``shrink``, so no effect is
    # further from the solution than the largest rest divided by it.
    largest, power = F.max(F.abs("rest")).alias("largest"), F.sum(F.col("rest") * F.col("rest") / F.col("size")).alias("power")
    now = state.agg(largest, power).first()
    while now.largest > shrink * tolerance:
        steps = salted_join(cells, state.select("business", "step"), ["business"], busy, salt_by=["reviewer"])
        by_user = steps.groupBy("reviewer").agg((F.sum(F.col("n") * F.col("step")) / size).alias("effect"))
        moved = written(state.join(per_business(by_user), "business").withColumn(
            "change", F.col("size") * F.col("step") - F.col("given")).drop("given"))
        length = now.power / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = moved.withColumns({"effect": F.col("effect") + length * F.col("step"), "rest": F.col("rest") - length * F.col("change")})
        before, now = now, state.agg(largest, power).first()
        state = state.withColumn("step", F.col("rest") / F.col("size") + now.power / before.power * F.col("step")).drop("change")
    return state.join(businesses, "business").select("business_id", "reviews", (F.col("effect") + mean).alias("rating"))
