"""Review operators on small hand-built tables."""

from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import reviews as rv

# Made-up businesses, reviews and reviewers for the test (b1 listed twice).
BUSINESSES = [
    ("b1", "1 Hill StTroy, NY 12180", "List(Colleges & Universities, Education)"),
    ("b1", "1 Hill StTroy, NY 12180", "List(Colleges & Universities, Education)"),
    ("b2", '"Q" CornerIthaca, NY 14850', "List(American (New), Restaurants)"),
    ("b3", "3 SONY PlazaAustin, TX 78705", "List()"),
    ("b4", "4 Lake StAlbany, NY 12204", "List(Food)"),
    ("b5", "5 Elm StAlbany, NY 12204", "List(colleges & universities)"),
]
REVIEWS = [
    ("r1", "u1", "b1", "5.0"), ("r2", "u2", "b1", "2.0"), ("r3", "u1", "b2", "1.0"),
    ("r4", "u2", "b3", " 4.0\r"), ("r5", "u1", "b3", "n/a"), ("r6", "u2", "b2", None),
    ("r7", "u1", "b1", "NaN"), ("r8", "u9", "b1", "4"),
]
REVIEWERS = [("u1", "Zoë A.", "2010-01"), ("u2", "Max B.", "2011-02")]


def frames(spark):
    return (
        spark.createDataFrame(BUSINESSES, "business_id string, full_address string, categories string"),
        spark.createDataFrame(REVIEWS, "review_id string, user_id string, business_id string, stars string"),
        spark.createDataFrame(REVIEWERS, "user_id string, name string, since string"),
    )


def test_stars_parsing(spark):
    df = spark.createDataFrame([(s,) for s in ["4", "4.0", "0.0", " 3.0 ", "5.0\r", "\t2\n", "", "n/a", "NaN", None, "1e3", "Infinity"]], "s string")
    from tessera.functions import parse_stars
    assert [r[0] for r in df.select(parse_stars(F.col("s"))).collect()] == [4.0, 4.0, 0.0, 3.0, 5.0, 2.0] + [None] * 6


def test_category_reviews_bag_and_dedup(spark):
    b, r, u = frames(spark)
    rows = [("u1", "Zoë A.", 5.0), ("u2", "Max B.", 2.0), ("u1", "Zoë A.", None)]
    bag = Counter(tuple(x) for x in rv.category_reviews(b, r, u).collect())
    assert bag == Counter(rows * 2)
    once = Counter(tuple(x) for x in rv.category_reviews(b, r, u, dedupe=True).collect())
    assert once == Counter(rows)


def test_lowest_rated_region(spark):
    b, r, _ = frames(spark)
    got = [(x.business_id, x.avg_rating) for x in rv.lowest_rated(rv.region_ratings(b, r, "NY"), 20).collect()]
    assert got == [("b2", 1.0), ("b1", 11.0 / 3), ("b3", 4.0)]
    state_only = {x.business_id for x in rv.region_ratings(b, r, ", NY ").collect()}
    assert state_only == {"b1", "b2"}


def test_business_ratings_count_readable_stars(spark):
    _, r, _ = frames(spark)
    got = {x.business_id: (x.star_sum, x.review_count) for x in rv.business_ratings(r).collect()}
    assert got == {"b1": (11.0, 3), "b2": (1.0, 1), "b3": (4.0, 1)}
    assert rv.unreadable_reviews(r).count() == 3


def test_distinct_reviewer_estimate_within_five_percent(spark, sf_small):
    from tessera.sources import read_table
    reviews = read_table(spark, sf_small, "reviews")
    exact = {x.business_id: x.n for x in reviews.groupBy("business_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {x.business_id: x.reviewers_est for x in rv.distinct_reviewers_estimate(reviews, exact=False).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_sql_over_views(spark):
    b, r, _ = frames(spark)
    out = rv.sql_over_views(spark, "SELECT count(*) AS n FROM biz JOIN rev USING (business_id)", biz=b, rev=r)
    assert out.first()["n"] == 12
