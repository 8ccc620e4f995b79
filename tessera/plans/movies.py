"""Movie jobs: clusters of panel rating vectors, and rating prediction with a
reproducible 70/30 split, baselines and ALS."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from tessera.operators import clustering as cl
from tessera.operators import ratings as rt
from tessera.session import new_output, work_dir
from tessera.sources import read_report, read_table, simple_schema, write_report

RANKS = (4, 8, 10, 12, 16)
SAMPLE_REPORT = simple_schema("cluster_id int, item_id int, title string, genre_list string")


def movie_clusters(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 0) -> DataFrame:
    """``item_id, cluster_id``: k-means clusters of the movie panel vectors."""
    return cl.cluster_items(read_table(spark, data_dir, "movie_vectors"), k, seed)


def movie_cluster_samples(spark: SparkSession, data_dir: str, k: int = 10, n: int = 5,
                          out: str | None = None) -> DataFrame:
    """Up to ``n`` titled movies per k-means cluster, written as a report."""
    assignments = movie_clusters(spark, data_dir, k)
    samples = cl.cluster_samples(cl.cluster_catalog(assignments, read_table(spark, data_dir, "movies")), n)
    path = out or new_output(spark, "reports/cluster_samples")
    write_report(samples, path)
    return read_report(spark, path, SAMPLE_REPORT)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.split_by_hash(read_table(spark, data_dir, "ratings"))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row with its ``split`` side."""
    return _split(spark, data_dir).select("user_id", "item_id", "rating", "rated_at", "split")


def _sides(spark: SparkSession, data_dir: str, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    split = _split(spark, data_dir).select("user_id", "item_id", "rating", "split")
    work_dir(spark)  # ALS checkpoints its factors there every few iterations.
    if materialize:
        # Several models train on one split: write it once to the shared
        # checkpoint folder so every fit reads it back instead of re-deriving it.
        split = split.checkpoint(eager=True)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return train, test


def match_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings aligned with the item-mean baseline prediction."""
    train, test = _sides(spark, data_dir)
    return rt.match_predictions(test, rt.item_mean_predictions(train, test))


def mean_predictor_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n, rmse`` of the item-mean baseline on the test ratings."""
    return rt.rating_rmse(match_rating_predictions(spark, data_dir))


def als_test_predictions(spark: SparkSession, data_dir: str, rank: int = 10) -> DataFrame:
    """ALS trained on the train side, scoring every test row it can."""
    train, test = _sides(spark, data_dir)
    model = rt.train_recommender(train, rank)
    return rt.predict_ratings(model, test).select("user_id", "item_id", "rating", "prediction")


def als_rank_selection(spark: SparkSession, data_dir: str, ranks: Sequence[int] = RANKS,
                       parallelism: int = 2) -> DataFrame:
    """Train every rank on one split and mark the lowest test RMSE (earlier rank
    wins a tie).  The same rows choose the rank, so this is a validation error.

    Up to ``parallelism`` fits run at once from driver threads, as Spark's own
    tuning estimators do; each fit is seeded, so the result does not depend on it.
    """
    train, test = _sides(spark, data_dir, materialize=True)

    def evaluate(rank: int) -> tuple[int, float, int]:
        model = rt.train_recommender(train, rank)
        row = rt.rating_rmse(rt.predict_ratings(model, test)).first()
        return int(rank), float(row["rmse"]), int(row["n"])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(evaluate, ranks))
    best = min(range(len(results)), key=lambda i: (results[i][1], i))
    schema = StructType([
        StructField("rank", IntegerType()), StructField("rmse", DoubleType()),
        StructField("n", LongType()), StructField("is_best", BooleanType()),
    ])
    rows = [(r, e, n, i == best) for i, (r, e, n) in enumerate(results)]
    return spark.createDataFrame(rows, schema)


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies most similar to each by the ratings that users gave to both."""
    return rt.similar_items(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"), k)


def movie_recommendations(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 10) -> DataFrame:
    """The ``k`` unrated movies that ALS, trained on every rating, predicts each user would rate highest."""
    work_dir(spark)  # ALS checkpoints its factors there every few iterations.
    ratings = read_table(spark, data_dir, "ratings")
    return rt.recommend_items(rt.train_recommender(ratings, rank), ratings, read_table(spark, data_dir, "movies"), k)


def ratings_with_earlier_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with the number and mean of the movie's strictly earlier ratings."""
    return rt.earlier_means(read_table(spark, data_dir, "ratings"))


def movies_liked_together(spark: SparkSession, data_dir: str, one_in: int = 20) -> DataFrame:
    """All sets of movies that at least one in ``one_in`` users rate highly together."""
    return rt.liked_together(read_table(spark, data_dir, "ratings"), one_in)


def genre_rating_quartiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quartiles of each genre's ratings per calendar year, from monthly summaries stored in ``out``.

    For other periods read the summaries and call :func:`tessera.operators.ratings.period_quartiles`.
    """
    path = out or new_output(spark, "summaries/genre_months")
    rt.monthly_summaries(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")).write.parquet(path)
    return rt.period_quartiles(spark.read.parquet(path), F.year("month")).withColumnRenamed("period", "year")
