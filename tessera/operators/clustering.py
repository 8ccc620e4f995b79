"""Movie clustering: k-means over panel rating vectors and per-cluster samples."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_item_clusters(vectors: DataFrame, k: int = 10, seed: int = 0, max_iter: int = 100,
                      tol: float = 0.0) -> KMeansModel:
    """Euclidean k-means on the unscaled ``features`` arrays.

    ``tol=0`` runs Lloyd's steps until centres stop moving, so each item ends
    nearest to its own cluster's mean.  A fit that is still moving after
    ``max_iter`` steps is repeated with ten times as many.
    """
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="vector", predictionCol="cluster_id")
    rows = vectors.select("item_id", array_to_vector("features").alias("vector"))
    model = km.fit(rows)
    while model.summary.numIter >= km.getMaxIter():
        km.setMaxIter(km.getMaxIter() * 10)
        model = km.fit(rows)
    return model


def cluster_items(vectors: DataFrame, k: int = 10, seed: int = 0, max_iter: int = 100) -> DataFrame:
    """``item_id, cluster_id`` for every vector row."""
    model = fit_item_clusters(vectors, k, seed, max_iter)
    scored = model.transform(vectors.select("item_id", array_to_vector("features").alias("vector")))
    return scored.select("item_id", F.col("cluster_id").cast("int").alias("cluster_id"))


def cluster_catalog(assignments: DataFrame, movies: DataFrame) -> DataFrame:
    """``cluster_id, item_id, title, genre_list`` for assigned items that have a movies row."""
    return assignments.join(movies, "item_id").select("cluster_id", "item_id", "title", "genre_list")


def cluster_samples(catalog: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` items per cluster, those with the smallest item ids.

    ``row_number() <= n`` plans as a partial per-partition limit before the
    shuffle, so even a cluster holding most items ships only ``n`` rows per
    partition.
    """
    w = Window.partitionBy("cluster_id").orderBy("item_id")
    return catalog.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n).drop("rn")
