"""Model jobs checked by invariants: nearest-centre clusters, ALS beating the
mean, classifiers beating the majority label and reloading unchanged."""

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.operators import ratings as rt
from tessera.operators import text as tx
from tessera.plans import movies, news
from tessera.sources import read_table


def test_rmse_of_matched_rows(spark):
    actual = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 5.0)], "user_id int, item_id int, rating double")
    pred = spark.createDataFrame([(1, 1, 3.0), (1, 2, 4.0)], "user_id int, item_id int, prediction double")
    row = rt.rating_rmse(rt.match_predictions(actual, pred)).first()
    assert row.n == 2 and round(row.rmse, 6) == 1.581139


def test_split_keeps_equal_keys_together(spark, sf_small):
    split = rt.split_by_hash(read_table(spark, sf_small, "ratings"))
    sides = split.groupBy("user_id", "item_id").agg(F.countDistinct("split").alias("k"))
    assert sides.where("k > 1").count() == 0
    share = split.where("split = 'test'").count() / split.count()
    assert 0.25 < share < 0.35


def test_two_clusters_of_small_vectors(spark):
    vecs = spark.createDataFrame([(1, [5.0, 5.0, 0.0]), (2, [4.0, 5.0, 0.0]), (3, [0.0, 0.0, 5.0])],
                                 "item_id int, features array<double>")
    got = {r.item_id: r.cluster_id for r in cl.cluster_items(vecs, k=2).collect()}
    assert got[1] == got[2] != got[3]


def test_items_are_nearest_their_own_cluster_mean(spark, sf_small):
    vectors = read_table(spark, sf_small, "movie_vectors")
    assigned = cl.cluster_items(vectors).join(vectors, "item_id").collect()
    x = np.array([r.features for r in assigned])
    labels = np.array([r.cluster_id for r in assigned])
    ids = sorted(set(labels))
    centres = np.array([x[labels == c].mean(axis=0) for c in ids])
    dist = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(x)), [ids.index(c) for c in labels]]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    assert len(ids) == 10


def test_cluster_samples_allow_short_clusters(spark):
    cat = spark.createDataFrame([(0, i, f"t{i}", "g") for i in range(8)] + [(1, 99, "t", "g")],
                                "cluster_id int, item_id int, title string, genre_list string")
    got = sorted((r.cluster_id, r.item_id) for r in cl.cluster_samples(cat, 5).collect())
    assert got == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (1, 99)]


def test_als_beats_the_mean_and_rank_choice_is_consistent(spark, sf_small):
    preds = movies.als_test_predictions(spark, sf_small).cache()
    train, _ = movies._sides(spark, sf_small)
    als = rt.rating_rmse(preds).first()
    base = rt.rating_rmse(rt.global_mean_predictions(train, preds.drop("prediction"))).first()
    assert als.n == base.n > 0 and als.rmse < base.rmse
    ranks = movies.als_rank_selection(spark, sf_small).collect()
    assert [r["rank"] for r in ranks] == [4, 8, 10, 12, 16]
    best = [r for r in ranks if r.is_best]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in ranks)
    assert all(r.rmse < base.rmse for r in ranks)


def test_classifiers_beat_majority_and_reload_the_same(spark, sf_small):
    corpus = news.corpus(spark, sf_small)
    test = corpus.where("split = 'test'")
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    for algorithm in ("mlp", "logistic", "bayes"):
        row = news.train_news_classifier(spark, sf_small, algorithm).first()
        assert row.accuracy >= majority + 0.10, algorithm
    first = news.load_or_train(spark, sf_small)
    again = news.load_or_train(spark, sf_small)
    a = tx.classify(first, test).select("msg_offset", "kpartition", "prediction").collect()
    b = tx.classify(again, test).select("msg_offset", "kpartition", "prediction").collect()
    assert sorted(a) == sorted(b)


def test_cluster_samples_are_the_smallest_titled_ids(spark, sf_small):
    samples = movies.movie_cluster_samples(spark, sf_small).collect()
    clusters = {r.item_id: r.cluster_id for r in movies.movie_clusters(spark, sf_small).collect()}
    titled = {r.item_id for r in read_table(spark, sf_small, "movies").collect()}
    expected = {}
    for item, cluster in clusters.items():
        if item in titled:
            expected.setdefault(cluster, []).append(item)
    want = sorted((c, i) for c, items in expected.items() for i in sorted(items)[:5])
    assert sorted((r.cluster_id, r.item_id) for r in samples) == want


def test_pages_and_stream_beat_majority(spark, sf_small, tmp_path):
    from pyspark.sql import Window
    from tessera.plans import streams

    def check(judged):
        n = judged.count()
        acc = judged.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
        majority = judged.groupBy("label").count().agg(F.max("count")).first()[0] / n
        assert acc >= majority + 0.10

    first = Window.partitionBy("key").orderBy("kpartition", "msg_offset")
    truth = (news.decoded_messages(spark, sf_small).where("label IS NOT NULL AND key IS NOT NULL")
             .withColumn("rn", F.row_number().over(first)).where("rn = 1")
             .select(F.col("key").alias("article_id"), "label"))
    pages = news.classify_news_pages(spark, sf_small).join(news.articles(spark, sf_small), "seq")
    check(pages.join(truth, "article_id"))
    scored = streams.score_news_stream(spark, sf_small)
    check(scored.where("label IS NOT NULL"))
    metrics = streams.score_news_stream_metrics(spark, sf_small, str(tmp_path)).collect()
    assert sum(r.n for r in metrics) == scored.where("label IS NOT NULL").count()
    pairs = spark.read.parquet(str(tmp_path / "metrics" / "pairs")).groupBy("batch_id").agg(
        F.count("label").alias("output"), F.count("prediction").alias("predicted"))
    stored = {r.batch_id: r for r in pairs.collect()}
    assert all(stored[r.batch_id].output == stored[r.batch_id].predicted == r.n for r in metrics)


def test_predictions_are_labels_seen_in_training(spark):
    # Made-up two-topic corpus with sparse label numbers 3 and 7.
    rows = [(f"goal match team score {i}", 3) for i in range(12)] + [(f"vote party election poll {i}", 7) for i in range(12)]
    train = spark.createDataFrame(rows, "text string, label int")
    for algorithm in ("mlp", "logistic", "bayes"):
        model = tx.fit_text_classifier(train, algorithm, max_iter=30)
        got = {r.prediction for r in tx.classify(model, train).collect()}
        assert got <= {3, 7}, algorithm
        scored = tx.classify(model, train)
        assert scored.where("prediction = label").count() == train.count(), algorithm


def test_network_parts_hold_only_their_own_terms_and_agree(spark, monkeypatch, tmp_path):
    from tessera.operators import network

    # Made-up corpus of two topics in which every text also has a word of its own.
    rows = [(f"{'goal match team' if i % 2 else 'vote party poll'} own{i}", i % 2) for i in range(400)]
    train = spark.createDataFrame(rows, "text string, label int")
    monkeypatch.setattr(network, "PART_ROWS", 100)
    held = []
    construct = network.NetworkModel.__init__
    monkeypatch.setattr(network.NetworkModel, "__init__", lambda self, weights=None: (held.append(weights), construct(self, weights))[1])
    model = tx.fit_text_classifier(train, "mlp")
    assert held[0].where("term >= 0").count() == 406
    assert tx.accuracy(tx.classify(model, train)).first()["accuracy"] == 1.0
    model.write().save(str(tmp_path / "model"))
    loaded = type(model).load(str(tmp_path / "model"))
    assert tx.classify(loaded, train).exceptAll(tx.classify(model, train)).isEmpty()


def test_logistic_weights_stay_in_a_table(spark, monkeypatch, tmp_path):
    from tessera.operators import network

    # Made-up corpus of three topics in which every text also has a word of its own.
    topics = ("goal match team", "vote party poll", "bank stock trade")
    train = spark.createDataFrame([(f"{topics[i % 3]} own{i}", 10 * (i % 3)) for i in range(300)], "text string, label int")
    monkeypatch.setattr(network, "PART_ROWS", 100)
    model = tx.fit_text_classifier(train, "logistic")
    weights = model.stages[-2].weights.where("term >= 0").selectExpr("count(*)", "max(length(weights))").first()
    assert tuple(weights) == (309, 3 * 4)  # one number for each term and class
    assert tx.accuracy(tx.classify(model, train)).first()["accuracy"] == 1.0
    model.write().save(str(tmp_path / "model"))
    loaded = type(model).load(str(tmp_path / "model"))
    assert tx.classify(loaded, train).exceptAll(tx.classify(model, train)).isEmpty()
