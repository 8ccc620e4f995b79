"""Suggested friends, similar and recommended movies, raw API responses, SQL over views."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tessera.__main__ import job_parameters
from tessera.operators import news, ratings as rt, suggestions
from tessera.operators.suggestions import friend_suggestions
from tessera.plans import movies, reviews
from tessera.sources import read_table
from tessera.sources.text import read_news_responses_files


def test_pairs_are_ranked_where_they_are_counted(spark):
    # Made-up lists: 60 users who all list the same 20 ids; of their 3,540 pairs only the best leave the counting task.
    edges = spark.createDataFrame([(u, f) for u in range(60) for f in range(1000, 1020)], "user_id long, friend_id long")
    nobody = spark.createDataFrame([], "user_id long, hubs array<long>")
    got = suggestions._by_shared_ids(edges, nobody, edges, 3).collect()
    assert sorted(map(tuple, got)) == [(u, v, 20) for u in range(60) for v in [v for v in range(4) if v != u][:3]]


@pytest.mark.parametrize("part_ids, task_pairs", [(4, 50)])
def test_suggestions_of_long_lists_in_parts(spark, monkeypatch, part_ids, task_pairs):
    monkeypatch.setattr(suggestions, "PART_IDS", part_ids)
    monkeypatch.setattr(suggestions, "TASK_PAIRS", task_pairs)
    for hub_fans in (1_000, 5):
        test_suggestions_do_not_depend_on_who_counts_as_a_celebrity(spark, hub_fans, 3)


@pytest.mark.parametrize("hub_fans, width", [(1_000, 50), (5, 3), (0, 3)])
def test_suggestions_do_not_depend_on_who_counts_as_a_celebrity(spark, hub_fans, width):
    rng = random.Random(1)
    lists = {u: {f for f in rng.choices(range(40), [40 - i for i in range(40)], k=rng.randint(1, 12)) if f != u} for u in range(40)}
    lists[0] = set(range(1, 39))  # lists nearly everyone
    want = []
    for u in lists:
        shared = sorted((-len(lists[u] & lists[v]), v) for v in lists if v != u and v not in lists[u] and lists[u] & lists[v])
        want += [(u, v, -n, i) for i, (n, v) in enumerate(shared[:3], 1)]
    edges = spark.createDataFrame([(u, f) for u in lists for f in lists[u]], "user_id long, friend_id long")
    got = friend_suggestions(edges, k=3, hub_fans=hub_fans, width=width).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_recommendations_are_the_best_unrated_movies(spark, sf_tiny):
    ratings, catalog = read_table(spark, sf_tiny, "ratings"), read_table(spark, sf_tiny, "movies")
    movies.work_dir(spark)
    model = rt.train_recommender(ratings, rank=4, iterations=3)
    seen = {(r.user_id, r.item_id) for r in ratings.select("user_id", "item_id").distinct().collect()}
    pairs = ratings.select("user_id").distinct().where("user_id % 20 = 0").crossJoin(
        ratings.select("item_id").distinct().join(catalog, "item_id", "left_semi"))
    scores = {}
    for r in rt.predict_ratings(model, pairs).collect():
        if (r.user_id, r.item_id) not in seen:
            scores.setdefault(r.user_id, []).append(r.prediction)
    for block in (100_000, 50):  # in one pass, and in several
        got = {}
        for r in rt.recommend_items(model, ratings, catalog, k=10, block=block).where("user_id % 20 = 0").orderBy("user_id", "rank").collect():
            assert (r.user_id, r.item_id) not in seen
            got.setdefault(r.user_id, []).append(r.prediction)
        assert got.keys() == scores.keys()
        for user, best in got.items():
            assert best == pytest.approx(sorted(scores[user], reverse=True)[:10], abs=1e-4)


def test_only_complete_json_objects_are_read(spark):
    good = ['{"a": 1}', ' {"response": null}\n', '{}', '{"a": {"b": [1, 2]}}']
    bad = [None, "", "null", "[1]", "<html>", '{"a": 1', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "{} ] x", "{} } x", "{'a': 1}"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "body string")
    got = [r[0] for r in rows.coalesce(1).select(news.is_json_object(F.col("body"))).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_the_newest_saved_response_wins(spark, tmp_path):
    for name, headline in (("2026-05-01.json", "old"), ("2026-05-02.json", "new")):
        article = {"id": "a", "fields": {"headline": headline}}
        (tmp_path / name).write_text(json.dumps({"response": {"results": [article]}}, indent=2))
    got = news.newest_articles(read_news_responses_files(spark, str(tmp_path))).collect()
    assert [tuple(r) for r in got] == [("a", None, None, "new", None)]


def test_sql_over_views_runs_the_callers_query(spark, sf_tiny):
    query = "SELECT count(*) AS n FROM business_ratings WHERE review_count > 0"
    got = reviews.sql_over_views(spark, sf_tiny, query).first()["n"]
    assert got == reviews.business_ratings(spark, sf_tiny).count()


def test_job_parameters_are_read_from_settings():
    assert job_parameters(["k=20", "region=TX", "query=SELECT 1 = 1"]) == {"k": 20, "region": "TX", "query": "SELECT 1 = 1"}
