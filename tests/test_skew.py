"""A celebrity graph with broadcasts off: hot users are found with a bounded
list, their join keys are salted over several tasks, and counts stay exact."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

import pytest

from tessera.operators import graph
from tessera.operators.skew import ROWS_PER_TASK_CONF, heavy_keys, salted_join
from tessera.plans import friends, friends_sql, movies, movies_sql, news, news_sql, reviews, reviews_sql
from tests.oracle import assert_same_rows, duck_rows, spark_rows
from tests.test_graph import brute_force, lists_df


@pytest.fixture
def salting_on(spark):
    """The session with keys of more than 20 rows spread over several tasks."""
    spark.conf.set(ROWS_PER_TASK_CONF, "20")
    yield spark
    spark.conf.unset(ROWS_PER_TASK_CONF)


SKEW_CONF = {
    "tessera.skew.rowsPerTask": "500",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def celebrity_rows(fans: int = 3000):
    # Made-up graph: users 1 and 2 are celebrities followed by every fan;
    # fans also list their two neighbours.
    rows = [(1, ",".join(str(f) for f in range(10, 10 + fans)) + ",2"),
            (2, ",".join(str(f) for f in range(10, 10 + fans, 2)) + ",1")]
    for f in range(10, 10 + fans):
        rows.append((f, f"1,2,{f + 1},{f - 1}"))
    return rows


def test_hot_keys_are_split_and_counts_exact(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        rows = celebrity_rows()
        counts = graph.mutual_friend_counts(graph.friend_edges(lists_df(spark, rows)), include_zero=True)
        got = {(r.user_a, r.user_b): r.mutual_count for r in counts.collect()}
        final_plan = counts._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    expected, _ = brute_force(rows)
    assert got == expected
    assert "xxhash64" in final_plan
    assert "CartesianProduct" not in final_plan and "BroadcastNestedLoopJoin" not in final_plan


def test_hot_users_are_bounded_and_found(salting_on):
    edges = graph.friend_edges(lists_df(salting_on, celebrity_rows()))
    assert {r.user_id for r in graph.hot_users(edges).collect()} == {1, 2}
    assert {r.friend_id for r in graph.popular_ids(edges).collect()} == {1, 2}
    for k in (1, 4, 16):
        assert graph.hot_users(edges, max_hot=k).count() <= k


def test_a_larger_key_gets_more_parts(salting_on):
    counts = salting_on.createDataFrame([("small", 20), ("large", 50), ("huge", 2000)], "k string, n long")
    assert {r.k: r.parts for r in heavy_keys(counts, ["k"], "n").collect()} == {"large": 3, "huge": 100}
    facts = salting_on.range(2000).selectExpr("'huge' AS k", "id AS v")
    dim = salting_on.createDataFrame([("huge", 1)], "k string, w int")
    joined = salted_join(facts, dim, ["k"], heavy_keys(counts, ["k"], "n"), salt_by=["v"])
    assert joined.count() == 2000


@settings(max_examples=12, deadline=None)
@given(
    facts=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 50)), max_size=40),
    dim=st.lists(st.tuples(st.integers(0, 7), st.integers(0, 3)), max_size=10),
    hot=st.sets(st.integers(0, 7), max_size=4),
    how=st.sampled_from(["inner", "left", "left_semi", "left_anti"]),
)
def test_salting_never_changes_a_join(spark, facts, dim, hot, how):
    f = spark.createDataFrame(facts, "k int, v int")
    d = spark.createDataFrame(dim, "k int, w int")
    h = spark.createDataFrame([(k, 3) for k in sorted(hot)], "k int, parts int")
    plain = Counter(tuple(r) for r in f.join(d, "k", how).collect())
    salted = Counter(tuple(r) for r in salted_join(f, d, ["k"], h, how, salt_by=["v"]).collect())
    assert salted == plain


SALTED_JOBS = [
    (friends.mutual_friend_counts, friends_sql.MUTUAL_FRIEND_COUNTS_SQL),
    (friends.mutual_friend_rows, friends_sql.MUTUAL_FRIEND_ROWS_SQL),
    (friends.top_mutual_pairs, friends_sql.TOP_MUTUAL_PAIRS_SQL),
    (friends.friend_triangle_total, friends_sql.FRIEND_TRIANGLE_TOTAL_SQL),
    (friends.youngest_friend, friends_sql.YOUNGEST_FRIEND_SQL),
    (friends.mutual_friend_profiles, friends_sql.MUTUAL_FRIEND_PROFILES_SQL),
    (reviews.category_reviewers_report, reviews_sql.CATEGORY_REVIEWERS_REPORT_SQL),
    (reviews.category_reviewers_dedup, reviews_sql.CATEGORY_REVIEWERS_DEDUP_SQL),
    (movies.match_rating_predictions, movies_sql.MATCH_RATING_PREDICTIONS_SQL),
    (news.tfidf_news_features, news_sql.TFIDF_NEWS_FEATURES_SQL),
]


@pytest.mark.parametrize("job, sql", SALTED_JOBS, ids=[j.__name__ for j, _ in SALTED_JOBS])
def test_salted_jobs_match_sql_on_dirty_tables(salting_on, odd_dir, job, sql):
    assert_same_rows(spark_rows(job(salting_on, odd_dir)), duck_rows(odd_dir, sql))
