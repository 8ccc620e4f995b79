"""Physical plans: no Cartesian products, Python only where stems need it,
filters reaching the scan, and limits planned as partial top-k."""

from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.operators import graph
from tessera.plans import friends, movies, news, reviews
from tessera.sources import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_cartesian_product_and_no_python(spark, sf_tiny):
    text = plan(friends.top_mutual_pairs(spark, sf_tiny))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text
    assert "TakeOrderedAndProject" in text


def test_only_stemming_runs_python(spark, sf_tiny):
    assert "ArrowEvalPython" in plan(news.stem_news_tokens(spark, sf_tiny))
    for job in (news.decode_news_messages, news.tokenize_news_corpus, reviews.category_reviewers_dedup,
                friends.mutual_friend_profiles, movies.match_rating_predictions):
        assert "EvalPython" not in plan(job(spark, sf_tiny)), job.__name__


def test_pair_lookup_filter_reaches_the_scan(spark, sf_tiny):
    lists = read_table(spark, sf_tiny, "friend_lists").where(F.col("user_id").isin(1, 2))
    text = plan(graph.friend_edges(lists))
    assert "PushedFilters: [In(user_id, [1,2])" in text or "PushedFilters: [IsNotNull(user_id), In(user_id, [1,2])" in text


def test_scans_read_only_needed_columns(spark, sf_tiny):
    text = plan(reviews.business_ratings(spark, sf_tiny))
    assert "ReadSchema: struct<business_id:string,stars:string>" in text


def test_cluster_samples_limit_within_groups_before_shuffle(spark):
    cat = spark.range(0, 1000).selectExpr("CAST(id % 3 AS INT) AS cluster_id", "CAST(id AS INT) AS item_id",
                                          "'t' AS title", "'g' AS genre_list")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(cl.cluster_samples(cat, 5))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_flagship_scans_the_friend_lists_once(spark, sf_tiny):
    df = friends.top_mutual_pairs(spark, sf_tiny)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReadSchema: struct<user_id:bigint,friends:string>" in final
