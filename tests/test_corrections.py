"""Rankings in order, whole vocabularies, saved labels and odd text values."""

from pyspark.sql import functions as F

from tessera.functions import id_token
from tessera.functions.porter import stem
from tessera.operators import news as nw
from tessera.operators import text as tx
from tessera.plans import friends, news
from tessera.sources import read_report, simple_schema, write_report


def test_rankings_come_in_order(spark, sf_small):
    ages = [r.avg_age for r in friends.oldest_average_friend_age_top_users(spark, sf_small).collect()]
    assert ages == sorted(ages, reverse=True) and len(ages) > 3
    youngest = [r.min_age for r in friends.youngest_friend_top_users(spark, sf_small).collect()]
    assert youngest == sorted(youngest)
    counts = [r.mutual_count for r in friends.top_pairs_with_profiles(spark, sf_small).collect()]
    assert counts == sorted(counts, reverse=True)


def test_classifier_features_hold_every_training_term(spark):
    rows = spark.createDataFrame([(["a", "b"],), (["b", "rare"],)], "stems array<string>")
    assert sorted(tx.fit_tfidf(rows)[0].vocabulary) == ["a", "b", "rare"]


def test_saved_labels_are_those_of_the_training_messages(spark, sf_tiny):
    news.load_or_train(spark, sf_tiny, "bayes")
    saved = spark.read.parquet(news.model_path(spark, sf_tiny, "bayes") + "/labels")
    train = news.corpus(spark, sf_tiny).where("split = 'train'").select("label").distinct()
    assert {r.label for r in saved.collect()} == {r.label for r in train.collect()}


def test_section_numbering_reads_no_article_text(spark, sf_tiny):
    pages = spark.read.parquet(f"{sf_tiny}/news_pages.parquet")
    appearances = nw.section_appearances(pages)
    plan = appearances._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):]
    assert "sectionName" in schema and "bodyText" not in schema and "headline" not in schema
    want = nw.flatten_articles(pages).select("seq", "section")
    assert sorted(map(tuple, appearances.collect())) == sorted(map(tuple, want.collect()))


def test_numbers_end_where_the_text_ends(spark):
    row = spark.range(1).select(id_token(F.lit("12\n")).alias("broken"), id_token(F.lit(" 12")).alias("whole")).first()
    assert (row.broken, row.whole) == (None, 12)
    assert (stem("us"), stem("a")) == ("u", "a")


def test_reports_keep_text_that_looks_like_a_null(spark, tmp_path):
    values = [(1, "\\N"), (2, None), (3, ""), (4, "\\\\N"), (5, "a\\N")]
    write_report(spark.createDataFrame(values, "i int, t string"), str(tmp_path / "r"))
    back = read_report(spark, str(tmp_path / "r"), simple_schema("i int, t string"))
    assert sorted(map(tuple, back.collect())) == values
