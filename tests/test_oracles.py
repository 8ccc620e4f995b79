"""Every job with a SQL statement of its result, compared with DuckDB on the
dirty copy of the tables (nulls, repeated rows, repeated keys)."""

import pytest

from tessera.plans import friends, friends_sql, movies, movies_sql, news, news_sql, reviews, reviews_sql, streams
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (friends.friend_edges, friends_sql.FRIEND_EDGES_SQL),
    (friends.friend_pairs, friends_sql.FRIEND_PAIRS_SQL),
    (friends.mutual_friend_rows, friends_sql.MUTUAL_FRIEND_ROWS_SQL),
    (friends.mutual_friend_counts, friends_sql.MUTUAL_FRIEND_COUNTS_SQL),
    (friends.mutual_friend_lists, friends_sql.MUTUAL_FRIEND_LISTS_SQL),
    (friends.mutual_friends_report, friends_sql.MUTUAL_FRIENDS_REPORT_SQL),
    (friends.top_mutual_pairs, friends_sql.TOP_MUTUAL_PAIRS_SQL),
    (friends.top_mutual_pairs_report, friends_sql.TOP_MUTUAL_PAIRS_REPORT_SQL),
    (friends.top_mutual_count_levels, friends_sql.TOP_MUTUAL_COUNT_LEVELS_SQL),
    (friends.mutual_counts_text_sorted, friends_sql.MUTUAL_COUNTS_TEXT_SORTED_SQL),
    (friends.mutual_count_histogram, friends_sql.MUTUAL_COUNT_HISTOGRAM_SQL),
    (friends.friend_triangle_total, friends_sql.FRIEND_TRIANGLE_TOTAL_SQL),
    (friends.parse_friend_lists, friends_sql.PARSE_FRIEND_LISTS_SQL),
    (friends.parse_profiles, friends_sql.PARSE_PROFILES_SQL),
    (friends.profile_ages, friends_sql.PROFILE_AGES_SQL),
    (friends.youngest_friend, friends_sql.YOUNGEST_FRIEND_SQL),
    (friends.average_friend_age, friends_sql.AVERAGE_FRIEND_AGE_SQL),
    (friends.youngest_friend_top_users, friends_sql.YOUNGEST_FRIEND_TOP_USERS_SQL),
    (friends.oldest_average_friend_age_top_users, friends_sql.OLDEST_AVERAGE_FRIEND_AGE_TOP_USERS_SQL),
    (friends.mutual_friend_profiles, friends_sql.MUTUAL_FRIEND_PROFILES_SQL),
    (friends.mutual_friend_states_report, friends_sql.MUTUAL_FRIEND_STATES_REPORT_SQL),
    (friends.top_pairs_with_profiles, friends_sql.TOP_PAIRS_WITH_PROFILES_SQL),
    (friends.friend_suggestions, friends_sql.FRIEND_SUGGESTIONS_SQL),
    (reviews.sql_over_views, reviews_sql.SQL_OVER_VIEWS_SQL),
    (movies.similar_movies, movies_sql.SIMILAR_MOVIES_SQL),
    (news.load_news_responses, news_sql.LOAD_NEWS_RESPONSES_SQL),
    (friends.friend_list_quality, friends_sql.FRIEND_LIST_QUALITY_SQL),
    (friends.profile_date_quality, friends_sql.PROFILE_DATE_QUALITY_SQL),
    (reviews.unreadable_reviews, reviews_sql.UNREADABLE_REVIEWS_SQL),
    (reviews.businesses_in_category, reviews_sql.BUSINESSES_IN_CATEGORY_SQL),
    (reviews.businesses_in_region, reviews_sql.BUSINESSES_IN_REGION_SQL),
    (reviews.distinct_businesses, reviews_sql.DISTINCT_BUSINESSES_SQL),
    (reviews.business_ratings, reviews_sql.BUSINESS_RATINGS_SQL),
    (reviews.region_business_ratings, reviews_sql.REGION_BUSINESS_RATINGS_SQL),
    (reviews.lowest_rated_region_businesses, reviews_sql.LOWEST_RATED_REGION_BUSINESSES_SQL),
    (reviews.category_reviewers_report, reviews_sql.CATEGORY_REVIEWERS_REPORT_SQL),
    (reviews.category_reviewers_dedup, reviews_sql.CATEGORY_REVIEWERS_DEDUP_SQL),
    (reviews.parse_reviews, reviews_sql.PARSE_REVIEWS_SQL),
    (reviews.approx_distinct_reviewers_by_business, reviews_sql.APPROX_DISTINCT_REVIEWERS_BY_BUSINESS_SQL),
    (reviews.near_equal_addresses, reviews_sql.NEAR_EQUAL_ADDRESSES_SQL),
    (movies.ratings_with_earlier_mean, movies_sql.RATINGS_WITH_EARLIER_MEAN_SQL),
    (movies.split_ratings, movies_sql.SPLIT_RATINGS_SQL),
    (movies.match_rating_predictions, movies_sql.MATCH_RATING_PREDICTIONS_SQL),
    (movies.mean_predictor_rmse, movies_sql.MEAN_PREDICTOR_RMSE_SQL),
    (news.flatten_news_pages, news_sql.FLATTEN_NEWS_PAGES_SQL),
    (news.section_labels, news_sql.SECTION_LABELS_SQL),
    (news.publish_news_articles, news_sql.PUBLISH_NEWS_ARTICLES_SQL),
    (news.decode_news_messages, news_sql.DECODE_NEWS_MESSAGES_SQL),
    (news.split_news_corpus, news_sql.SPLIT_NEWS_CORPUS_SQL),
    (news.tokenize_news_corpus, news_sql.TOKENIZE_NEWS_CORPUS_SQL),
    (news.tfidf_news_features, news_sql.TFIDF_NEWS_FEATURES_SQL),
    (streams.stream_decode_messages, news_sql.STREAM_DECODE_MESSAGES_SQL),
    (streams.archive_news_stream, news_sql.ARCHIVE_NEWS_STREAM_SQL),
    (streams.stream_section_counts, news_sql.STREAM_SECTION_COUNTS_SQL),
    (streams.section_messages_by_hour, news_sql.SECTION_MESSAGES_BY_HOUR_SQL),
    (streams.silent_sections, news_sql.SILENT_SECTIONS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql_on_dirty_tables(spark, odd_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(odd_dir, sql))


def test_flagship_matches_sql_at_smallest_scale(spark, sf_tiny):
    got = spark_rows(friends.top_mutual_pairs(spark, sf_tiny))
    assert got == [tuple(r) for r in duck_rows(sf_tiny, friends_sql.TOP_MUTUAL_PAIRS_SQL)]
