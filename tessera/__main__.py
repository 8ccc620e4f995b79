"""Run one job from the command line and save its result.

    python -m tessera JOB DATA_DIR [--set NAME=VALUE ...] [--out PATH] [--format parquet|csv|json|show]
    python -m tessera --list

``DATA_DIR`` holds the input tables; the result is written to ``--out`` (a new
folder) in the chosen format, or printed with ``--format show``.  ``--set`` gives one of
the job's own parameters, such as ``region=TX`` or ``k=20``.  Spark settings come from
the usual ``spark-submit`` options or the environment.
"""

from __future__ import annotations

import argparse
import re
import sys

from tessera.plans import deliveries, friends, movies, news, reviews, streams

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (friends, (
            "friend_edges", "friend_pairs", "parse_friend_lists", "friend_list_quality", "parse_profiles",
            "profile_date_quality", "mutual_friend_rows", "mutual_friend_lists", "mutual_friend_counts",
            "mutual_friends_report", "top_mutual_pairs", "top_mutual_pairs_report", "top_mutual_count_levels",
            "mutual_counts_text_sorted", "mutual_count_histogram", "friend_triangle_total",
            "mutual_friend_profiles", "mutual_friend_states_report", "profile_ages", "youngest_friend",
            "average_friend_age", "youngest_friend_top_users", "oldest_average_friend_age_top_users",
            "top_pairs_with_profiles", "friend_suggestions", "pair_mutual_friend_states",
            "user_core_numbers", "mutual_reach_groups", "degrees_of_separation", "user_influence",
        )),
        (reviews, (
            "businesses_in_category", "businesses_in_region", "distinct_businesses", "business_ratings",
            "region_business_ratings", "lowest_rated_region_businesses", "category_reviewers_report",
            "category_reviewers_dedup", "parse_reviews", "unreadable_reviews",
            "approx_distinct_reviewers_by_business", "sql_over_views", "near_equal_addresses", "fair_business_ratings",
        )),
        (movies, (
            "movie_clusters", "movie_cluster_samples", "split_ratings", "match_rating_predictions",
            "mean_predictor_rmse", "als_test_predictions", "als_rank_selection", "similar_movies",
            "movie_recommendations", "ratings_with_earlier_mean", "movies_liked_together", "genre_rating_quartiles",
        )),
        (news, (
            "flatten_news_pages", "section_labels", "publish_news_articles", "decode_news_messages",
            "split_news_corpus", "tokenize_news_corpus", "stem_news_tokens", "tfidf_news_features",
            "train_news_classifier", "train_news_classifier_logistic", "train_news_classifier_bayes",
            "classify_news_pages", "load_news_responses",
        )),
        (deliveries, ("retrain_news_classifier",)),
        (streams, (
            "stream_decode_messages", "archive_news_stream", "score_news_stream",
            "score_news_stream_metrics", "score_news_live", "stream_section_counts",
            "section_messages_by_hour", "silent_sections",
        )),
    )
    for name in names
}


def job_parameters(settings: list[str]) -> dict[str, str | int]:
    """``NAME=VALUE`` settings as keyword arguments; whole numbers become integers."""
    pairs = (setting.partition("=")[::2] for setting in settings)
    return {name: int(value) if re.fullmatch(r"-?[0-9]+", value) else value for name, value in pairs}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "show"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    if args.format != "show" and not args.out:
        parser.error("--out is required unless --format show")

    from tessera.session import build_session

    spark = build_session(app=f"tessera {args.job}")
    result = JOBS[args.job](spark, args.data_dir, **job_parameters(args.set))
    if args.format == "show":
        result.show(50, truncate=False)
    else:
        result.write.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
