"""Business-review jobs: category reviewers, regional ratings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.operators import addresses, fair_ratings
from tessera.operators import reviews as rv
from tessera.session import new_output
from tessera.sources import read_report, read_table, simple_schema, write_report

# Category and region used by the reports.
CATEGORY = "Colleges & Universities"
REGION = "NY"

# Compares the regions, the word after the last ', ' of an address.  Ratings are summed
# by business first, so a business that is listed twice multiplies nothing.
REGION_COMPARISON = """
WITH located AS (
  SELECT DISTINCT business_id, regexp_extract(full_address, '(?s)^.*, ([^ ]*)', 1) AS region
  FROM businesses WHERE contains(full_address, ', ')
)
SELECT region, count(DISTINCT business_id) AS businesses, coalesce(sum(review_count), 0) AS review_count,
       sum(star_sum) / sum(review_count) AS avg_rating
FROM located LEFT JOIN business_ratings USING (business_id)
GROUP BY region"""

RATINGS_REPORT = simple_schema(
    "business_id string, full_address string, categories string, avg_rating double")
REVIEWERS_REPORT = simple_schema("user_id string, name string, rating double")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def businesses_in_category(spark: SparkSession, data_dir: str, category: str = CATEGORY) -> DataFrame:
    return rv.businesses_in_category(_t(spark, data_dir, "businesses"), category)


def businesses_in_region(spark: SparkSession, data_dir: str, region: str = REGION) -> DataFrame:
    return rv.businesses_in_region(_t(spark, data_dir, "businesses"), region)


def distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.distinct_businesses(_t(spark, data_dir, "businesses"))


def business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.business_ratings(_t(spark, data_dir, "reviews"))


def region_business_ratings(spark: SparkSession, data_dir: str, region: str = REGION) -> DataFrame:
    return rv.region_ratings(_t(spark, data_dir, "businesses"), _t(spark, data_dir, "reviews"), region)


def lowest_rated_region_businesses(spark: SparkSession, data_dir: str, region: str = REGION, k: int = 20,
                                   out: str | None = None) -> DataFrame:
    """The ``k`` lowest-rated businesses of ``region``, written as a report."""
    top = rv.lowest_rated(region_business_ratings(spark, data_dir, region), k)
    path = out or new_output(spark, "reports/lowest_rated")
    write_report(top, path)
    return read_report(spark, path, RATINGS_REPORT)


def category_reviewers_report(spark: SparkSession, data_dir: str, category: str = CATEGORY,
                              out: str | None = None) -> DataFrame:
    """Who gave which rating in ``category`` (repeated rows kept), as a report."""
    rows = rv.category_reviews(_t(spark, data_dir, "businesses"), _t(spark, data_dir, "reviews"),
                               _t(spark, data_dir, "reviewers"), category)
    path = out or new_output(spark, "reports/category_reviewers")
    write_report(rows, path)
    return read_report(spark, path, REVIEWERS_REPORT)


def category_reviewers_dedup(spark: SparkSession, data_dir: str, category: str = CATEGORY) -> DataFrame:
    return rv.category_reviews(_t(spark, data_dir, "businesses"), _t(spark, data_dir, "reviews"),
                               _t(spark, data_dir, "reviewers"), category, dedupe=True)


def parse_reviews(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed reviews with readable stars; the rest are written, raw, to
    ``quarantine`` (a new folder: an existing one is an error, never replaced)."""
    reviews = _t(spark, data_dir, "reviews")
    path = quarantine or new_output(spark, "quarantine/reviews")
    rv.unreadable_reviews(reviews).write.parquet(path)
    return rv.parse_reviews(reviews)


def approx_distinct_reviewers_by_business(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Distinct reviewers per business (exact by default; see the operator)."""
    return rv.distinct_reviewers_estimate(_t(spark, data_dir, "reviews"), exact=exact)


def unreadable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows whose stars cannot be read, with their raw text."""
    return rv.unreadable_reviews(_t(spark, data_dir, "reviews"))


def sql_over_views(spark: SparkSession, data_dir: str, query: str = REGION_COMPARISON) -> DataFrame:
    """Answers an SQL ``query`` that may name ``businesses``, ``reviews``, ``reviewers`` and
    ``business_ratings``; by default compares the regions' businesses and ratings."""
    tables = {name: _t(spark, data_dir, name) for name in ("businesses", "reviews", "reviewers")}
    return rv.sql_over_views(spark, query, **tables, business_ratings=rv.business_ratings(tables["reviews"]))


def near_equal_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that may be listed twice: pairs whose addresses differ by at most two edits."""
    return addresses.near_equal_addresses(read_table(spark, data_dir, "businesses"))


def fair_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that allow for how strict a business's reviewers are and how few reviews it has."""
    return fair_ratings.fair_ratings(_t(spark, data_dir, "reviews"))
