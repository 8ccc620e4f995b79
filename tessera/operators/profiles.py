"""Profile operators: typed profiles, ages, and the friend-age rankings.

Profiles are a dimension keyed by user id.  Joins to it are equi-joins that
Spark broadcasts when its size estimate is under the broadcast threshold and
otherwise runs as shuffle joins.  A celebrity id that many edges point at is a
hot key on the edge side only: ids listed by more than 1/256 of all edges (a
bounded list) are salted over several tasks, and their one profile row is
copied to each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import calendar_age, days_between, parse_mdy_date
from tessera.operators.graph import popular_ids
from tessera.operators.skew import salted_join

PROFILE_TEXT_FIELDS = (
    "first_name", "last_name", "address", "city", "state", "zipcode", "country", "username",
)


def parse_profiles(profiles: DataFrame) -> DataFrame:
    """One row per user_id with text copied and ``dob`` parsed to a date.

    Rows of one user are copies, so any one of them is kept.
    """
    return profiles.dropDuplicates(["user_id"]).select(
        "user_id", *PROFILE_TEXT_FIELDS, parse_mdy_date(F.col("dob")).alias("dob")
    )


def profile_date_quality(profiles: DataFrame) -> DataFrame:
    """One row: profile rows and how many have a birth date that does not parse."""
    return profiles.agg(
        F.count("*").alias("rows"),
        F.sum(F.when(parse_mdy_date(F.col("dob")).isNull(), 1).otherwise(0)).alias("undated_rows"),
    )


def with_ages(profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """Adds ``age_days`` (absolute days to ``as_of``), ``age_365`` (days div 365)
    and ``age`` (completed calendar years); all null without a date."""
    days = days_between(F.col("dob"), as_of)
    return profiles.select(
        "*",
        days.alias("age_days"),
        F.floor(days / 365).cast("int").alias("age_365"),
        calendar_age(F.col("dob"), as_of).alias("age"),
    )


def _friend_ages(edges: DataFrame, profiles: DataFrame, as_of: dt.date) -> DataFrame:
    ages = with_ages(profiles.where(F.col("dob").isNotNull()), as_of).select(
        F.col("user_id").alias("friend_id"), "age_days", "age"
    )
    return salted_join(edges, ages, ["friend_id"], popular_ids(edges), salt_by=["user_id"])


def youngest_friend(edges: DataFrame, profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """``user_id, friend_id, age_days`` of each user's youngest dated friend
    (smallest age in days, ties to the smaller friend id).

    ``min`` over a struct is combined map-side, so a user with a huge list
    sends one partial row per partition through the shuffle.
    """
    best = _friend_ages(edges, profiles, as_of).groupBy("user_id").agg(
        F.min(F.struct("age_days", "friend_id")).alias("best")
    )
    return best.select("user_id", F.col("best.friend_id").alias("friend_id"), F.col("best.age_days").alias("age_days"))


def average_friend_age(edges: DataFrame, profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """``user_id, avg_age``: mean calendar age of each user's dated friends."""
    return _friend_ages(edges, profiles, as_of).groupBy("user_id").agg(F.avg("age").alias("avg_age"))


def _addresses(profiles: DataFrame) -> DataFrame:
    return profiles.select("user_id", "address", "city", "state")


def top_users_by_youngest_friend(youngest: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the youngest friends, then their own addresses.

    The limit comes first; users without a profile drop out after it.
    """
    top = youngest.orderBy("age_days", "user_id").limit(k)
    return top.join(_addresses(profiles), "user_id").orderBy("age_days", "user_id").select(
        "user_id", "address", "city", "state", "friend_id",
        F.floor(F.col("age_days") / 365).cast("int").alias("min_age"),
    )


def top_users_by_average_friend_age(averages: DataFrame, profiles: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` users whose friends are oldest on average, then their addresses."""
    top = averages.orderBy(F.desc("avg_age"), "user_id").limit(k)
    return top.join(_addresses(profiles), "user_id").orderBy(F.desc("avg_age"), "user_id").select(
        "user_id", "address", "city", "state", "avg_age")


def mutual_friend_profiles(rows: DataFrame, profiles: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """``user_a, user_b, friend_id, first_name, state`` for mutual friends with a profile.

    With ``edges``, ids that many users list (the likely mutual friends of
    many pairs) are salted over several tasks.
    """
    names = profiles.select(F.col("user_id").alias("friend_id"), "first_name", "state")
    if edges is None:
        joined = rows.join(names, "friend_id")
    else:
        joined = salted_join(rows, names, ["friend_id"], popular_ids(edges), salt_by=["user_a", "user_b"])
    return joined.select("user_a", "user_b", "friend_id", "first_name", "state")


def mutual_states_text(named_rows: DataFrame) -> DataFrame:
    """Report form ``pair, friends``: '[name: state, ...]' ordered by friend id."""
    entries = F.array_sort(F.collect_list(F.struct("friend_id", "first_name", "state")))
    grouped = named_rows.groupBy("user_a", "user_b").agg(entries.alias("entries"))
    shown = F.transform(
        "entries",
        lambda e: F.concat(F.coalesce(e["first_name"], F.lit("")), F.lit(": "), F.coalesce(e["state"], F.lit(""))),
    )
    return grouped.select(
        F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string")).alias("pair"),
        F.concat(F.lit("["), F.array_join(shown, ", "), F.lit("]")).alias("friends"),
    )


def top_pair_profiles(top: DataFrame, profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """Both members of each top pair by first name, city and calendar age.

    A pair where either member has no profile drops out.
    """
    aged = with_ages(profiles, as_of)

    def member(suffix: str) -> DataFrame:
        return aged.select(
            F.col("user_id").alias(f"user_{suffix}"),
            F.col("first_name").alias(f"first_name_{suffix}"),
            F.col("city").alias(f"city_{suffix}"),
            F.col("age").alias(f"age_{suffix}"),
        )

    return top.join(member("a"), "user_a").join(member("b"), "user_b").orderBy(F.desc("mutual_count"), "user_a", "user_b").select(
        "user_a", "user_b", "mutual_count",
        "first_name_a", "city_a", "age_a", "first_name_b", "city_b", "age_b",
    )
