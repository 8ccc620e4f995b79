"""Friend-graph jobs: mutual friends, rankings by friends' ages, triangle
statistics, and their text reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.operators import graph, profiles as prof
from tessera.operators import reach, suggestions
from tessera.session import new_output, work_dir
from tessera.sources import read_report, read_table, simple_schema, write_report

# Reference date of every age computed by these jobs.
AS_OF = dt.date(2026, 1, 1)

PAIR_TEXT = StructType([StructField("pair", StringType()), StructField("friends", StringType())])


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.friend_edges(read_table(spark, data_dir, "friend_lists"))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.parse_profiles(read_table(spark, data_dir, "profiles"))


def _counts(spark: SparkSession, data_dir: str, include_zero: bool) -> DataFrame:
    return graph.mutual_friend_counts(_edges(spark, data_dir), include_zero=include_zero)


def _report(spark: SparkSession, df: DataFrame, kind: str, schema: StructType, out: str | None,
            single_file: bool = False, ordered: bool = False) -> DataFrame:
    path = out or new_output(spark, f"reports/{kind}")
    write_report(df, path, single_file=single_file, ordered=ordered)
    return read_report(spark, path, schema)


# --- parsing -----------------------------------------------------------------

def parse_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, ascending, distinct friend list per user."""
    return graph.friend_lists_parsed(read_table(spark, data_dir, "friend_lists"))


def friend_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of what friend-list parsing drops."""
    return graph.friend_list_quality(read_table(spark, data_dir, "friend_lists"))


def parse_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed profile per user with a parsed birth date."""
    return _profiles(spark, data_dir)


def profile_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many profile rows have a birth date that does not parse."""
    return prof.profile_date_quality(read_table(spark, data_dir, "profiles"))


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _edges(spark, data_dir)


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.friend_pairs(_edges(spark, data_dir))


# --- mutual friends ----------------------------------------------------------

def mutual_friend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.mutual_friend_rows(_edges(spark, data_dir))


def mutual_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.mutual_friend_lists(graph.mutual_friend_rows(_edges(spark, data_dir)))


def mutual_friend_counts(spark: SparkSession, data_dir: str, include_zero: bool = False) -> DataFrame:
    return _counts(spark, data_dir, include_zero)


def top_mutual_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` friendships with the most mutual friends."""
    return graph.top_pairs(_counts(spark, data_dir, include_zero=True), k)


def select_friend_pairs(spark: SparkSession, data_dir: str, wanted: DataFrame) -> DataFrame:
    """Mutual counts (zeros included) of the wanted ``x, y`` pairs that are friendships.

    Only the wanted friendships are closed, so the cost follows the request,
    not the whole graph.
    """
    return graph.mutual_friend_counts(_edges(spark, data_dir), include_zero=True, wanted=wanted)


def mutual_friends_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Report 'a,b<TAB>c1, c2, ...' per friendship with mutual friends."""
    lists = graph.mutual_friend_lists(graph.mutual_friend_rows(_edges(spark, data_dir)))
    return _report(spark, graph.mutual_friends_text(lists), "mutual_friends", PAIR_TEXT, out)


def top_mutual_pairs_report(spark: SparkSession, data_dir: str, k: int = 10,
                            out: str | None = None) -> DataFrame:
    """The ``k`` strongest friendships with their mutual friends, reported as
    'a,b<TAB>count<TAB>c1, c2, ...' lines, strongest first.

    The ranking runs once and its ``k`` rows come back to the driver; the
    mutual friends of just those pairs come from their endpoints' edges.
    """
    edges = _edges(spark, data_dir)
    # The k chosen pairs are k rows: fetch them once instead of recomputing the ranking.
    ranked = graph.top_pairs(graph.mutual_friend_counts(edges, include_zero=True), k).collect()
    top = spark.createDataFrame([tuple(r) for r in ranked], "user_a bigint, user_b bigint, mutual_count bigint")
    lists = graph.mutual_friend_lists(graph.mutual_friends_of(edges, top.select("user_a", "user_b")))
    text = top.join(lists, ["user_a", "user_b"], "left").select(
        F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string")).alias("pair"),
        "mutual_count",
        F.array_join(F.transform(F.coalesce("mutual", F.array().cast("array<bigint>")),
                                 lambda c: c.cast("string")), ", ").alias("friends"),
    ).orderBy(F.desc("mutual_count"), "pair")
    schema = simple_schema("pair string, mutual_count bigint, friends string")
    return _report(spark, text, "top_pairs_report", schema, out, single_file=True, ordered=True)


def top_mutual_count_levels(spark: SparkSession, data_dir: str, k: int = 10,
                            out: str | None = None) -> DataFrame:
    """One friendship for each of the ``k`` highest distinct counts, reported
    as 'a,b<TAB>count' lines, highest count first."""
    levels = graph.top_count_levels(_counts(spark, data_dir, include_zero=True), k)
    text = levels.select(
        F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string")).alias("pair"),
        "mutual_count",
    ).orderBy(F.desc("mutual_count"))
    schema = StructType([StructField("pair", StringType()), StructField("mutual_count", LongType())])
    back = _report(spark, text, "count_levels", schema, out, single_file=True, ordered=True)
    ids = F.split("pair", ",")
    return back.select(
        ids[0].cast("bigint").alias("user_a"), ids[1].cast("bigint").alias("user_b"), "mutual_count"
    )


def mutual_counts_text_sorted(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All counts in one text file, sorted by the pair key as text."""
    work_dir(spark)
    # Sorted in parallel and kept: the one writer only joins the parts, and nothing reads its file back.
    text = graph.sorted_pair_counts(_counts(spark, data_dir, include_zero=False)).checkpoint()
    write_report(text, out or new_output(spark, "reports/sorted_counts"), single_file=True)
    return text


def mutual_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.count_histogram(_counts(spark, data_dir, include_zero=True))


def friend_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.triangle_total(graph.friend_pairs(_edges(spark, data_dir)))


# --- profiles of mutual friends ---------------------------------------------

def mutual_friend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    return prof.mutual_friend_profiles(graph.mutual_friend_rows(edges), _profiles(spark, data_dir), edges)


def mutual_friend_states_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Report 'a,b<TAB>[name: state, ...]' per friendship."""
    named = mutual_friend_profiles(spark, data_dir)
    return _report(spark, prof.mutual_states_text(named), "mutual_states", PAIR_TEXT, out)


def pair_mutual_friend_states(spark: SparkSession, data_dir: str, x: int, y: int,
                              out: str | None = None) -> DataFrame:
    """The name-and-state report for one pair given in either order.

    Only the two users' rows are read: the id filter reaches the Parquet scan.
    """
    lists = read_table(spark, data_dir, "friend_lists").where(F.col("user_id").isin(int(x), int(y)))
    edges = graph.friend_edges(lists)
    rows = graph.mutual_friends_of(edges, graph.friend_pairs(edges))
    named = prof.mutual_friend_profiles(rows, _profiles(spark, data_dir))
    return _report(spark, prof.mutual_states_text(named), "pair_states", PAIR_TEXT, out)


# --- ages --------------------------------------------------------------------

def profile_ages(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return prof.with_ages(_profiles(spark, data_dir), as_of).select("user_id", "age_days", "age_365", "age")


def youngest_friend(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return prof.youngest_friend(_edges(spark, data_dir), _profiles(spark, data_dir), as_of)


def average_friend_age(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return prof.average_friend_age(_edges(spark, data_dir), _profiles(spark, data_dir), as_of)


def youngest_friend_top_users(spark: SparkSession, data_dir: str, k: int = 10,
                              as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    profiles = _profiles(spark, data_dir)
    top = prof.top_users_by_youngest_friend(
        prof.youngest_friend(_edges(spark, data_dir), profiles, as_of), profiles, k)
    schema = simple_schema(
        "user_id bigint, address string, city string, state string, friend_id bigint, min_age int")
    return _report(spark, top, "youngest_friend_top", schema, out, single_file=True, ordered=True)


def oldest_average_friend_age_top_users(spark: SparkSession, data_dir: str, k: int = 15,
                                        as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    profiles = _profiles(spark, data_dir)
    top = prof.top_users_by_average_friend_age(
        prof.average_friend_age(_edges(spark, data_dir), profiles, as_of), profiles, k)
    schema = simple_schema("user_id bigint, address string, city string, state string, avg_age double")
    return _report(spark, top, "oldest_average_top", schema, out, single_file=True, ordered=True)


def top_pairs_with_profiles(spark: SparkSession, data_dir: str, k: int = 10,
                            as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    top = graph.top_pairs(_counts(spark, data_dir, include_zero=True), k)
    described = prof.top_pair_profiles(top, _profiles(spark, data_dir), as_of)
    schema = simple_schema(
        "user_a bigint, user_b bigint, mutual_count bigint, first_name_a string, city_a string, "
        "age_a int, first_name_b string, city_b string, age_b int")
    return _report(spark, described, "top_pair_profiles", schema, out, single_file=True, ordered=True)


def wanted_pairs(pairs: Iterable[tuple[int, int]], spark: SparkSession) -> DataFrame:
    """A small ``x, y`` DataFrame of requested pairs, built from a parameter list."""
    return spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "x bigint, y bigint")


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` people for every user whom they don't list yet, most mutual friends first."""
    work_dir(spark)
    # The edges are used many times: written once, they are neither parsed nor shuffled again.
    return suggestions.friend_suggestions(_edges(spark, data_dir).checkpoint(), k)


def _friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendships listed from both ends, as edges in both directions."""
    return reach.written(reach.both_ways(graph.friend_pairs(graph.friend_edges(read_table(spark, data_dir, "friend_lists")))))


def user_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, core``: how deep every user sits in the dense core of the friendships; 0 without friends."""
    users = read_table(spark, data_dir, "friend_lists").select("user_id").distinct()
    cores = reach.core_numbers(_friendships(spark, data_dir))
    return users.join(cores, "user_id", "left").select("user_id", F.coalesce("core", F.lit(0)).alias("core"))


def degrees_of_separation(spark: SparkSession, data_dir: str, starts: Sequence[int] | None = None) -> DataFrame:
    """``user_id, degrees``: friendships to the nearest of ``starts``, null if no path leads there.

    ``starts`` are user ids, by default the three highest; ids without a list are ignored.
    """
    users = read_table(spark, data_dir, "friend_lists").select("user_id").distinct()
    chosen = users.orderBy(F.desc("user_id")).limit(3) if starts is None else users.where(F.col("user_id").isin(list(starts)))
    return users.join(reach.separation(_friendships(spark, data_dir), chosen), "user_id", "left")


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, score``: influence by who lists a user; all scores add up to 1."""
    lists = read_table(spark, data_dir, "friend_lists")
    edges = reach.written(graph.friend_edges(lists))
    users = lists.select("user_id").unionByName(edges.select(F.col("friend_id").alias("user_id")))
    return reach.influence(edges, users)


def mutual_reach_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, group_id``: groups of users who can all reach one another by following the lists."""
    lists = read_table(spark, data_dir, "friend_lists")
    return reach.mutual_reach(graph.friend_edges(lists), lists)
