"""Ages and friend-age rankings on the example graph and profiles."""

import datetime as dt

from tessera.operators import graph
from tessera.operators import profiles as prof
from tests.test_graph import EXAMPLE, lists_df

AS_OF = dt.date(2019, 2, 28)

# Made-up profiles for the test; users 11 and 12 have none.
PROFILES = [
    (1, "Ann", "Lee", "1 Oak St", "Dallas", "Texas", "75001", "US", "ann", "3/1/1980"),
    (2, "Bo", "Kim", "2 Elm St", "Salem", "Oregon", "97301", "US", "bo", "2/29/2000"),
    (3, "Cy", "Roy", "3 Ash St", "Akron", "Ohio", "44301", "US", "cy", "02/29/2000"),
    (3, "Cy", "Roy", "3 Ash St", "Akron", "Ohio", "44301", "US", "cy", "02/29/2000"),
    (9, "Di", "Fox", "9 Fir St", "Bangor", "Maine", "04401", "US", "di", "1/5/1990"),
    (10, "Ed", "Poe", "10 Yew St", "Provo", "Utah", "84601", "US", "ed", "12/31/1950"),
]
SCHEMA = ("user_id bigint, first_name string, last_name string, address string, city string, "
          "state string, zipcode string, country string, username string, dob string")


def profiles_df(spark):
    return prof.parse_profiles(spark.createDataFrame(PROFILES, SCHEMA))


def test_three_ages(spark):
    ages = {r.user_id: (r.age_days, r.age_365, r.age) for r in prof.with_ages(profiles_df(spark), AS_OF).collect()}
    assert ages == {1: (14243, 39, 38), 2: (6939, 19, 18), 3: (6939, 19, 18),
                    9: (10646, 29, 29), 10: (24896, 68, 68)}


def test_dates_that_do_not_exist_or_do_not_match_are_null(spark):
    rows = [(i, *[""] * 8, text) for i, text in enumerate(
        ["2/29/1999", "13/40/1990", "", None, "1985-06-01", "1/5/90", " 1/5/1990", "2/29/2000", "01/05/1990"])]
    parsed = {r.user_id: r.dob for r in prof.parse_profiles(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [parsed[i] for i in range(7)] == [None] * 7
    assert parsed[7] == dt.date(2000, 2, 29) and parsed[8] == dt.date(1990, 1, 5)


def test_leap_day_birthday_completes_on_first_of_march(spark):
    rows = [(1, *[""] * 8, "2/29/2000")]
    profiles = prof.parse_profiles(spark.createDataFrame(rows, SCHEMA))
    assert prof.with_ages(profiles, dt.date(2001, 2, 28)).first()["age"] == 0
    assert prof.with_ages(profiles, dt.date(2001, 3, 1)).first()["age"] == 1


def test_youngest_and_average(spark):
    edges = graph.friend_edges(lists_df(spark, EXAMPLE))
    youngest = {r.user_id: r.friend_id for r in prof.youngest_friend(edges, profiles_df(spark), AS_OF).collect()}
    assert youngest == {1: 2, 2: 3, 3: 2, 9: 1, 10: 2, 11: 10}
    avg = {r.user_id: round(r.avg_age, 6) for r in prof.average_friend_age(edges, profiles_df(spark), AS_OF).collect()}
    assert avg == {1: 33.25, 2: 41.333333, 3: 28.0, 9: 53.0, 10: 28.333333, 11: 68.0}


def test_rankings_limit_before_profile_join(spark):
    edges = graph.friend_edges(lists_df(spark, EXAMPLE))
    profiles = profiles_df(spark)
    top = prof.top_users_by_youngest_friend(prof.youngest_friend(edges, profiles, AS_OF), profiles, 3)
    assert sorted((r.user_id, r.min_age) for r in top.collect()) == [(1, 19), (2, 19), (3, 19)]
    oldest = prof.top_users_by_average_friend_age(prof.average_friend_age(edges, profiles, AS_OF), profiles, 3)
    assert sorted(r.user_id for r in oldest.collect()) == [2, 9]


def test_state_report_skips_friends_without_profile(spark):
    edges = graph.friend_edges(lists_df(spark, EXAMPLE))
    named = prof.mutual_friend_profiles(graph.mutual_friend_rows(edges), profiles_df(spark))
    report = {r.pair: r.friends for r in prof.mutual_states_text(named).collect()}
    assert report["1,2"] == "[Cy: Ohio, Ed: Utah]"
