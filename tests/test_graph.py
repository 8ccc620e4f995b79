"""Friend-graph operators on small hand-built graphs, dirty input and random graphs."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import graph

# The example graph: 1-2-3 triangle, 1-9-10 triangle, 1-10, 2-10, 10-11; user 12 lists nobody.
EXAMPLE = [(1, "2,3,9,10"), (2, "1,3,10"), (3, "1,2"), (9, "1,10"), (10, "1,2,9,11"), (11, "10"), (12, "")]


def lists_df(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, friends string")


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_mutual_friend_lists_of_example(spark):
    edges = graph.friend_edges(lists_df(spark, EXAMPLE))
    lists = {(r.user_a, r.user_b): list(r.mutual) for r in graph.mutual_friend_lists(graph.mutual_friend_rows(edges)).collect()}
    assert lists == {(1, 2): [3, 10], (1, 3): [2], (1, 9): [10], (1, 10): [2, 9],
                     (2, 3): [1], (2, 10): [1], (9, 10): [1]}


def test_counts_with_zero_and_top_k(spark):
    edges = graph.friend_edges(lists_df(spark, EXAMPLE))
    counts = graph.mutual_friend_counts(edges, include_zero=True)
    assert (10, 11, 0) in as_set(counts)
    assert [tuple(r) for r in graph.top_pairs(counts, 2).collect()] == [(1, 2, 2), (1, 10, 2)]
    assert [tuple(r) for r in graph.top_count_levels(counts, 2).collect()] == [(1, 2, 2), (1, 3, 1)]
    assert graph.sorted_pair_counts(graph.mutual_friend_counts(edges)).first()["pair"] == "1,10"


def test_dirty_list_adds_no_one_sided_pair(spark):
    # User 3 repeats 2, lists itself, has a blank token and a one-sided edge to 9.
    dirty = [r if r[0] != 3 else (3, "1,2,2,3,,9") for r in EXAMPLE]
    edges = graph.friend_edges(lists_df(spark, dirty))
    lists = {(r.user_a, r.user_b): list(r.mutual) for r in graph.mutual_friend_lists(graph.mutual_friend_rows(edges)).collect()}
    assert (3, 9) not in lists
    assert lists[(1, 3)] == [2, 9]


def test_tokens_are_cleaned_and_rows_merged(spark):
    rows = [(5, " 6, 7,n/a,,-1e3,x17"), (5, "7,5,8"), (6, "5"), (7, None), (8, "")]
    parsed = {r.user_id: list(r.friends) for r in graph.friend_lists_parsed(lists_df(spark, rows)).collect()}
    assert parsed == {5: [6, 7, 8], 6: [5], 7: [], 8: []}
    quality = graph.friend_list_quality(lists_df(spark, rows)).first()
    assert (quality["malformed_tokens"], quality["blank_tokens"], quality["self_tokens"]) == (3, 2, 1)


def brute_force(rows):
    lists = {}
    for user, text in rows:
        for tok in (text or "").split(","):
            tok = tok.strip(" ")
            if tok.lstrip("+-").isdigit() and int(tok) != user:
                lists.setdefault(user, set()).add(int(tok))
    pairs = {(a, b) for a in lists for b in lists[a] if a < b and a in lists.get(b, set())}
    return {(a, b): len(lists[a] & lists[b]) for a, b in pairs}, lists


graphs = st.lists(
    st.tuples(st.integers(1, 12), st.lists(st.sampled_from(
        [str(i) for i in range(1, 14)] + ["", " 3", "x1", "n/a"]), max_size=8).map(",".join)),
    max_size=30,
)


@settings(max_examples=15, deadline=None)
@given(graphs)
def test_counts_match_brute_force(spark, rows):
    expected, _ = brute_force(rows)
    edges = graph.friend_edges(lists_df(spark, rows or [(1, "")]))
    got = {(r.user_a, r.user_b): r.mutual_count for r in graph.mutual_friend_counts(edges, include_zero=True).collect()}
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.sets(st.tuples(st.integers(1, 9), st.integers(1, 9)).filter(lambda p: p[0] < p[1]), max_size=25))
def test_symmetric_triangles_times_three_equal_count_sum(spark, pairs):
    adj = {}
    for a, b in pairs:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    rows = [(u, ",".join(map(str, sorted(f)))) for u, f in adj.items()] or [(1, "")]
    edges = graph.friend_edges(lists_df(spark, rows))
    triangles = graph.triangle_total(graph.friend_pairs(edges)).first()["triangles"]
    expected = sum(1 for a, b, c in itertools.combinations(sorted(adj), 3)
                   if b in adj[a] and c in adj[a] and c in adj[b])
    total = graph.mutual_friend_counts(edges).agg(F.sum("mutual_count")).first()[0] or 0
    assert triangles == expected and 3 * triangles == total


def test_result_independent_of_partitioning(spark):
    edges = graph.friend_edges(lists_df(spark, EXAMPLE).repartition(5))
    one = as_set(graph.mutual_friend_counts(edges, include_zero=True))
    split = [(u, f) for u, text in EXAMPLE for f in (text.split(",") if text else [""])]
    many = as_set(graph.mutual_friend_counts(graph.friend_edges(lists_df(spark, split).repartition(3)), include_zero=True))
    assert one == many


def test_select_pairs_in_either_order(spark):
    edges = graph.friend_edges(lists_df(spark, EXAMPLE))
    counts = graph.mutual_friend_counts(edges, include_zero=True)
    wanted = spark.createDataFrame([(2, 1), (1, 2), (11, 10), (3, 9)], "x bigint, y bigint")
    assert as_set(graph.select_pairs(counts, wanted)) == {(1, 2, 2), (10, 11, 0)}


def test_worked_example_with_friends_that_have_no_rows(spark):
    # Alice=1, Bob=2, Sam=3, Sara=4, Nancy=5, Clara=6; only 1, 2 and 4 have lists.
    rows = [(1, "2,3,4,5"), (2, "1,3,6,5"), (4, "1,3,6,5")]
    edges = graph.friend_edges(lists_df(spark, rows))
    lists = {(r.user_a, r.user_b): list(r.mutual) for r in graph.mutual_friend_lists(graph.mutual_friend_rows(edges)).collect()}
    assert lists == {(1, 2): [3, 5], (1, 4): [3, 5]}
    report = {r.pair: r.friends for r in graph.mutual_friends_text(graph.mutual_friend_lists(graph.mutual_friend_rows(edges))).collect()}
    assert report == {"1,2": "3, 5", "1,4": "3, 5"}


def test_mutual_friends_of_chosen_pairs(spark):
    edges = graph.friend_edges(lists_df(spark, EXAMPLE))
    pairs = spark.createDataFrame([(1, 2), (10, 11), (9, 10)], "user_a bigint, user_b bigint")
    got = sorted(tuple(r) for r in graph.mutual_friends_of(edges, pairs).collect())
    assert got == [(1, 2, 3), (1, 2, 10), (9, 10, 1)]


def test_long_lists_meet_in_pieces(spark, monkeypatch):
    # Users 1 to 9 all list one another, and user 1 also lists 20 ids without a list.
    rows = [(u, ",".join(str(f) for f in [*range(1, 10), *(range(100, 120) if u == 1 else [])])) for u in range(1, 10)]
    edges = graph.friend_edges(lists_df(spark, [*rows, (100, "1")]))
    monkeypatch.setattr(graph, "PIECE_IDS", 4)
    pieces = graph.list_pieces(edges, graph.hot_users(edges))
    assert pieces.where("user_id = 1").count() > 3
    expected = {(a, b, 7) for a in range(1, 10) for b in range(a + 1, 10)} | {(1, 100, 0)}
    assert as_set(graph.mutual_friend_counts(edges, include_zero=True)) == expected
    assert graph.mutual_friend_rows(edges).count() == 36 * 7


def test_ids_travel_in_lists_not_one_by_one(spark):
    edges = graph.friend_edges(lists_df(spark, EXAMPLE))
    plan = graph.mutual_friend_counts(edges)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" in plan
