"""Friend-graph operators: clean edges, friendships, mutual friends, triangles.

The graph is kept in long form (one row per directed edge) from the start.
Apart from :func:`friend_lists_parsed`, whose output is that list, nothing
groups a user's whole friend list into one row: lists travel in pieces of about
``PIECE_IDS`` ids, so a celebrity whose list holds a large share of all edges
never becomes a single oversized row.

Mutual friends of a friendship (a, b) are the ids listed by both a and b.  For
each friendship, the endpoint with the shorter list (the probe) sends its pieces
to the other endpoint's, where they are intersected.  The work is the sum over
friendships of the smaller list, O(m^1.5) for m edges, and each of its ids moves
once, inside an array, without the pair's ids beside it.  No key of these joins is
hot: a probe has few friends with lists as long as its own, and ids sent to a long
list are dealt over its pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import id_token
from tessera.operators.skew import MAX_HOT_KEYS, heavy_keys, salted_join

# Ids of one user's list that travel and are compared together, about.
PIECE_IDS = 1_024


def _pair_key(a: str = "user_a", b: str = "user_b") -> Column:
    return F.concat_ws(",", F.col(a).cast("string"), F.col(b).cast("string"))


def friend_edges(friend_lists: DataFrame) -> DataFrame:
    """One row per user and listed friend: ``user_id, friend_id``.

    Tokens are split on commas; a token counts if, trimmed of spaces, it is a
    decimal integer.  Repeated rows of a user merge, the user's own id and
    repeats are dropped.  The other side need not list the user back.
    """
    tokens = friend_lists.select("user_id", F.explode(F.split("friends", ",")).alias("token"))
    return (
        tokens.select("user_id", id_token(F.col("token")).alias("friend_id"))
        .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")))
        .distinct()
    )


def friend_lists_parsed(friend_lists: DataFrame) -> DataFrame:
    """One row per distinct user_id: ``user_id, friends`` (ascending, distinct ids).

    Users whose rows hold no valid id get an empty list.  ``collect_set`` drops
    repeats in the partial aggregation, before the shuffle.
    """
    tokens = friend_lists.select("user_id", F.explode_outer(F.split("friends", ",")).alias("token"))
    fid = id_token(F.col("token"))
    return tokens.groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.when(fid != F.col("user_id"), fid))).alias("friends")
    )


def friend_list_quality(friend_lists: DataFrame) -> DataFrame:
    """One row of counts describing what parsing drops: empty rows, blank and
    malformed tokens, self-references."""
    tokens = friend_lists.select(
        "user_id",
        F.when(F.col("friends").isNull() | (F.col("friends") == ""), 1).otherwise(0).alias("empty_row"),
        F.explode_outer(F.split("friends", ",")).alias("token"),
    )
    fid = id_token(F.col("token"))
    blank = F.trim(F.col("token"), F.lit(" ")) == ""
    return tokens.agg(
        F.count("token").alias("tokens_seen"),
        F.sum(F.when(blank, 1).otherwise(0)).alias("blank_tokens"),
        F.sum(F.when(~blank & fid.isNull(), 1).otherwise(0)).alias("malformed_tokens"),
        F.sum(F.when(fid == F.col("user_id"), 1).otherwise(0)).alias("self_tokens"),
        F.sum("empty_row").alias("empty_rows"),
    )


def friend_pairs(edges: DataFrame) -> DataFrame:
    """Each friendship once: ``user_a < user_b``, each listing the other.

    Edges are distinct, so a pair seen twice was listed from both ends.  The
    count is combined map-side before the shuffle on the pair.
    """
    return (
        edges.select(
            F.least("user_id", "friend_id").alias("user_a"),
            F.greatest("user_id", "friend_id").alias("user_b"),
        )
        .groupBy("user_a", "user_b")
        .agg(F.count("*").alias("ends"))
        .where(F.col("ends") == 2)
        .select("user_a", "user_b")
    )


def out_degrees(adjacency: DataFrame) -> DataFrame:
    """``user_id, degree``: length of each user's list (combined map-side)."""
    return adjacency.groupBy("user_id").agg(F.count("*").alias("degree"))


def in_degrees(adjacency: DataFrame) -> DataFrame:
    """``friend_id, listed_by``: how many users list each id (combined map-side)."""
    return adjacency.groupBy("friend_id").agg(F.count("*").alias("listed_by"))


def hot_users(adjacency: DataFrame, max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """``user_id, parts`` of users whose lists are too long for one task, ``max_hot`` at most."""
    return heavy_keys(out_degrees(adjacency), ["user_id"], "degree", max_hot)


def popular_ids(adjacency: DataFrame, max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """``friend_id, parts`` of ids listed by too many users for one task, ``max_hot`` at most."""
    return heavy_keys(in_degrees(adjacency), ["friend_id"], "listed_by", max_hot)


def pairs_with_degrees(adjacency: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Mutual listings ``user_a < user_b`` with both list lengths ``deg_a, deg_b``.

    Each edge carries its owner's degree (one join to the per-user counts,
    with the lists of hot users spread over several tasks), and the pair
    aggregation that finds both directions also picks up both degrees, so no
    per-pair join to the degree table is needed.
    """
    a = F.least("user_id", "friend_id")
    b = F.greatest("user_id", "friend_id")
    hot = hot_users(adjacency) if hot is None else hot
    with_deg = salted_join(adjacency, out_degrees(adjacency), ["user_id"], hot, salt_by=["friend_id"])
    return (
        with_deg.groupBy(a.alias("user_a"), b.alias("user_b"))
        .agg(
            F.count("*").alias("ends"),
            F.max(F.when(F.col("user_id") == a, F.col("degree"))).alias("deg_a"),
            F.max(F.when(F.col("user_id") == b, F.col("degree"))).alias("deg_b"),
        )
        .where(F.col("ends") == 2)
        .drop("ends")
    )


def _pieces(degree: str) -> Column:
    """Into how many pieces a list of ``degree`` ids is cut."""
    return F.ceil(F.col(degree) / PIECE_IDS).cast("int")


def _piece_of(friend_id: Column | str, pieces: Column) -> Column:
    return F.pmod(F.xxhash64(friend_id), pieces).cast("int")


def list_pieces(adjacency: DataFrame, hot: DataFrame) -> DataFrame:
    """``user_id, piece, ids``: every user's list, long ones cut by a hash of the listed id."""
    with_deg = salted_join(adjacency, out_degrees(adjacency), ["user_id"], hot, salt_by=["friend_id"])
    return (
        with_deg.groupBy("user_id", _piece_of("friend_id", _pieces("degree")).alias("piece"))
        .agg(F.collect_list("friend_id").alias("ids"))
    )


def _shared(pairs: DataFrame, adjacency: DataFrame, hot: DataFrame, how: str) -> DataFrame:
    """``user_a, user_b, ids``: the ids that both ends list, in one row or several for each pair.

    The probe is the endpoint with fewer listed ids (ties: ``user_a``); its ids go to the
    piece of the other endpoint's list that would hold them.  With ``how='left'`` every pair
    has a row, as the probe lists the other endpoint; ``ids`` is null where that piece is missing.
    """
    a_probes = F.col("deg_a") <= F.col("deg_b")
    oriented = pairs.select(
        "user_a", "user_b",
        F.when(a_probes, F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
        F.when(a_probes, _pieces("deg_b")).otherwise(_pieces("deg_a")).alias("pieces"),
    )
    lists = list_pieces(adjacency, hot)
    sent = oriented.join(lists.select("user_id", "ids").hint("shuffle_hash"), "user_id")

    def dealt(ids: Column, pieces: Column) -> Column:
        numbers = F.array_distinct(F.transform(ids, lambda x: _piece_of(x, pieces)))
        return F.transform(numbers, lambda n: F.struct(
            n.alias("piece"), F.filter(ids, lambda x: _piece_of(x, pieces) == n).alias("sent")))

    whole = F.array(F.struct(F.lit(0).alias("piece"), F.col("ids").alias("sent")))
    other = F.when(F.col("user_id") == F.col("user_a"), F.col("user_b")).otherwise(F.col("user_a"))
    sent = sent.select("user_a", "user_b", other.alias("user_id"), F.inline(
        F.when(F.col("pieces") == 1, whole).otherwise(dealt(F.col("ids"), F.col("pieces")))))
    return sent.join(lists.hint("shuffle_hash"), ["user_id", "piece"], how).select(
        "user_a", "user_b", F.array_intersect("sent", "ids").alias("ids"))


def closing_ids(pairs: DataFrame, adjacency: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``user_a, user_b, friend_id`` for every pair and id listed by both ends.

    ``pairs`` carries ``deg_a, deg_b`` (see :func:`pairs_with_degrees`) and
    ``adjacency`` holds ``user_id, friend_id`` rows without repeats.
    """
    hot = hot_users(adjacency) if hot is None else hot
    return _shared(pairs, adjacency, hot, "inner").select("user_a", "user_b", F.explode("ids").alias("friend_id"))


def closing_counts(pairs: DataFrame, adjacency: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``user_a, user_b, mutual_count`` for every pair, zero counts included."""
    hot = hot_users(adjacency) if hot is None else hot
    found = F.coalesce(F.size("ids"), F.lit(0)).cast("bigint")
    return _shared(pairs, adjacency, hot, "left").groupBy("user_a", "user_b").agg(
        F.sum(F.greatest(found, F.lit(0))).alias("mutual_count"))


def _wanted_keys(wanted: DataFrame) -> DataFrame:
    return wanted.select(F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b")).distinct()


def mutual_friend_rows(edges: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Long form: one row per friendship and mutual friend ``user_a, user_b, friend_id``.

    ``wanted`` (``x, y`` in either order) restricts the work to those pairs.
    """
    hot = hot_users(edges)
    pairs = pairs_with_degrees(edges, hot)
    if wanted is not None:
        pairs = pairs.join(_wanted_keys(wanted), ["user_a", "user_b"], "left_semi")
    return closing_ids(pairs, edges, hot)


def mutual_friend_counts(edges: DataFrame, include_zero: bool = False,
                         wanted: DataFrame | None = None) -> DataFrame:
    """``user_a, user_b, mutual_count`` per friendship; zero counts only on request.

    ``wanted`` (``x, y`` in either order) restricts the work to those pairs
    before any mutual friend is looked up.
    """
    hot = hot_users(edges)
    pairs = pairs_with_degrees(edges, hot)
    if wanted is not None:
        pairs = pairs.join(_wanted_keys(wanted), ["user_a", "user_b"], "left_semi")
    counts = closing_counts(pairs, edges, hot)
    return counts if include_zero else counts.where(F.col("mutual_count") > 0)


def select_pairs(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of a pair table whose pair is wanted; ``wanted`` has ``x, y`` in either order."""
    return counts.join(_wanted_keys(wanted), ["user_a", "user_b"], "left_semi")


def mutual_friends_of(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """``user_a, user_b, friend_id`` for a short, bounded list of ``pairs``.

    ``pairs`` (``user_a, user_b``) is broadcast, so only the two endpoints'
    edges are kept, map-side; an id both endpoints list appears twice under
    its pair.  The caller bounds ``pairs`` (a top-k or a single request).
    """
    ends = pairs.select("user_a", "user_b", F.explode(F.array("user_a", "user_b")).alias("user_id"))
    listed = edges.join(F.broadcast(ends), "user_id")
    return (
        listed.groupBy("user_a", "user_b", "friend_id").agg(F.count("*").alias("ends"))
        .where(F.col("ends") == 2).select("user_a", "user_b", "friend_id")
    )


def mutual_friend_lists(rows: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual``: ascending ids of the mutual friends of each friendship."""
    return rows.groupBy("user_a", "user_b").agg(F.array_sort(F.collect_list("friend_id")).alias("mutual"))


def mutual_friends_text(lists: DataFrame) -> DataFrame:
    """Report form: ``pair`` 'a,b' and ``friends`` 'c1, c2, ...'."""
    return lists.select(
        _pair_key().alias("pair"),
        F.array_join(F.transform("mutual", lambda c: c.cast("string")), ", ").alias("friends"),
    )


def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` friendships with most mutual friends, ties to smaller ids.

    A global ordering with a limit plans as a per-partition top-k and a merge
    of ``k`` rows per partition, never a full sort.
    """
    return counts.orderBy(F.desc("mutual_count"), "user_a", "user_b").limit(k)


def top_count_levels(counts: DataFrame, k: int = 10) -> DataFrame:
    """One friendship (smallest ids) for each of the ``k`` highest distinct counts."""
    firsts = counts.groupBy("mutual_count").agg(F.min(F.struct("user_a", "user_b")).alias("first"))
    return (
        firsts.orderBy(F.desc("mutual_count")).limit(k)
        .select(F.col("first.user_a").alias("user_a"), F.col("first.user_b").alias("user_b"), "mutual_count")
    )


def sorted_pair_counts(counts: DataFrame) -> DataFrame:
    """``pair, mutual_count`` ordered by the text of the pair key ('1,10' before '1,2')."""
    return counts.select(_pair_key().alias("pair"), "mutual_count").orderBy("pair")


def count_histogram(counts: DataFrame) -> DataFrame:
    """``mutual_count, friendships``: how many friendships have each count."""
    return counts.groupBy("mutual_count").agg(F.count("*").alias("friendships"))


def triangle_total(pairs: DataFrame) -> DataFrame:
    """One row ``triangles``: sets of three users who are pairwise friends.

    Friendships are symmetric, so the same edge-by-edge closing finds, for each
    friendship (a, b), the common friends c; keeping c > b counts every
    triangle a < b < c exactly once.
    """
    both_ways = pairs.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id")).unionByName(
        pairs.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"))
    )
    hot = hot_users(both_ways)
    closing = closing_ids(pairs_with_degrees(both_ways, hot), both_ways, hot)
    return closing.where(F.col("friend_id") > F.col("user_b")).agg(F.count("*").alias("triangles"))
