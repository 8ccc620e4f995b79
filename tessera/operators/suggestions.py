"""People a user may know: those who share the most listed ids with them.

Two users who list a common id share it.  Ids that few users list are paired user by
user, in the task that ranks the pairs.  A celebrity's fans would make too many pairs, but fans of the same celebrities
are alike: they are ranked once for each combination of celebrities, and every fan is
offered the first of that ranking.  Who already lists nearly all of those gets a full
count instead, so no suggestion is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import hot_users, in_degrees, out_degrees, popular_ids
from tessera.operators.skew import heavy_keys, salted_join

# Pairs of users that one task counts, about, and listed ids of one user from which on several tasks share the user.
TASK_PAIRS = 2_000_000
PART_IDS = 100_000


def friend_suggestions(edges: DataFrame, k: int = 10, hub_fans: int = 1_000, width: int = 50) -> DataFrame:
    """``user_id, suggested_id, mutual_count, rank``: up to ``k`` users that each user doesn't list.

    ``edges`` has distinct ``user_id, friend_id``.  Ranks follow the number of ids that
    both list, then the smaller id.  ``hub_fans`` and ``width`` (at least ``k``) change
    the work and never the result: ids listed by more than ``hub_fans`` users count as
    celebrities, and ``width`` of their fans are offered first.
    """
    popular = popular_ids(edges)
    hubs = in_degrees(edges).where(F.col("listed_by") > hub_fans).select("friend_id", F.lit(True).alias("hub"))
    marked = salted_join(edges, hubs, ["friend_id"], popular, "left", salt_by=["user_id"])
    to_hubs = marked.where("hub").select("user_id", F.col("friend_id").alias("hub"))
    fans = to_hubs.groupBy("user_id").agg(F.array_sort(F.collect_list("hub")).alias("hubs"))

    offered = _offered(fans, edges, width)
    tried = offered.groupBy("user_id").agg(F.count("*").alias("tried"), F.count_if(~F.col("listed")).alias("free"))
    short = tried.where((F.col("tried") == width) & (F.col("free") < k)).select("user_id")
    candidates = (
        _by_all_hubs(short, to_hubs, popular)
        .join(edges.withColumnRenamed("friend_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti")
        .unionByName(_by_shared_ids(marked.where("hub IS NULL").select("user_id", "friend_id"), fans, edges, k))
        .unionByName(offered.where(~F.col("listed")).drop("listed"))
    )
    # A pair found in two ways has its full count in one of them, or k better ones there.
    counted = candidates.groupBy("user_id", "suggested_id").agg(F.max("mutual_count").alias("mutual_count"))
    order = Window.partitionBy("user_id").orderBy(F.desc("mutual_count"), "suggested_id")
    return counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _by_shared_ids(edges: DataFrame, fans: DataFrame, listed: DataFrame, k: int) -> DataFrame:
    """The best ``k`` or more for every user, with full counts, of those who share an id of ``edges`` and aren't ``listed``.

    Everyone who lists an id gets the whole list of the others as one row, so that pairs exist only in the task that counts
    them.  ``extra`` tells what a row's ids mean: 0 for one shared id, more for that many shared celebrities, -1 for listed ids.
    """
    starred = salted_join(edges, fans, ["user_id"], hot_users(edges), "left", salt_by=["friend_id"])
    star = F.when(F.col("hubs").isNotNull(), F.struct("user_id", "hubs"))
    by_id = starred.groupBy("friend_id").agg(F.collect_list("user_id").alias("others"), F.collect_list(star).alias("stars"))
    shared = by_id.select(F.explode("others").alias("user_id"), "others", F.lit(0).alias("extra"))
    two_stars = by_id.where(F.size("stars") > 1).select(F.explode("stars").alias("one"), "stars").select("one", F.explode("stars").alias("two"))
    famous = two_stars.where("one.user_id <> two.user_id").select(
        "one.user_id", F.array("two.user_id").alias("others"), F.size(F.array_intersect("one.hubs", "two.hubs")).alias("extra")).where("extra > 0")
    own = listed.select("user_id", F.array("friend_id").alias("others"), F.lit(-1).alias("extra"))

    # Who lists very many ids is served by several tasks, each for a part of the candidates.
    long_lists = out_degrees(edges).where(F.col("degree") > PART_IDS).select("user_id", F.ceil(F.col("degree") / PART_IDS).cast("int").alias("parts"))
    of_part = lambda p: F.struct(p.alias("part"), F.filter("others", lambda x: F.pmod(F.xxhash64(x), F.col("parts")) == p).alias("others"))
    whole = F.array(F.struct(F.lit(0).alias("part"), F.col("others").alias("others")))
    dealt = shared.unionByName(famous).unionByName(own).join(F.broadcast(long_lists), "user_id", "left").select(
        "user_id", "extra", F.inline(F.when(F.col("parts").isNull(), whole).otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), of_part))))
    pairs = in_degrees(edges).select(F.sum(F.col("listed_by") * F.col("listed_by"))).first()[0] or 0
    counted = (
        dealt.repartition(1 + pairs // TASK_PAIRS, "user_id", "part")
        .select("user_id", "part", "extra", F.explode("others").alias("suggested_id"))
        .groupBy("user_id", "part", "suggested_id")
        .agg(F.count_if(F.col("extra") == 0).alias("shared"), F.max("extra").alias("famous"), F.min("extra").alias("listed"))
        .where("shared > 0 AND listed >= 0 AND user_id <> suggested_id")
        .select("user_id", "part", "suggested_id", (F.col("shared") + F.col("famous")).alias("mutual_count"))
    )
    best = Window.partitionBy("user_id", "part").orderBy(F.desc("mutual_count"), "suggested_id")
    return counted.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k).select("user_id", "suggested_id", "mutual_count")


def _offered(fans: DataFrame, edges: DataFrame, width: int) -> DataFrame:
    """For every fan the ``width`` users who share the most celebrities, and whether they are ``listed``."""
    by_id = Window.partitionBy("hubs").orderBy("user_id")
    first = fans.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= width).select(
        F.col("hubs").alias("others"), F.col("user_id").alias("suggested_id"))
    groups = fans.groupBy("hubs").agg(F.count("*").alias("n"))
    members = groups.select("hubs", F.explode("hubs").alias("hub"))
    near = members.join(members.withColumnRenamed("hubs", "others"), "hub").groupBy("hubs", "others").agg(F.count("*").alias("mutual_count"))
    best = Window.partitionBy("hubs").orderBy(F.desc("mutual_count"), "suggested_id")
    ranking = near.join(first, "others").withColumn("n", F.row_number().over(best)).where(F.col("n") <= width).drop("n", "others")
    offers = salted_join(fans, ranking, ["hubs"], heavy_keys(groups, ["hubs"], "n"), salt_by=["user_id"]).drop("hubs")
    known = edges.select("user_id", F.col("friend_id").alias("suggested_id"), F.lit(True).alias("known"))
    listed = F.col("known").isNotNull() | (F.col("user_id") == F.col("suggested_id"))
    return offers.join(known, ["user_id", "suggested_id"], "left").select("user_id", "suggested_id", "mutual_count", listed.alias("listed"))


def _by_all_hubs(users: DataFrame, to_hubs: DataFrame, popular: DataFrame) -> DataFrame:
    """How many celebrities each of ``users`` shares with every other fan."""
    wanted = to_hubs.join(users, "user_id")
    fans = to_hubs.withColumnRenamed("user_id", "suggested_id")
    shared = salted_join(fans, wanted, ["hub"], popular.withColumnRenamed("friend_id", "hub"), salt_by=["suggested_id"])
    return shared.where("user_id <> suggested_id").groupBy("user_id", "suggested_id").agg(F.count("*").alias("mutual_count"))
