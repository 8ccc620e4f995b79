"""Similar addresses, movies liked together and stored quartiles against plain Python."""

import datetime as dt
import random
from itertools import combinations

from pyspark.sql import functions as F

from tessera.operators import addresses, ratings
from tessera.plans import movies


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_near_equal_texts_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = {"", "a", "ab", "é😀", "aaaaaaaaaaaa", "aaaaaaaaaaaaaa", "aaaaaaaaaa", "x" * 400}
    for _ in range(60):
        text = "".join(rng.choices("abcé ", k=rng.choice([2, 5, 8, 9, 10, 11, 14, 30])))
        texts.add(text)
        for _ in range(3):
            i = rng.randrange(len(text) + 1)
            text = text[:i] + rng.choice(["", "z", "a"]) + text[i + rng.randrange(2):]
            texts.add(text)
    got = addresses.near_equal(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    want = {(a, b, edits(a, b)) for a, b in combinations(sorted(texts, key=str.encode), 2) if abs(len(a) - len(b)) < 3 and edits(a, b) <= 2}
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_addresses_of_one_town_are_not_all_compared(spark):
    # Made-up addresses that differ in their numbers alone.
    rng = random.Random(5)
    texts = {f"{rng.randrange(1000, 10000)} Oak StTroy, NY {rng.randrange(10000, 100000)}" for _ in range(1500)}
    keys = addresses.search_keys(spark.createDataFrame([(t,) for t in texts], "text string"))
    per_key = keys.groupBy("key").count()
    assert per_key.agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0] < 10 * len(texts)


def test_movies_liked_together_equal_a_full_count(spark):
    rng = random.Random(8)
    rows = [(u, i, float(rng.choice([3, 4, 5])), t) for u in range(38) for i in range(7) for t in range(2) if rng.random() < 0.6]
    rows += [(100, 1, 2.0, 5), (101, 1, 5.0, 5), (101, 1, 3.0, 5)]
    last = {}
    for u, i, r, t in rows:
        last[u, i] = max(last.get((u, i), (-1, 0.0)), (t, r))
    liked = {u: {i for (v, i), (_, r) in last.items() if v == u and r >= 4} for u, _, _, _ in rows}
    want = {}
    for n in range(2, 8):
        for items in combinations(range(7), n):
            users = sum(set(items) <= own for own in liked.values())
            if users * 4 >= len(liked):
                want[items] = users
    table = spark.createDataFrame(rows, "user_id int, item_id int, rating double, rated_at long")
    got = ratings.liked_together(table, one_in=4).collect()
    assert {tuple(r["items"]): r.users for r in got} == want and len(got) == len(want) > 5
    assert ratings.liked_together(table.limit(0)).count() == 0


def test_quartiles_of_merged_months(spark, sf_small):
    got = movies.genre_rating_quartiles(spark, sf_small).collect()
    kinds = {r.item_id: set(r.genre_list.split("|")) for r in spark.read.parquet(f"{sf_small}/movies.parquet").collect()}
    own = {}
    for r in spark.read.parquet(f"{sf_small}/ratings.parquet").collect():
        year = dt.datetime.fromtimestamp(r.rated_at, dt.timezone.utc).year
        for genre in kinds.get(r.item_id, ()):
            own.setdefault((genre, year), []).append(r.rating)
    assert {(r.genre, r.year): r.ratings for r in got} == {k: len(v) for k, v in own.items()}
    for r in got:
        values = own[r.genre, r.year]
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in values
            assert sum(v <= q for v in values) >= (p - 0.01) * len(values) and sum(v < q for v in values) <= (p + 0.01) * len(values)


def test_continuous_values_stay_within_the_rank_error(spark):
    rows = spark.range(300_000).select(F.lit(1).alias("item_id"), F.rand(3).alias("rating"), (F.col("id") % 365 * 86_400).alias("rated_at"))
    catalogue = spark.createDataFrame([(1, "Drama|Drama|War")], "item_id int, genre_list string")
    months = ratings.monthly_summaries(rows, catalogue)
    got = ratings.period_quartiles(months, F.lit("all")).collect()
    assert {(r.genre, r.ratings) for r in got} == {("Drama", 300_000), ("War", 300_000)}
    assert all(abs(r.q1 - 0.25) < 0.012 and abs(r.median - 0.5) < 0.012 and abs(r.q3 - 0.75) < 0.012 for r in got)
