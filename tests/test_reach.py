"""Walks over the friend graph against plain Python on random graphs."""

import random
from collections import deque

import pytest
from tessera.plans import friends


def random_graph(seed, n=60, m=150):
    """Made-up friendships: a dense group, a sparse rest, a long path and a hub."""
    rng = random.Random(seed)
    pairs = {tuple(sorted(rng.sample(range(n), 2))) for _ in range(m)}
    pairs |= {(a, b) for a in range(8) for b in range(a + 1, 8)}
    pairs |= {(i, i + 1) for i in range(n, n + 15)} | {(200, i) for i in range(n)}
    return pairs


def brute_cores(pairs):
    left = {}
    for a, b in pairs:
        left.setdefault(a, set()).add(b)
        left.setdefault(b, set()).add(a)
    cores, k = {}, 0
    while left:
        low = [u for u, f in left.items() if len(f) <= k]
        if not low:
            k += 1
        for u in low:
            cores[u] = k
            for f in left.pop(u):
                left[f].discard(u)
    return cores


def test_graph_jobs_on_lists(spark, odd_dir):
    edges = [tuple(r) for r in friends.friend_edges(spark, odd_dir).collect()]
    listed = set(edges)
    users = {r.user_id for r in spark.read.parquet(f"{odd_dir}/friend_lists.parquet").collect()}
    pairs = {(a, b) for a, b in listed if a < b and (b, a) in listed}
    cores = brute_cores(pairs)
    got = friends.user_core_numbers(spark, odd_dir).collect()
    assert {tuple(r) for r in got} == {(u, cores.get(u, 0)) for u in users} and len(got) == len(users)

    near = {}
    for a, b in pairs:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    starts = sorted(users)[-3:]
    far, queue = dict.fromkeys(starts, 0), deque(starts)
    while queue:
        u = queue.popleft()
        for v in near.get(u, ()):
            if v not in far:
                far[v] = far[u] + 1
                queue.append(v)
    got = friends.degrees_of_separation(spark, odd_dir).collect()
    assert {tuple(r) for r in got} == {(u, far.get(u)) for u in users} and len(got) == len(users)

    lists = {}
    for a, b in edges:
        lists.setdefault(a, []).append(b)
    everyone = users | {b for _, b in edges}
    score = dict.fromkeys(everyone, 1 / len(everyone))
    for _ in range(150):
        lost = sum(s for u, s in score.items() if u not in lists)
        new = dict.fromkeys(everyone, (0.15 + 0.85 * lost) / len(everyone))
        for u, own in lists.items():
            for v in own:
                new[v] += 0.85 * score[u] / len(own)
        score = new
    got = {r.user_id: r.score for r in friends.user_influence(spark, odd_dir).collect()}
    assert got.keys() == everyone and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[u] / s - 1) for u, s in score.items()) < 1e-4


def groups_by_walking(edges, users):
    """Groups by walking from every user, forward and backward."""
    def reach(start, step):
        seen, stack = {start}, [start]
        while stack:
            new = step.get(stack.pop(), set()) - seen
            seen |= new
            stack += new
        return seen

    ahead, back = {}, {}
    for a, b in edges:
        ahead.setdefault(a, set()).add(b)
        back.setdefault(b, set()).add(a)
    return {(u, min((reach(u, ahead) & reach(u, back)) & users)) for u in users}


def test_no_friends_at_all(spark, tmp_path):
    spark.createDataFrame([(1, None), (2, "1"), (3, "x")], "user_id long, friends string").write.parquet(str(tmp_path / "friend_lists.parquet"))
    assert {tuple(r) for r in friends.user_core_numbers(spark, str(tmp_path)).collect()} == {(1, 0), (2, 0), (3, 0)}
    assert {tuple(r) for r in friends.degrees_of_separation(spark, str(tmp_path), starts=[2, 9]).collect()} == {(1, None), (2, 0), (3, None)}
