"""Fair business ratings against the exact least-squares solution in numpy."""

import random

import numpy as np
import pytest

from tessera.operators.fair_ratings import fair_ratings
from tessera.operators.skew import ROWS_PER_TASK_CONF


def solved(rows, shrink=5.0):
    """Ratings from the normal equations of all effects at once."""
    rows = [(u, b, float(s)) for _, u, b, s in {r[0]: r for r in rows}.values() if s != "bad"]
    users, shops = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(shops) + len(users)))
    for i, (u, b, _) in enumerate(rows):
        design[i, shops.index(b)] = design[i, len(shops) + users.index(u)] = 1
    stars = np.array([r[2] for r in rows])
    effects = np.linalg.solve(design.T @ design + shrink * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    return {b: (int(design[:, i].sum()), stars.mean() + effects[i]) for i, b in enumerate(shops)}


@pytest.mark.parametrize("rows_per_task", ["4000000", "20"])
def test_ratings_solve_the_least_squares_problem(spark, rows_per_task):
    rng = random.Random(5)
    # Made-up reviews: a landmark with a third of them, a harsh reviewer, unreadable stars, copies.
    rows = [(f"r{i}", f"u{rng.randrange(40) if i % 7 else 0}", f"b{rng.randrange(25) if i % 3 else 0}",
             rng.choice(["1", " 5.0", "4", "3.5", "bad"]) if i % 7 else "1") for i in range(900)]
    rows.append(("last", "only here", "alone", "5"))
    spark.conf.set(ROWS_PER_TASK_CONF, rows_per_task)
    try:
        table = spark.createDataFrame(rows + rows[:50], "review_id string, user_id string, business_id string, stars string")
        got = {r.business_id: (r.reviews, r.rating) for r in fair_ratings(table).collect()}
    finally:
        spark.conf.unset(ROWS_PER_TASK_CONF)
    want = solved(rows)
    assert {b: n for b, (n, _) in got.items()} == {b: n for b, (n, _) in want.items()}
    assert max(abs(got[b][1] - want[b][1]) for b in want) <= 1e-4


def test_no_readable_stars_give_no_rows(spark):
    table = spark.createDataFrame([("r", "u", "b", "many")], "review_id string, user_id string, business_id string, stars string")
    assert fair_ratings(table).collect() == []
