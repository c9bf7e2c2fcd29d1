"""Figures about learners against direct computations, on rows made up for the tests."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from learnlytics.plans import difficulty, learners


def solve_scale(answers):
    """Ability and difficulty of each user and question by Newton steps on all of them at once."""
    users, questions = sorted({u for u, _, _ in answers}), sorted({q for _, q, _ in answers})
    x, size = np.zeros(len(users) + len(questions)), len(users)
    for _ in range(60):
        slope, bend = -x, -np.eye(len(x))
        for u, q, right in answers:
            i, j = users.index(u), size + questions.index(q)
            p = 1 / (1 + np.exp(x[j] - x[i]))
            slope[i] += right - p
            slope[j] -= right - p
            bend[np.ix_([i, j], [i, j])] -= p * (1 - p) * np.array([[1, -1], [-1, 1]])
        x = x - np.linalg.solve(bend, slope)
    return dict(zip(users, x)), dict(zip(questions, x[size:]))


def test_difficulty_scale(spark):
    """Tenants with shared ids, a question that everybody gets right, a user apart, repeated rows and unusable answers."""
    rng, rows = random.Random(2), []
    for dn, users in (("webA", 25), ("webB", 9)):
        for u in range(users):
            for q in rng.sample(range(12), 7):
                rows.append((u, q, 1 if q == 3 else int(rng.random() < (u + 1) / (q + u + 2)), dn))
    rows += [(900, 900, 1, "webA")] * 300 + [(1, 2, 0, "webB")] * 5
    answers = spark.createDataFrame(rows + [(1, 2, None, "webA"), (1, 77, 2, "webA")], "userid long, questionid long, question_answer int, dn string")
    found = {(r.kind, r.id, r.dn): r for r in difficulty.difficulty_scale(answers).collect()}
    assert len(found) == sum(len({r[i] for r in rows if r[3] == dn}) for i in (0, 1) for dn in ("webA", "webB"))
    for dn in ("webA", "webB"):
        own = [r[:3] for r in rows if r[3] == dn]
        for kind, at, values, sign in (("user", 0, solve_scale(own)[0], 1), ("question", 1, solve_scale(own)[1], -1)):
            for key, value in values.items():
                row, mine = found[kind, key, dn], [r for r in own if r[at] == key]
                assert (row.answers, row.right_answers) == (len(mine), sum(r[2] for r in mine))
                assert row.level == pytest.approx(1 / (1 + np.exp(-sign * value)), abs=1e-6)


def test_scale_without_answers(spark):
    none = spark.createDataFrame([(1, 1, None, "webA")], "userid long, questionid long, question_answer int, dn string")
    assert difficulty.difficulty_scale(none).isEmpty()


def test_recommendation_example(spark):
    watched = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 11), (3, 13)], "uid long, cwareid long")
    found = {(r.uid, r.position): (r.cwareid, r.score) for r in learners.recommend(watched).collect()}
    assert (found[1, 1], found[1, 2]) == ((12, 2), (13, 1)) and (1, 3) not in found


@pytest.mark.parametrize("most", [2, 50])
def test_recommendations_equal_pairs_of_users(spark, most):
    """Many ties, repeated rows, users with the same history, one who watched everything and rows without a user."""
    rng = random.Random(4)
    rows = [(u, int(rng.random() ** 2 * 12)) for u in range(40) for _ in range(rng.randrange(1, 6))] + [(99, c) for c in range(12)]
    seen = defaultdict(set)
    for u, c in rows:
        seen[u].add(c)
    expected = set()
    for u in seen:
        scores = defaultdict(int)
        for other, c in itertools.product(seen, range(12)):
            if c in seen[other] - seen[u]:
                scores[c] += len(seen[u] & seen[other])
        best = sorted((-s, c) for c, s in scores.items() if s)[:most]
        expected |= {(u, c, -s, i) for i, (s, c) in enumerate(best, 1)}
    watched = spark.createDataFrame(rows + rows[:9] + [(None, 3)], "uid long, cwareid long")
    assert {tuple(r) for r in learners.recommend(watched, most).collect()} == expected


def test_retention_over_years(spark):
    """Active weeks lie before, in and up to three years after the week of registration."""
    members = spark.createDataFrame([(1, "2021-01-04 00:00:00"), (1, "2021-01-12 00:00:00"), (2, "2021-01-10 23:59:59"), (3, "soon"), (4, None), (5, "2021-01-11 00:00:00")], "uid long, register string")
    answers = spark.createDataFrame(
        [(1, "2021-01-03 23:59:59"), (1, "2021-01-04 00:00:00"), (2, "2021-01-05 10:00:00"), (2, "2021-01-05 10:00:00"), (2, "2024-01-01 00:00:00"), (3, "2021-01-05 10:00:00"), (5, "no")],
        "userid long, lasttime string",
    )
    feed = spark.createDataFrame([], "msg_id long, kpartition int, arrival timestamp, value string")
    found = {(str(r.cohort_week), r.week_no): (r.members, r.active, r.retention) for r in learners.retention(members, learners.active_weeks(answers, feed, feed)).collect()}
    assert found == {("2021-01-04", 0): (2, 2, 1.0), ("2021-01-04", 156): (2, 1, 0.5), ("2021-01-11", 0): (1, 0, 0.0)}
