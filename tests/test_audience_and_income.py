"""Audience curves and teachers' income against direct counts, on rows made up for the tests."""

import random
from itertools import groupby

import pytest

from learnlytics.plans import audience, sales

PLAY = "uid long, cwareid long, videoid long, ps long, pe long"


def test_audience_example(spark):
    plays = spark.createDataFrame([(1, 7, 8, 0, 10), (1, 7, 8, 5, 15), (2, 7, 8, 5, 10), (3, 7, 8, 4, 4), (3, 7, 9, 9, 2)], PLAY)
    assert sorted(map(tuple, audience.audience_curve(plays).collect())) == [(7, 8, 0, 5, 1, 1), (7, 8, 5, 10, 2, 3), (7, 8, 10, 15, 1, 1)]


def test_audience_equals_counting_each_second(spark):
    """Repeated plays, positions below 0, gaps, and one viewer who follows another without a change in numbers."""
    rng = random.Random(5)
    rows = [(rng.randrange(5), 1, v, s, s + rng.randrange(-2, 9)) for v in range(3) for s in (rng.randrange(-5, 40) for _ in range(12))]
    rows += rows[:6] + [(1, 2, 0, 0, 5), (2, 2, 0, 5, 9)]
    expected = []
    for video in {r[1:3] for r in rows}:
        level = lambda t: [r[0] for r in rows if r[1:3] == video and r[3] <= t < r[4]]
        for (viewers, plays), run in groupby(range(-6, 60), lambda t: (len(set(level(t))), len(level(t)))):
            run = list(run)
            if plays:
                expected.append((*video, run[0], run[-1] + 1, viewers, plays))
    assert sorted(map(tuple, audience.audience_curve(spark.createDataFrame(rows, PLAY)).collect())) == sorted(expected)


def test_income_is_divided_by_price(spark):
    """A repeated line, an order on two days, several teachers of a course, none, and orders that do not count."""
    cart = [
        (1, 10, "30.00", "d1"), (2, 10, "10.00", "d1"), (2, 10, "10.00", "d1"), (1, 11, "5.00", "d1"), (9, 11, "5.00", "d2"),
        (1, 12, "5.00", "d1"), (1, 13, "free", "d1"), (1, 14, "0.00", "d1"),
    ]
    paid = [(10, "36.00"), (11, "4.00"), (11, "4.00"), (11, "2.00"), (13, "1.00"), (14, "1.00"), (15, "7.00")]
    found = sales.income_by_teacher(
        spark.createDataFrame([(*r, "webA") for r in cart], "courseid long, orderid long, sellmoney string, dt string, dn string"),
        spark.createDataFrame([(*r, "d1", "webA") for r in paid], "orderid long, paymoney string, dt string, dn string"),
        spark.createDataFrame([(1, 100, "d1", "webA"), (2, 300, "d1", "webA"), (2, 200, "d1", "webA"), (9, 100, "d1", "webA")], "courseid long, teacherid long, dt string, dn string"),
    )
    found = {r.teacherid: (r.orders, r.cart_rows, r.income) for r in found.collect()}
    assert found == {100: (2, 2, pytest.approx(30)), 200: (1, 1, pytest.approx(9)), None: (1, 1, pytest.approx(3))}
