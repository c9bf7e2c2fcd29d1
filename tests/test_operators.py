"""Operators against brute force on small invented inputs."""

import random
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from learnlytics.operators.counting import two_stage_count
from learnlytics.operators.history import merge_history
from learnlytics.operators.intervals import merge_intervals, newly_covered
from learnlytics.operators.joins import broadcast_left_join, salted_left_join
from learnlytics.operators.lists import joined_sorted_values
from learnlytics.operators.ranges import lookup_range
from learnlytics.operators.topn import top_distinct_values, top_n_rows

intervals = st.lists(st.tuples(st.integers(0, 60), st.integers(1, 25)), min_size=1, max_size=12)


def brute_union(pairs):
    seconds = set()
    for s, e in pairs:
        seconds.update(range(s, e))
    return seconds


@settings(max_examples=15, deadline=None)
@given(intervals)
def test_merge_and_new_coverage_match_brute_force(spark, pairs):
    rows = [(1, i, s, s + w) for i, (s, w) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "k int, id int, s bigint, e bigint")
    merged = sorted((r.s, r.e) for r in merge_intervals(df.select("k", "s", "e"), ["k"]).collect())
    # merged islands are disjoint, non-touching and cover exactly the union
    assert all(a[1] < b[0] for a, b in zip(merged, merged[1:]))
    assert brute_union(merged) == brute_union([(s, e) for _, _, s, e in rows])
    fresh = newly_covered(df, ["k"], [F.col("s"), F.col("e"), F.col("id")], "s", "e", "new").collect()
    seen = set()
    for r in sorted(fresh, key=lambda r: (r.s, r.e, r.id)):
        span = set(range(r.s, r.e))
        assert r.new == len(span - seen)
        seen |= span


def test_top_distinct_values_keeps_ties(spark):
    df = spark.createDataFrame([(1, v) for v in [90, 90, 80, 70, 60]] + [(2, None), (2, 5)], "p int, v int")
    top = sorted((r.p, -1 if r.v is None else r.v, r.rk) for r in top_distinct_values(df, ["p"], "v", 3, descending=True).collect())
    assert top == [(1, 70, 3), (1, 80, 2), (1, 90, 1), (1, 90, 1), (2, -1, 2), (2, 5, 1)]
    low = sorted((r.p, r.v if r.v is not None else -1, r.rk) for r in top_distinct_values(df, ["p"], "v", 1, descending=False).collect())
    assert low == [(1, 60, 1), (2, -1, 1)]


def test_top_n_rows(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, 5, 2), (1, None, 3), (1, 7, 4), (2, 1, 5)], "g int, v int, id int")
    got = sorted((r.g, r.id, r.rownum) for r in top_n_rows(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id")], 2).collect())
    assert got == [(1, 1, 2), (1, 4, 1), (2, 5, 1)]


def test_joined_sorted_values(spark):
    df = spark.createDataFrame([("a", 10), ("a", 9), ("a", 10), (None, 3), ("b", 100)], "g string, u bigint")
    got = {r.g: r.ids for r in joined_sorted_values(df, ["g"], "u", "ids").collect()}
    assert got == {"a": "9,10,10", None: "3", "b": "100"}


def test_two_stage_count_equals_plain_count(spark):
    rng = random.Random(7)
    rows = [(42 if rng.random() < 0.4 else rng.randint(1, 30), "d") for _ in range(3000)]
    df = spark.createDataFrame(rows, "k int, d string")
    got = {r.k: r.num for r in two_stage_count(df, ["k", "d"]).collect()}
    assert got == dict(Counter(k for k, _ in rows))


def test_salted_and_broadcast_joins_equal_plain(spark):
    fact = spark.createDataFrame([(42, i % 3) for i in range(500)] + [(7, 0), (8, 1), (8, 1)], "k int, x int")
    dim = spark.createDataFrame([(42, "hot"), (42, "hot2"), (8, "e")], "k int, name string")
    plain = Counter(map(tuple, fact.join(dim, ["k"], "left").select("k", "x", "name").collect()))
    salted = Counter(map(tuple, salted_left_join(fact, dim, ["k"], 10).select("k", "x", "name").collect()))
    shipped = Counter(map(tuple, broadcast_left_join(fact, dim, ["k"], max_bytes=1).select("k", "x", "name").collect()))
    assert plain == salted == shipped


def _days(spark, rows):
    rows = [(u, None if p is None else Decimal(str(p)), lv, st, dn) for u, p, lv, st, dn in rows]
    return spark.createDataFrame(rows, "uid bigint, paymoney decimal(20,4), vip_level string, start_time string, dn string")


def test_history_merge_is_order_free_and_idempotent(spark):
    d1 = [(1, 10, "gold", "2024-03-01", "webA"), (2, 5, "silver", "2024-03-01", "webB")]
    d2 = [(1, None, "gold", "2024-03-03", "webA")]
    d3 = [(1, 2.5, "crown", "2024-03-02", "webA"), (1, 4, "gold", "2024-03-02", "webB")]
    days = [_days(spark, d) for d in (d1, d2, d3)]
    full = merge_history(None, days[0].unionByName(days[1]).unionByName(days[2]), ["uid", "dn"])
    expected = sorted(map(tuple, full.collect()))
    assert [r for r in expected if r[0] == 1 and r[5] == "webA"] == [
        (1, Decimal("10"), "gold", "2024-03-01", "2024-03-02", "webA"),
        (1, Decimal("12.5"), "crown", "2024-03-02", "2024-03-03", "webA"),
        (1, Decimal("12.5"), "gold", "2024-03-03", "9999-12-31", "webA"),
    ]
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0, 1]):
        history = None
        for i in order:
            history = merge_history(history, days[i], ["uid", "dn"])
        assert sorted(map(tuple, history.collect())) == expected


def test_range_lookup_matches_brute_force(spark):
    rng = random.Random(3)
    ranges, start = [], 0
    for i in range(60):
        start += rng.randint(1, 200000)
        end = start + rng.randint(0, 300000)
        ranges.append((start, end, f"r{i}"))
        start = end + 1
    numbers = [(i, rng.randint(0, start + 10)) for i in range(400)] + [(999, None)]
    rdf = spark.createDataFrame(ranges, "ip_start bigint, ip_end bigint, region string")
    ndf = spark.createDataFrame(numbers, "id int, n bigint")
    got = {r.id: r.region for r in lookup_range(ndf, "n", rdf, "ip_start", "ip_end", ["region"]).collect()}
    for i, n in numbers:
        want = next((reg for s, e, reg in ranges if n is not None and s <= n <= e), None)
        assert got[i] == want


def test_newly_covered_beside_stored_ranges(spark):
    """Many keys at once, one of them missing, against sets of seconds; stored ranges may touch or be absent."""
    from learnlytics.operators.intervals import newly_covered_beside

    rng, stored, plays, expected = random.Random(9), [], [], {}
    for key in [None, *range(150)]:
        at, seen = 0, set()
        for _ in range(rng.randrange(6)):
            at += rng.randrange(1, 15)
            end = at + rng.randrange(1, 12)
            stored.append((key, at, end))
            seen |= set(range(at, end))
            at = end
        for i, (start, end) in enumerate(sorted((s, s + rng.randrange(1, 40)) for s in [rng.randrange(60) for _ in range(rng.randrange(7))])):
            plays.append((key, i, start, end))
            expected[key, i] = len(set(range(start, end)) - seen)
            seen |= set(range(start, end))
    ranges = spark.createDataFrame(stored, "k int, s bigint, e bigint")
    rows = spark.createDataFrame(plays, "k int, id int, ps bigint, pe bigint")
    found = newly_covered_beside(rows, ranges, ["k"], [F.col("ps"), F.col("pe"), F.col("id")], "ps", "pe", ["id"], "new")
    assert {(r.k, r.id): r.new for r in found.collect()} == expected


def test_add_totals_merges_both_sides(spark):
    from learnlytics.operators.counting import add_totals

    stored = spark.createDataFrame([("a", 5), ("b", 1), (None, 2)], "k string, n bigint")
    batch = spark.createDataFrame([("a", 2), ("c", 4), (None, 1)], "k string, n bigint")
    got = {r.k: r.n for r in add_totals(stored, batch, ["k"], ["n"]).collect()}
    assert got == {"a": 7, "b": 1, "c": 4, None: 3}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3000), st.integers(1, 900)), min_size=1, max_size=20))
def test_bucketed_forms_equal_plain(spark, pairs):
    from learnlytics.operators.intervals import merge_intervals_bucketed, newly_covered_bucketed

    df = spark.createDataFrame([(1, i, s, s + w) for i, (s, w) in enumerate(pairs)], "k int, id int, s bigint, e bigint")
    order = [F.col("s"), F.col("e"), F.col("id")]
    plain = sorted(map(tuple, merge_intervals(df.select("k", "s", "e"), ["k"]).collect()))
    split = sorted(map(tuple, merge_intervals_bucketed(df.select("k", "s", "e"), ["k"], width=200).collect()))
    assert plain == split
    a = {r.id: r.new for r in newly_covered(df, ["k"], order, "s", "e", "new").collect()}
    b = {r.id: r.new for r in newly_covered_bucketed(df, ["k"], order, "s", "e", "new", width=200).collect()}
    assert a == b


def test_wide_text_is_not_broadcast(spark):
    fact, dim = spark.range(50).toDF("id"), spark.range(100).selectExpr("id", "repeat('x', 1000) AS pad")
    plans = [broadcast_left_join(fact, dim, ["id"], limit)._jdf.queryExecution().optimizedPlan().toString() for limit in (10_000, 10_000_000)]
    assert ["broadcast" in x for x in plans] == [False, True]
