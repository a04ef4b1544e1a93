"""Bounded-window ordering helpers against brute force on made-up values with odd cases."""

import random


from rangeloom.operators.ordering import dominance_counts, running_sum, with_next_value


def test_next_value_across_bucket_levels(spark):
    rnd = random.Random(3)
    values = sorted({rnd.randrange(-5000, 5000) for _ in range(400)} | {-(2**31), 2**31 - 1, 0})
    groups = [(g, v) for g in ("a", "b") for v in values if (v + len(g)) % 3]
    df = spark.createDataFrame(groups, "g string, v long")
    got = {(r.g, r.v): r.next_value for r in with_next_value(df, "v", ["g"], value_bits=32, bucket_bits=4).collect()}
    for g in ("a", "b"):
        vs = sorted(v for gg, v in groups if gg == g)
        for a, b in zip(vs, vs[1:] + [None]):
            assert got[(g, a)] == b


def test_running_sum_matches_cumulative_sum(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["hot", "hot", "hot", "x", "y"]), i, rnd.randrange(0, 100)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {(r.k, r.o): r.running_sum for r in running_sum(df, ["k"], ["o"], "v", partitions=5).collect()}
    totals = {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        totals[k] = totals.get(k, 0) + v
        assert got[(k, o)] == totals[k]


def test_dominance_counts_match_brute_force(spark):
    rnd = random.Random(11)
    pts = [(i, rnd.randrange(-50, 50), t) for i, t in enumerate(rnd.sample(range(10_000), 300))]
    df = spark.createDataFrame(pts, "k long, x int, y long")
    got = {r.k: r.dominated_by for r in dominance_counts(df, "k", "x", "y").collect()}
    for k, x, y in pts:
        assert got[k] == sum(1 for _, x2, y2 in pts if x2 < x and y2 > y)


def test_next_value_over_full_64_bit_range(spark):
    rnd = random.Random(9)
    values = sorted({rnd.randrange(-(2**63), 2**63) for _ in range(300)} | {-(2**63), 2**63 - 1, 0, 1, 2})
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: r.next_value for r in with_next_value(df, "v", [], value_bits=64, bucket_bits=20).collect()}
    assert got == dict(zip(values, values[1:] + [None]))
