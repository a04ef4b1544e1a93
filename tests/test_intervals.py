"""Joining points to containing intervals through ID buckets, against brute force on made-up values."""

import random

from rangeloom.operators.intervals import interval_join


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(4)
    points = [(rnd.choice("ab"), rnd.randrange(-300, 300)) for _ in range(400)] + [("a", None)]
    intervals = []
    for i in range(60):
        s = rnd.randrange(-320, 320)
        intervals.append((i, rnd.choice("abc"), s, s + rnd.randrange(0, 90)))
    p = spark.createDataFrame(points, "k string, x long")
    iv = spark.createDataFrame(intervals, "iv long, ik string, s long, e long")
    joined = interval_join(p, iv, ["k"], "x", ["ik"], "s", "e", "left", bucket_bits=4)
    got = sorted(((r.k, r.x, r.iv) for r in joined.collect()), key=repr)
    expected = []
    for k, x in points:
        hits = [i for i, ik, s, e in intervals if ik == k and x is not None and s <= x < e]
        expected += [(k, x, i) for i in hits] or [(k, x, None)]
    assert got == sorted(expected, key=repr)
