"""Invented tables keep the shares, distributions and rank correlations of the given one."""

import datetime as dt
import random
from itertools import combinations

import numpy as np

from rangeloom import catalog
from rangeloom.plans.twin import synthetic_twin


def assert_alike(source, twin, categories=()):
    n = len(source)
    error = 0.01 + 3 / np.sqrt(n)
    assert len(twin) == n and list(twin.columns) == list(source.columns)
    for name in source.columns:
        a, b = source[name].dropna(), twin[name].dropna()
        assert abs(len(a) - len(b)) / n <= error
        if name in categories:
            shares, got = a.value_counts(normalize=True), b.value_counts(normalize=True)
            assert set(got.index) <= set(shares.index)
            assert (shares - got.reindex(shares.index).fillna(0)).abs().max() <= error
        elif len(a):
            a, b = np.sort(a.to_numpy()), np.sort(b.to_numpy())
            assert a[0] <= b[0] and b[-1] <= a[-1]
            upto = lambda x: np.searchsorted(x, a, "right") / len(x)
            assert np.abs(upto(a) - upto(b)).max() <= error
    for pair in combinations([c for c in source.columns if c not in categories], 2):
        ranks = [t[list(pair)].dropna().rank().corr().iloc[0, 1] for t in (source, twin)]
        assert abs(ranks[0] - ranks[1]) <= 2 * error, pair


def test_order_lines(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    source = catalog.order_line_values(spark, folder).toPandas()
    twin = catalog.synthetic_twin(spark, folder).toPandas()
    for table in (source, twin):
        table["ship_date"] = table["ship_date"].map(lambda d: d and d.toordinal()).astype(float)
    assert_alike(source, twin, ["flag"])
    assert len(twin.merge(source.drop_duplicates())) < 0.01 * len(source)
    # The flag follows from the date, and still does.
    gap = lambda t: t.groupby("flag")["ship_date"].mean()
    assert (gap(source) - gap(twin)).abs().max() < 0.2 * source["ship_date"].std()


def test_odd_columns_and_any_partitioning(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        x = rng.gauss(0, 1)
        rows.append((
            float("nan") if i % 7 == 0 else x,
            None if i % 3 == 0 else int(x * 3),
            0.0 if i % 2 else rng.random() - x,
            None,
            4,
            rng.choice(["a", "A ", "", None]),
            dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 9)),
        ))
    schema = "id double, `a.b` int, r1 double, nothing double, same long, c0 string, d date"
    table = spark.createDataFrame(rows, schema)
    twin = synthetic_twin(table.repartition(3))
    assert twin.schema.simpleString() == table.schema.simpleString()
    assert sorted(map(str, twin.collect())) == sorted(map(str, synthetic_twin(table.repartition(7, "d")).collect()))
    frames = [t.drop("d", "nothing").toPandas() for t in (table, twin)]
    assert_alike(*(f.drop(columns="same") for f in frames), ["c0"])
    assert set(frames[1]["same"]) == {4}
    assert twin.where("nothing IS NOT NULL").count() == 0
    assert synthetic_twin(table.limit(0)).count() == 0
    assert synthetic_twin(table.select("c0")).distinct().count() == 4
