"""Row verification against a row-by-row brute force over the test tables."""

import datetime as dt
import os
import re

import pytest

from rangeloom.operators.batch import generate_batch
from rangeloom.operators.verify import rule_findings
from rangeloom.sources.tables import read_parquet_table


def _float32(x):
    import numpy as np

    return float(np.float32(x))


def _expected(rows, runs):
    ok_runs = {}
    for r in runs:
        if r.exit_code == 0:
            ok_runs[r.run_id] = r
    out = []
    for row in rows:
        i = row.ID
        ns = []
        if i is not None:
            ns = [r.num_rows for r in ok_runs.values() if r.op_time == row.op_time and r.start_id is not None
                  and r.start_id <= i < r.start_id + r.num_rows]
        broken = []
        if not ns:
            broken.append("no_run")

        def all_broken(check):
            return all(not check(n) for n in ns)

        c, s, rnd = row.CLUSTERED, row.SCATTERED, row.RANDOMISED
        if all_broken(lambda n: c is not None and c == _float32((i - 1) / n)):
            broken.append("clustered")
        if all_broken(lambda n: s is not None and s == _float32(abs(i - (1 % n)))):
            broken.append("scattered")
        if all_broken(lambda n: rnd is not None and rnd == int(rnd) and 0 <= rnd <= n - 1):
            broken.append("randomised")
        if not (row.RANDOM_STRING is not None and re.fullmatch(r"[A-Za-z]{50}", row.RANDOM_STRING)):
            broken.append("random_string")
        if i is None or row.SMALL_VC != " " * max(0, 49 - i) + str(i):
            broken.append("small_vc")
        if row.PADDING != "x" * 50:
            broken.append("padding")
        out.append(tuple(broken))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rule_findings_match_brute_force(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    table = read_parquet_table(spark, tables, "random_data")
    runs = read_parquet_table(spark, tables, "load_runs")
    got = sorted((tuple(r.rules) for r in rule_findings(table, runs).collect()))
    assert got == sorted(_expected(table.collect(), runs.collect()))


def test_rows_are_checked_under_every_run_that_holds_their_id(spark):
    # Three runs of one load time overlap, across the border of an ID bucket; the rows are valid under one of them each.
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    start = 2**20 - 6
    runs = spark.createDataFrame(
        [(1, 0, start, 10, at), (2, 0, start + 4, 20, at), (3, 0, start + 4, 5, at), (4, 1, start, 99, at)],
        "run_id long, exit_code int, start_id long, num_rows long, op_time timestamp",
    )
    table = generate_batch(spark, start, 10, op_time=at).union(generate_batch(spark, start + 4, 20, op_time=at))
    table = table.union(generate_batch(spark, start + 4, 5, op_time=at)).union(generate_batch(spark, start, 99, op_time=at).where(f"ID = {start + 50}"))
    table = table.union(generate_batch(spark, start, 20, op_time=at).limit(1).selectExpr(*[c if c != "RANDOM_STRING" else "'too short' AS RANDOM_STRING" for c in table.columns]))
    rows = table.collect()
    got = sorted(tuple(r.rules) for r in rule_findings(table, runs).collect())
    assert got == sorted(_expected(rows, runs.collect()))
    assert len(got) == len(rows) and got.count(()) == 35
