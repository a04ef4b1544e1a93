"""Estimates from stored ID sketches against exact counts."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from rangeloom import catalog
from rangeloom.operators import id_sketches


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_changes_between_loads_are_within_the_stated_error(spark, data_dir, scale):
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    db.execute(f"CREATE VIEW random_data AS FROM '{data_dir}/{scale}/random_data.parquet'")
    exact = db.sql(f"SELECT epoch_us(op_time), epoch_us(next_op_time), only_here, only_next, in_both FROM ({id_sketches.CHANGES_BETWEEN_LOADS_SQL})").fetchall()
    found = catalog.load_sketches(spark, f"{data_dir}/{scale}")
    got = {r.a: r for r in found.select(F.unix_micros("op_time").alias("a"), F.unix_micros("next_op_time").alias("b"), "only_here", "only_next", "in_both").collect()}
    assert len(got) == len(exact) > 0
    for start, following, *counts in exact:
        assert got[start].b == following
        # Small loads are counted exactly; four standard errors otherwise.
        allowed = 0 if sum(counts) < 2**id_sketches.LOG_ENTRIES else 0.04 * sum(counts)
        assert all(abs(x - y) <= allowed for x, y in zip(got[start][2:], counts))


def test_large_loads_merge_in_any_order(spark):
    # Three made-up loads of 200,000 IDs, each sharing half of them with the next; one more has null IDs only.
    loads = [(day, f"2024-01-0{day} 00:00:00") for day in (1, 2, 3)]
    rows = spark.createDataFrame(loads, "day long, at string").select(
        F.to_timestamp("at").alias("op_time"), F.explode(F.sequence(F.col("day") * 100_000, F.col("day") * 100_000 + 199_999)).alias("ID")
    )
    table = rows.union(spark.sql("SELECT TIMESTAMP '2024-01-04 00:00:00', CAST(NULL AS BIGINT)"))
    sketches = id_sketches.id_sketches(table).cache()
    changes = [tuple(r)[2:] for r in id_sketches.changes_between_loads(sketches).orderBy("op_time").collect()]
    for got, exact in zip(changes, [(100_000, 100_000, 100_000)] * 2 + [(200_000, 0, 0)], strict=True):
        assert all(abs(x - y) <= 0.04 * sum(exact) for x, y in zip(got, exact))
    times = [r.op_time for r in sketches.select("op_time").collect()]
    estimates = set()
    for seed in range(3):
        order = random.Random(seed).sample(times, len(times))
        choices = spark.createDataFrame([(t, 1) for t in order], "op_time timestamp, choice long")
        merged = id_sketches.merged_sketches(sketches.repartition(seed + 1), choices)
        estimates.add(merged.select(F.theta_sketch_estimate("ids")).first()[0])
    assert len(estimates) == 1 and abs(estimates.pop() - 400_000) <= 16_000
    sketches.unpersist()
