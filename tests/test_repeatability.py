"""Generated values depend on seed, key and position only; overlapping runs decide the cause of shared IDs."""

import datetime as dt

from pyspark.sql import functions as F

from rangeloom.functions.generators import random_string, randomised
from rangeloom.operators.runs import duplicate_id_causes, overlapping_runs
from rangeloom.operators.verify import RANDOM_STRING_PATTERN
from rangeloom.plans.load import reconcile_counts


def test_seed_forms_and_lengths_agree(spark):
    rows = spark.range(200).select("id", F.lit(42).cast("long").alias("seed"))
    column = F.col("seed")
    assert rows.where(randomised("id", 1000, 42) != randomised("id", 1000, column)).count() == 0
    longest = random_string("id", 130, 42)
    for length in (1, 50, 64, 65, 130):
        for seed in (42, column):
            letters = random_string("id", length, seed)
            wrong = (F.length(letters) != length) | ~longest.startswith(letters)
            assert rows.where(wrong).count() == 0


def test_null_keys_give_null(spark):
    key = F.lit(None).cast("long")
    row = spark.range(1).select(randomised(key, 10), random_string(key), random_string(key, 70)).first()
    assert tuple(row) == (None, None, None)


def test_letters_pattern_rejects_a_final_newline(spark):
    texts = spark.createDataFrame([("a" * 50,), ("a" * 50 + "\n",), ("a" * 49,)], "s string")
    assert [r.s for r in texts.where(F.col("s").rlike(RANDOM_STRING_PATTERN)).collect()] == ["a" * 50]


def at(hour):
    return dt.datetime(2026, 1, 1, hour)


RUNS = "run_id long, request_id long, target_table string, started_at timestamp, finished_at timestamp, num_rows long, op_type int, op_time timestamp, start_id long, exit_code int, driver_pod string"


def run(run_id, start, end, load):
    return (run_id, None, "t", start, end, 5, 1, load, 1, 0, "pod")


def test_shared_ids_are_concurrent_only_if_runs_overlap(spark):
    a, b, c = at(20), at(21), at(22)
    runs = spark.createDataFrame([run(1, at(1), at(2), a), run(2, at(9), at(10), a), run(3, at(5), at(6), b), run(4, at(9), None, c)], RUNS)
    table = spark.createDataFrame([(1, t) for t in (a, b, c)], "ID int, op_time timestamp")
    got = {(r.load_a, r.load_b): r.cause for r in duplicate_id_causes(table, runs).collect()}
    assert got == {(a, b): "sequential", (a, c): "concurrent", (b, c): "sequential"}


def test_runs_without_an_end_last_until_the_latest_time(spark):
    runs = [run(1, at(1), None, None), run(2, at(0), at(0), None), run(3, at(8), at(9), None), run(4, at(9), None, None), run(5, at(7), at(6), None)]
    got = {(r.run_a, r.run_b) for r in overlapping_runs(spark.createDataFrame(runs, RUNS)).collect()}
    assert got == {(1, 3), (1, 4), (3, 4)}


def test_a_short_load_does_not_tally():
    assert reconcile_counts(100, 110, 10)
    assert not reconcile_counts(100, 109, 10)
    assert not reconcile_counts(100, 111, 10)
