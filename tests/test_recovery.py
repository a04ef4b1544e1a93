"""Restoring lost rows and rebuilding a table from its run reports."""

import datetime as dt

import pytest

from rangeloom.functions.schema import MAX_ID
from rangeloom.operators.batch import BatchError, generate_batch
from rangeloom.operators.runs import reconcile_runs
from rangeloom.plans.recovery import rebuild_from_runs, repair_short_loads
from rangeloom.sources.tables import TableRef, read_table, write_table

T1 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc)
RUNS = "run_id long, target_table string, num_rows long, op_type int, op_time timestamp, start_id long, exit_code int"


def _runs(spark, rows):
    return spark.createDataFrame(rows, RUNS)


def test_repair_restores_only_lost_rows(spark, scratch):
    target = TableRef(f"{scratch}/target")
    first = generate_batch(spark, 1, 10, 7, 1, T1).where("ID NOT IN (3, 9)")
    # The second load reused ID 9 and lost everything else.
    write_table(first.union(generate_batch(spark, 9, 1, 7, 1, T2)), target, "errorifexists")
    runs = _runs(spark, [
        (1, "t.x", 10, 1, T1, 1, 0), (1, "t.x", 10, 1, T1, 1, 0),
        (3, "t.x", 4, 5, T2, 9, 0), (2, "t.x", 2, None, T2, 9, 0),
        (4, "t.x", 50, 1, T1, 1, 1), (5, "t.x", 50, 1, None, 1, 0), (6, "t.x", 50, 1, T1, None, 0), (7, "t.x", 0, 1, T1, 1, 0),
    ])
    restored = repair_short_loads(spark, target, runs, TableRef(f"{scratch}/restored"))
    # The batch size shows in CLUSTERED: (ID - 1) / n.
    got = sorted((r.op_time.day, r.ID, r.op_type, round((r.ID - 1) / r.CLUSTERED)) for r in restored.collect())
    assert got == [(1, 3, 1, 10), (1, 9, 1, 10), (2, 10, None, 2), (2, 11, 5, 4), (2, 12, 5, 4)]
    after = read_table(spark, target)
    assert after.count() == 14 and restored.schema == after.schema
    sizes = {r.run_id: (r.num_rows, r.distinct_landed) for r in reconcile_runs(runs, after).collect()}
    assert all(n == landed for n, landed in sizes.values())
    assert repair_short_loads(spark, target, runs, TableRef(f"{scratch}/again")).count() == 0


def test_rebuild_lays_batches_end_to_end(spark, scratch):
    runs = _runs(spark, [
        (2, "t.x", 3, 1, T2, 1, 0), (1, "t.x", 2, None, T1, 1, 0), (3, "t.x", 4, 9, T1, 50, 0), (3, "t.x", 4, 9, T1, 50, 0),
        (4, "t.x", -5, 1, T1, 2, 0), (5, "t.y", 8, 1, T1, 2, 0), (6, "t.x", 8, 1, T1, 2, 1), (7, "t.x", 8, 1, None, 2, 0),
    ])
    rebuilt = rebuild_from_runs(spark, runs, "t.x", TableRef(f"{scratch}/rebuilt"))
    got = sorted((r.ID, r.op_type, r.op_time.day) for r in rebuilt.collect())
    assert got == [(1, None, 1), (2, None, 1), (3, 1, 2), (4, 1, 2), (5, 1, 2), (6, 9, 1), (7, 9, 1), (8, 9, 1), (9, 9, 1)]
    assert rebuilt.where("ID = 9").first().CLUSTERED == 2.0


def test_rebuild_rejects_more_rows_than_ids(spark, scratch):
    runs = _runs(spark, [(1, "t.x", MAX_ID, 1, T1, 1, 0), (2, "t.x", 1, 1, T1, 1, 0)])
    with pytest.raises(BatchError):
        rebuild_from_runs(spark, runs, "t.x", TableRef(f"{scratch}/overflow"))
    assert read_table(spark, TableRef(f"{scratch}/overflow"), missing_ok=True).count() == 0
