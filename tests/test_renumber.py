"""Rows that share IDs get IDs of their own, once and for all."""

import os

import pytest

from rangeloom.functions.schema import LOADER_SCHEMA, MAX_ID
from rangeloom.operators.batch import BatchError
from rangeloom.plans.renumber import resolve_id_conflicts
from rangeloom.sources.tables import TableRef, read_parquet_table


def test_a_second_pass_changes_nothing(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    table, runs = (read_parquet_table(spark, folder, name) for name in ("random_data", "load_runs"))
    once = resolve_id_conflicts(spark, table, runs, TableRef(f"{scratch}/once"))
    assert once.where("ID IS NULL").count() == 0 and once.select("ID").distinct().count() == once.count() == table.distinct().count()
    twice = resolve_id_conflicts(spark, once, runs, TableRef(f"{scratch}/twice"))
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_ids_that_run_out_leave_nothing_behind(spark, data_dir, scratch):
    runs = read_parquet_table(spark, os.path.join(data_dir, "odd"), "load_runs")
    stamp = runs.selectExpr("max(started_at)").first()[0]
    row = lambda i, text: (i, 0.0, 0.0, 0.0, text, "", "", 1, stamp)
    full = spark.createDataFrame([row(MAX_ID, "a"), row(MAX_ID, "b")], LOADER_SCHEMA)
    with pytest.raises(BatchError, match="largest ID"):
        resolve_id_conflicts(spark, full, runs, TableRef(f"{scratch}/full"))
    assert not os.path.exists(f"{scratch}/full")
    unchanged = resolve_id_conflicts(spark, full.where("RANDOM_STRING = 'a'"), runs, TableRef(f"{scratch}/one"))
    assert [r.ID for r in unchanged.collect()] == [MAX_ID]
