"""Verified loads, save modes, copies and the load scenarios of the loader, on made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangeloom.functions.schema import LOADER_SCHEMA
from rangeloom.operators.audit import SchemaMismatchError
from rangeloom.operators.batch import BatchError, generate_batch
from rangeloom.operators.state import TableStateError
from rangeloom.plans import load
from rangeloom.sources.tables import MissingTableError, TableRef, read_table, write_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NULLABLE_SCHEMA = T.StructType([T.StructField(f.name, f.dataType, True) for f in LOADER_SCHEMA.fields])


def _table_with_ids(spark, path, ids):
    rows = [(i, 0.0, 0.0, 0.0, "a", "b", "c", 1, T0) for i in ids]
    write_table(spark.createDataFrame(rows, NULLABLE_SCHEMA), TableRef(path), "overwrite")
    return TableRef(path, name="t")


def test_first_then_second_load(spark, scratch):
    target = TableRef(f"{scratch}/t", name="t")
    first = load.incremental_load(spark, target, 100, op_time=T0, create_if_missing=True)
    assert (first.rows_before, first.max_id_before, first.start_id, first.end_id, first.rows_after, first.tallies) == (0, None, 1, 101, 100, True)
    second = load.incremental_load(spark, target, 100, op_time=T0 + dt.timedelta(hours=1))
    assert (second.start_id, second.rows_written, second.rows_after, second.tallies) == (101, 100, 200, True)
    r101 = read_table(spark, target).where("ID = 101").first()
    assert (r101.CLUSTERED, r101.SCATTERED) == (1.0, 100.0)


def test_gaps_are_not_refilled(spark, scratch):
    target = _table_with_ids(spark, f"{scratch}/g", [1, 2, 10])
    rep = load.incremental_load(spark, target, 5, op_time=T0)
    assert (rep.start_id, rep.end_id, rep.rows_after) == (11, 16, 8)


def test_duplicates_and_nulls(spark, scratch):
    target = _table_with_ids(spark, f"{scratch}/d", [3, 3, None])
    rep = load.incremental_load(spark, target, 2, op_time=T0)
    assert (rep.rows_before, rep.start_id, rep.rows_after, rep.tallies) == (3, 4, 5, True)


def test_only_null_ids_is_an_error(spark, scratch):
    target = _table_with_ids(spark, f"{scratch}/n", [None])
    with pytest.raises(TableStateError):
        load.incremental_load(spark, target, 100, op_time=T0)
    assert read_table(spark, target).count() == 1


def test_overflow_is_rejected_before_writing(spark, scratch):
    target = _table_with_ids(spark, f"{scratch}/o", [2_147_483_647])
    with pytest.raises(BatchError):
        load.incremental_load(spark, target, 1, op_time=T0)
    assert read_table(spark, target).count() == 1


def test_missing_table_without_create_writes_nothing(spark, scratch):
    with pytest.raises(MissingTableError):
        load.incremental_load(spark, TableRef(f"{scratch}/missing"), 10, op_time=T0)
    with pytest.raises(MissingTableError):
        read_table(spark, TableRef(f"{scratch}/missing"))
    assert read_table(spark, TableRef(f"{scratch}/missing"), missing_ok=True).columns == LOADER_SCHEMA.names


def test_empty_batch_creates_table(spark, scratch):
    target = TableRef(f"{scratch}/empty")
    rep = load.incremental_load(spark, target, 0, op_time=T0, create_if_missing=True)
    assert (rep.rows_after, rep.tallies) == (0, True)
    assert read_table(spark, target).columns == LOADER_SCHEMA.names


def test_wrong_schema_stops_the_load(spark, scratch):
    write_table(spark.createDataFrame([(1, "x")], "ID int, other string"), TableRef(f"{scratch}/w"), "overwrite")
    with pytest.raises(SchemaMismatchError):
        load.incremental_load(spark, TableRef(f"{scratch}/w"), 5, op_time=T0)


def test_save_modes(spark, scratch):
    targets = {m: _table_with_ids(spark, f"{scratch}/m-{m}", range(1, 101)) for m in ("Append", "OVERWRITE", "ignore", "ErrorIfExists")}
    batch = generate_batch(spark, 101, 10, op_time=T0)
    got = {r.mode: (r.failed, r.rows_after) for r in load.write_under_modes(spark, batch, targets).collect()}
    assert got == {"append": (False, 110), "overwrite": (False, 10), "ignore": (False, 100), "errorifexists": (True, 100)}


def test_repeated_loads_chain(spark, scratch):
    target = _table_with_ids(spark, f"{scratch}/r", [5])
    rounds = load.repeated_loads(spark, target, 3, 10, first_op_time=T0).orderBy("round").collect()
    assert [(r.start_id, r.end_id) for r in rounds] == [(6, 16), (16, 26), (26, 36)]
    assert all(r.tallies for r in rounds)
    ids = [r.ID for r in read_table(spark, target).where("ID > 5").collect()]
    assert sorted(ids) == list(range(6, 36))


def test_copy_keeps_rows_and_refuses_existing_target(spark, scratch):
    src = _table_with_ids(spark, f"{scratch}/src", [1, 1, None])
    copy = load.copy_table(spark, src, TableRef(f"{scratch}/dst"))
    assert sorted(map(tuple, copy.collect()), key=repr) == sorted(map(tuple, read_table(spark, src).collect()), key=repr)
    with pytest.raises(Exception):
        load.copy_table(spark, src, TableRef(f"{scratch}/dst"))


def test_one_op_time_per_write(spark):
    batch = generate_batch(spark, 1, 1000, op_time=None)
    assert batch.select("op_time").distinct().count() == 1
    assert batch.where(F.col("op_type").isNull()).count() == 0
    assert generate_batch(spark, 1, 5, op_type=None).where(F.col("op_type").isNull()).count() == 5


def test_command_line_load(spark, scratch, capsys):
    from rangeloom.__main__ import main

    first = main(["--location", f"{scratch}/cli", "--rows", "25", "--create"], spark)
    second = main(["--location", f"{scratch}/cli", "--rows", "5", "--op-type", "2"], spark)
    assert (first["start_id"], first["tallies"]) == (1, True)
    assert (second["start_id"], second["rows_after"], second["tallies"]) == (26, 30, True)
    assert '"tallies": true' in capsys.readouterr().out
