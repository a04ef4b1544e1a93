"""Audit edge cases on small made-up tables."""

import datetime as dt

from pyspark.sql import types as T

from rangeloom.functions.schema import LOADER_SCHEMA
from rangeloom.operators import audit

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
T1 = T0 + dt.timedelta(hours=1)
SCHEMA = T.StructType([T.StructField(f.name, f.dataType, True) for f in LOADER_SCHEMA.fields])


def _table(spark, rows):
    full = [tuple(list(r) + [None] * (9 - len(r))) if len(r) < 9 else r for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def _row(i, s="a", vc="b", t=T0, op=1):
    return (i, 0.0, 0.0, 0.0, s, vc, "x", op, t)


def test_repeated_rows_tell_null_positions_apart(spark):
    rows = [_row(1, None, "b"), _row(1, "b", None), _row(1, None, "b"), _row(2), _row(2)]
    got = {(r.ID, r.RANDOM_STRING, r.SMALL_VC): r.copies for r in audit.repeated_rows(_table(spark, rows)).collect()}
    assert got == {(1, None, "b"): 2, (2, "a", "b"): 2}


def test_duplicate_ids_identical_copies_and_conflicts(spark):
    rows = [_row(1), _row(1), _row(2, t=T0), _row(2, t=T1), _row(3, None), _row(3, None), _row(None), _row(None)]
    got = {r.ID: (r.copies, r.loads, r.identical) for r in audit.duplicate_ids(_table(spark, rows)).collect()}
    assert got == {1: (2, 1, True), 2: (2, 2, False), 3: (2, 1, True)}


def test_id_gaps_edge_cases(spark):
    assert audit.id_gaps(_table(spark, [_row(5), _row(5), _row(None)])).count() == 0
    got = sorted(tuple(r) for r in audit.id_gaps(_table(spark, [_row(-3), _row(0), _row(1), _row(4)])).collect())
    assert got == [(-2, -1, 2), (2, 3, 2)]


def test_load_summary_with_only_null_ids(spark):
    rows = [_row(None, t=T0), _row(None, t=T0), _row(7, t=T1), _row(9, t=T1), _row(8, t=T1), _row(8, t=T1)]
    got = {r.op_time.replace(tzinfo=dt.timezone.utc) if r.op_time.tzinfo is None else r.op_time: r for r in audit.load_summary(_table(spark, rows)).collect()}
    a, b = got[T0], got[T1]
    assert (a.rows, a.distinct_ids, a.min_id, a.max_id, a.null_ids, a.contiguous) == (2, 0, None, None, 2, False)
    assert (b.rows, b.distinct_ids, b.min_id, b.max_id, b.null_ids, b.contiguous) == (4, 3, 7, 9, 0, True)


def test_first_writer_breaks_ties_by_string_then_number(spark):
    rows = [
        (1, 0.0, 0.0, 5.0, "b", "v", "x", 1, T0),
        (1, 0.0, 0.0, 3.0, None, "v", "x", 1, T0),
        (1, 0.0, 0.0, 9.0, "a", "v", "x", 1, T0),
        (1, 0.0, 0.0, 1.0, "a", "v", "x", 1, T1),
        (2, 0.0, 0.0, None, "a", "v", "x", 1, T0),
        (2, 0.0, 0.0, 4.0, "a", "v", "x", 1, T0),
    ]
    got = {r.ID: (r.RANDOM_STRING, r.RANDOMISED) for r in audit.first_writer_rows(_table(spark, rows)).collect()}
    assert got == {1: ("a", 9.0), 2: ("a", 4.0)}


def test_profile_counts_distinct_values_by_type(spark):
    from decimal import Decimal

    # Made-up values: big integers that doubles cannot tell apart, signed zeros, decimals, booleans and nulls.
    rows = [
        (Decimal("1.50"), True, 9007199254740993, "a", 0.0),
        (Decimal("1.25"), True, 9007199254740992, None, -0.0),
        (Decimal("1.50"), None, 9007199254740993, "a", 0.0),
    ]
    df = spark.createDataFrame(rows, "d decimal(5,2), b boolean, big long, s string, z double")
    got = sorted(tuple(r) for r in audit.table_profile(df).collect())
    assert got == [("b", 3, 1, 1), ("big", 3, 0, 2), ("d", 3, 0, 2), ("s", 3, 1, 1), ("z", 3, 0, 1)]
