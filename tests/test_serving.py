"""Serving pending requests, against a loader that takes them one at a time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rangeloom.functions.schema import LOADER_COLUMNS, MAX_ID
from rangeloom.plans import serving
from rangeloom.sources.tables import TableRef

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
REQUESTS = (
    "request_id long, requested_at timestamp, received_at timestamp, env string, project string, dataset string, table_name string, "
    "num_rows long, op_type int, rand_key long, save_mode string, create_if_missing boolean, comment string"
)
RUNS = (
    "run_id long, request_id long, target_table string, started_at timestamp, finished_at timestamp, num_rows long, op_type int, "
    "op_time timestamp, start_id long, exit_code int, driver_pod string"
)


def one_at_a_time(requests, tables):
    """Serve ``(request_id, target, at, num_rows, mode, create)`` in order; ``tables`` maps names to lists of IDs and is changed."""
    out = {}
    for request_id, target, _, n, mode, create in sorted(requests, key=lambda r: (r[1], r[2], r[0])):
        ids = tables.get(target)
        before = len(ids or [])
        start, failed = None, False
        if ids is None and not create or ids is not None and mode == "errorifexists":
            failed = True
        elif ids is None or mode != "ignore":
            known = [i for i in ids or [] if i is not None]
            start = max(known) + 1 if known else 1
            if ids and not known or n and start + n - 1 > MAX_ID:
                start, failed = None, True
            else:
                kept = ids or [] if mode != "overwrite" else []
                tables[target] = [*kept, *range(start, start + n)]
        out[request_id] = (target, n, start, int(failed), before, len(tables.get(target) or []))
    return out


def served(report):
    rows = report.collect()
    out = {r.request_id: (r.target_table, r.num_rows, r.start_id, r.exit_code, r.rows_before, r.rows_after) for r in rows}
    assert len(out) == len(rows)
    return out


def ids_by_table(spark, tables):
    found = tables.rows(spark).groupBy("target").agg(F.sort_array(F.collect_list("ID")).alias("ids"), F.count("*").alias("n")).collect()
    return {r.target: (r.ids, r.n) for r in found}


def as_stored(tables):
    return {t: (sorted(i for i in ids if i is not None), len(ids)) for t, ids in tables.items() if ids}


def made_up(steps, first=0):
    """Made-up requests ``(table, save mode, may create, size)``, received a minute apart."""
    rows = []
    for i, (table, mode, create, n) in enumerate(steps, first):
        at = T0 + dt.timedelta(minutes=i)
        rows.append((i, at - dt.timedelta(hours=i % 3), at, "test", None, "t", table, n, 1, i, mode, create, None))
    return rows


STEPS = [
    ("old", "append", False, 5), ("old", "overwrite", False, 4), ("old", "ignore", True, 9), ("old", "errorifexists", True, 9),
    ("old", "append", False, 3), ("old", "overwrite", False, 0), ("old", "append", False, 2), ("old", "append", False, MAX_ID),
    ("new", "append", False, 6), ("new", "errorifexists", True, 7), ("new", "append", False, 0), ("new", "overwrite", False, 8),
    ("no_ids", "append", True, 1), ("no_ids", "overwrite", True, 0), ("no_ids", "ignore", False, 1),
    ("full", "append", False, 30), ("full", "append", False, 3), ("full", "overwrite", False, 20), ("full", "append", False, 7),
    ("empty", "ignore", True, 3), ("empty", "append", False, 4), ("absent", "append", False, 1), ("zero", "ignore", True, 0),
]


def test_passes_continue_where_the_last_one_ended(spark, scratch, monkeypatch):
    stored = {"t.old": [1, 2, 2, None], "t.no_ids": [None, None], "t.full": [MAX_ID - 20], "t.empty": []}
    existing = {}
    for name, ids in stored.items():
        frame = spark.createDataFrame([(i,) for i in ids], "ID int")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in serving.LOADER_SCHEMA.fields[1:]]
        existing[name] = TableRef(f"{scratch}/{name}")
        frame.select("ID", *others).write.parquet(existing[name].location)
    tables = serving.ServedTables(f"{scratch}/served", existing)
    settings = spark.createDataFrame([("test", 1, "GCPVariables", "numRows", "10")], "env string, line_no int, section string, name string, value string")
    runs = spark.createDataFrame([(7, 4, "t.old", T0, T0, 3, 1, T0, 1, 0, "pod"), (8, 5, "t.old", T0, T0, 0, 1, T0, 1, 1, "pod")], RUNS)
    rows = made_up(STEPS)
    requests = spark.createDataFrame(rows, REQUESTS)
    plain = [(r[0], f"t.{r[6]}", r[2], r[7], r[10], r[11]) for r in rows if r[0] != 4]  # 4 has been served

    # A pass that dies before its commit leaves nothing behind.
    def die(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patched:
        patched.setattr(serving, "mark_committed", die)
        with pytest.raises(RuntimeError, match="made-up crash"):
            serving.serve_pending_requests(spark, tables, requests, settings, runs, T0)
    assert ids_by_table(spark, tables) == as_stored(stored) and tables.runs(spark).isEmpty()

    expected = one_at_a_time(plain, stored)
    assert served(serving.serve_pending_requests(spark, tables, requests, settings, runs, T0)) == expected
    assert ids_by_table(spark, tables) == as_stored(stored)

    # The next pass serves new requests and those that failed.
    more = made_up([("old", "append", False, 2), ("zero", "append", False, 2), ("new", "overwrite", False, 3)], 100)
    again = [r for r in plain if expected[r[0]][3]] + [(r[0], f"t.{r[6]}", r[2], r[7], r[10], r[11]) for r in more]
    expected = one_at_a_time(again, stored)
    assert served(serving.serve_pending_requests(spark, tables, spark.createDataFrame(rows + more, REQUESTS), settings, runs)) == expected
    assert ids_by_table(spark, tables) == as_stored(stored)
    assert tables.rows(spark).select(*LOADER_COLUMNS).schema.names == LOADER_COLUMNS
