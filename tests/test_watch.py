"""Stalled runs and served requests over streams cut in different ways, against a plain-Python answer."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from rangeloom.streaming.watch import RUN_EVENT_SCHEMA, start_request_watch, start_stalled_runs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
END = T0 + dt.timedelta(days=30)
REQUESTS = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType())])
RUNS = "run_id long, request_id long, finished_at timestamp, exit_code int"


def at(hours, micros=0):
    return T0 + dt.timedelta(hours=hours, microseconds=micros)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def cut(rows, time, parts):
    """Rows in the order of ``time``, in as many nearly equal parts."""
    rows = sorted(rows, key=time)
    return [rows[len(rows) * i // parts : len(rows) * (i + 1) // parts] for i in range(parts)]


def stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


# Made-up runs: start and end in hours, None for a run that died.
TIMES = {1: (0, 0.5), 2: (0, 1), 3: (0.2, None), 4: (1, 5), 5: (2, 1.5), 6: (3, 4.1), 7: (3, 3), 8: (6, None), 9: (6, 6.9)}


@pytest.mark.parametrize("parts", [1, 5])
def test_each_stalled_run_is_reported_once(spark, scratch, parts):
    runs = {i: (at(a), None if b is None else at(b)) for i, (a, b) in TIMES.items()}
    runs[10] = (at(2), at(3, 1))  # a microsecond too late
    events = [(i, f"t.{i}", "start", a) for i, (a, _) in runs.items()] + [(i, f"t.{i}", "end", b) for i, (_, b) in runs.items() if b]
    folder, out, checkpoint = (f"{scratch}/{name}" for name in ("events", "out", "checkpoint"))
    for part in cut(events, lambda e: e[3], parts):
        land(spark, part, RUN_EVENT_SCHEMA, folder)
        if part[0][3] < at(3):  # the query is stopped and started again
            start_stalled_runs(stream(spark, RUN_EVENT_SCHEMA, folder), out, checkpoint).awaitTermination()
    land(spark, [(None, None, "tick", END)], RUN_EVENT_SCHEMA, folder)
    start_stalled_runs(stream(spark, RUN_EVENT_SCHEMA, folder), out, checkpoint).awaitTermination()
    hour = dt.timedelta(hours=1)
    late = {(i, f"t.{i}", a.replace(tzinfo=None), (a + hour).replace(tzinfo=None)) for i, (a, b) in runs.items() if b is None or b - a > hour}
    got = [tuple(r) for r in spark.read.parquet(out).selectExpr("run_id", "target_table", "CAST(started_at AS timestamp_ntz)", "CAST(stalled_at AS timestamp_ntz)").collect()]
    assert len(got) == len(late) == 5 and set(got) == late


@pytest.mark.parametrize("request_parts, run_parts", [(1, 1), (4, 2)])
def test_each_request_is_answered_once(spark, scratch, request_parts, run_parts):
    requests = [(i, at(10 * i)) for i in range(1, 12)] + [(1, at(40)), (2, at(20)), (3, at(300))]  # some came in again
    runs = [
        (1, 1, at(12), 0), (2, 1, at(11), 1), (3, 1, at(13), 0),  # the first success counts
        (4, 2, at(44), 0), (5, 3, at(54, 1), 0), (6, 4, at(16), 0), (7, 5, at(25.9), 0),  # at the limits and past them
        (9, 6, at(61), 0), (8, 6, at(61), 0),  # a tie
        (10, 7, None, 0), (11, None, at(80), 0), (12, 99, at(80), 0), (13, 8, at(70), 0), (14, 8, at(81), 0), (15, 9, at(60), 0),
    ]
    folders = {name: f"{scratch}/{name}" for name in ("requests", "runs", "out", "checkpoint")}

    def go():
        sources = stream(spark, REQUESTS, folders["requests"]), stream(spark, RUNS, folders["runs"])
        start_request_watch(*sources, folders["out"], folders["checkpoint"]).awaitTermination()

    asked = cut(requests, lambda r: r[1], request_parts)
    ended = cut([r for r in runs if r[2]], lambda r: r[2], run_parts)
    land(spark, asked[0], REQUESTS, folders["requests"])
    land(spark, ended[0], RUNS, folders["runs"])
    go()
    for part in asked[1:]:
        land(spark, part, REQUESTS, folders["requests"])
    for part in ended[1:]:
        land(spark, part, RUNS, folders["runs"])
    land(spark, [(None, END)], REQUESTS, folders["requests"])
    land(spark, [(None, None, END, 1)], RUNS, folders["runs"])
    go()
    expected = {}
    for i in {r[0] for r in requests}:
        came = min(t for j, t in requests if j == i)
        served = [(t, run) for run, j, t, code in runs if j == i and t and code == 0 and abs(t - came) <= dt.timedelta(hours=24)]
        expected[i] = (came.replace(tzinfo=None), min(served)[1] if served else None, bool(served))
    got = spark.read.parquet(folders["out"]).selectExpr("request_id", "CAST(received_at AS timestamp_ntz)", "run_id", "served").collect()
    assert len(got) == len(expected) and {r[0]: tuple(r)[1:] for r in got} == expected
