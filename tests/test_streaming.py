"""Streaming jobs against batch computations of the same input."""

import datetime as dt
import os

from pyspark.sql import functions as F
from rangeloom.sources.tables import read_parquet_table
from rangeloom.streaming import counts


def _land(df, order_col, folder, parts=4):
    """Write the rows as several files in arrival order, one file after another."""
    micros = F.unix_micros(F.col(order_col))
    cuts = df.select(micros.alias("m")).approxQuantile("m", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (micros <= F.lit(int(hi)))
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def test_running_rows_per_day_match_batch(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    table = read_parquet_table(spark, tables, "random_data")
    _land(table, "op_time", f"{scratch}/rows")
    counts.start_rows_per_day(spark, f"{scratch}/rows", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = sorted(tuple(r) for r in counts.rows_per_day(spark, f"{scratch}/out").collect())
    day = F.to_date(F.col("op_time"))
    expected = sorted(
        tuple(r)
        for r in table.groupBy(day.alias("day")).agg(
            F.count(F.lit(1)).alias("rows"), F.count("ID").alias("id_rows"), F.count_distinct("op_time").alias("loads")
        ).collect()
    )
    assert got == expected


def test_hourly_counts_drop_requests_whose_hour_has_passed(spark, scratch):
    # Made-up requests (id, time), one file per micro-batch.
    arrivals = [
        [(1, "10:05"), (1, "10:05"), (2, "13:30")],
        [(2, "13:30"), (3, "13:40")],
        [(4, "10:20"), (5, "12:10"), (6, "15:30")],  # 10:20 is too late, 12:10 is not
    ]
    for rows in arrivals:
        df = spark.createDataFrame([(i, f"2026-03-01 {t}:00") for i, t in rows], "request_id long, at string")
        df = df.select("request_id", F.to_timestamp("at").alias("requested_at"))
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/reqs")
    counts.start_hourly_request_counts(spark, f"{scratch}/reqs", f"{scratch}/hours", f"{scratch}/ck").awaitTermination()
    got = {r.hour_start.hour: r.requests for r in counts.hourly_request_counts(spark, f"{scratch}/hours").collect()}
    assert got == {10: 1, 12: 1, 13: 2, 15: 1}


def test_closed_days_ignore_rows_that_come_much_later(spark, scratch):
    def at(day, hour=10):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    # One file per micro-batch; the load of the 5th closes the 1st, whose last row comes too late.
    files = [[(1, at(1))], [(2, at(1, 9)), (None, at(1))], [(3, at(5))], [(4, at(6))], [(5, at(1)), (6, at(6))]]
    for rows in files:
        spark.createDataFrame(rows, "ID long, op_time timestamp").coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    counts.start_open_day_counts(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = sorted((r.day.day, r.rows, r.id_rows, r.loads) for r in counts.open_day_counts(spark, f"{scratch}/out").collect())
    assert got == [(1, 3, 2, 2), (5, 1, 1, 1), (6, 2, 2, 1)]
