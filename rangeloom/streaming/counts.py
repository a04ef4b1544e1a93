"""Running counts over streams of loaded rows and queued requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rangeloom.functions.schema import LOADER_SCHEMA
from rangeloom.functions.timefmt import utc_day
from rangeloom.streaming.commits import append_attempt, committed_attempts, mark_committed, new_attempt, read_committed
from rangeloom.streaming.requests import REQUEST_SCHEMA
from rangeloom.streaming.triggers import trigger_options


def _commits(out: str) -> str:
    # A folder whose name starts with "_" is skipped when Spark lists the snapshots' files.
    return f"{out.rstrip('/')}/_commits"


def _append_batch(path: str):
    """Append each micro-batch's rows with their ``batch_id``, then its commit marker."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        append_attempt(batch.withColumn("batch_id", F.lit(batch_id)), path, attempt, ["batch_id"])
        mark_committed(batch.sparkSession, _commits(path), {"batch_id": batch_id}, attempt)

    return write


def start_rows_per_day(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Keep running row counts per load (UTC day, op_time) while rows keep landing in ``source``.

    The state holds one row per load, not per row. Every micro-batch appends
    a snapshot of the full, updated counts to ``out`` (readers take the latest
    committed one); late rows for an earlier day still update that day (no
    watermark drops them).
    """
    rows = spark.readStream.schema(LOADER_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    per_load = rows.groupBy(utc_day("op_time").alias("day"), "op_time").agg(
        F.count(F.lit(1)).alias("rows"), F.count("ID").alias("id_rows")
    )
    return (
        per_load.writeStream.outputMode("complete")
        .foreachBatch(_append_batch(out))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(every))
        .start()
    )


def rows_per_day(spark: SparkSession, out: str) -> DataFrame:
    """Per UTC day: rows, rows with an ID and distinct loads, from the latest committed snapshot."""
    latest = committed_attempts(spark, _commits(out), ["batch_id"]).agg(F.max("batch_id").alias("batch_id"))
    snap = read_committed(spark, out, _commits(out), ["batch_id"])
    if snap is None:
        return spark.createDataFrame([], "day date, rows bigint, id_rows bigint, loads bigint")
    snap = snap.join(latest, "batch_id", "left_semi")
    return snap.groupBy("day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("id_rows").cast("long").alias("id_rows"),
        F.count(F.lit(1)).alias("loads"),
    )


def start_open_day_counts(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    closes_after: str = "2 days",
    files_per_batch: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Keep row counts per load for the days that can still change, for a target whose loads never stop.

    A day closes once a load is stamped ``closes_after`` past its end. Its state
    is then dropped, and rows that arrive for it two micro-batches later or more
    are ignored. Every micro-batch appends the counts it changed to ``out``, so
    neither the state nor the writes grow with the table's age.
    """
    rows = spark.readStream.schema("ID long, op_time timestamp").option("maxFilesPerTrigger", files_per_batch).parquet(source)
    # The load is named by a number: a grouped time column with a watermark would close each load on its own.
    per_load = (
        rows.withWatermark("op_time", closes_after)
        .groupBy(F.window("op_time", "1 day").alias("span"), F.unix_micros("op_time").alias("load"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("ID").alias("id_rows"))
        .select(utc_day("span.start").alias("day"), "load", "rows", "id_rows")
    )
    return (
        per_load.writeStream.outputMode("update")
        .foreachBatch(_append_batch(out))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(every))
        .start()
    )


def open_day_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per UTC day, closed or not: rows, rows with an ID and distinct loads, from each load's latest counts."""
    changes = read_committed(spark, out, _commits(out), ["batch_id"])
    if changes is None:
        return spark.createDataFrame([], "day date, rows bigint, id_rows bigint, loads bigint")
    latest = changes.groupBy("day", "load").agg(F.max_by(F.struct("rows", "id_rows"), "batch_id").alias("_last"))
    return latest.groupBy("day").agg(
        F.sum("_last.rows").alias("rows"), F.sum("_last.id_rows").alias("id_rows"), F.count(F.lit(1)).alias("loads")
    )


def start_hourly_request_counts(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    lateness: str = "2 hours",
    files_per_batch: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Count distinct requests per hour of ``requested_at`` as they arrive.

    A request is dropped if its hour ended ``lateness`` or more before the end
    of the latest hour seen in earlier micro-batches.
    Resubmitted copies count once; requests without a time have no hour. Every
    micro-batch appends what it adds to each hour, so the latest hours are in
    :func:`hourly_request_counts` as soon as their requests arrive.
    """
    reqs = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    fresh = (
        reqs.select("request_id", F.window("requested_at", "1 hour").alias("hour"))
        .select("request_id", F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"))
        .withWatermark("hour_end", lateness)
        .dropDuplicatesWithinWatermark(["request_id"])
    )
    append = _append_batch(out)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        append(batch.groupBy("hour_start", "hour_end").agg(F.count(F.lit(1)).alias("requests")), batch_id)

    return (
        fresh.writeStream.outputMode("append")
        .foreachBatch(count_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(every))
        .start()
    )


def hourly_request_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per hour: ``hour_start``, ``hour_end`` and the requests counted so far."""
    added = read_committed(spark, out, _commits(out), ["batch_id"])
    if added is None:
        return spark.createDataFrame([], "hour_start timestamp, hour_end timestamp, requests bigint")
    return added.groupBy("hour_start", "hour_end").agg(F.sum("requests").alias("requests"))
