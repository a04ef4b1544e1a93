"""Generate and append fixed-size batches from a stream of ticks.

Tick ``i`` (1, 2, ...) appends IDs ``(i - 1) * b + 1`` to ``i * b``, all stamped
with one load time that rises with ``i``. Everything a tick writes is a
function of ``i`` alone; each attempt appends its rows tagged with an
attempt id and then a commit marker, and readers take one committed attempt
per tick (:mod:`rangeloom.streaming.commits`). A tick re-run after a restart
is therefore read once: IDs are never repeated or skipped, and nothing is
deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rangeloom.functions.schema import LOADER_COLUMNS, LOADER_SCHEMA
from rangeloom.operators.batch import generate_batch
from rangeloom.streaming.commits import append_attempt, mark_committed, new_attempt, read_committed
from rangeloom.streaming.triggers import trigger_options

TICK_SCHEMA = T.StructType([T.StructField("tick", T.LongType())])


class TickBatchHandler:
    """``foreachBatch`` handler appending one generated batch per tick."""

    def __init__(self, target: str, batch_size: int, seed: int = 42, op_type: int | None = 1, base_time: dt.datetime | None = None):
        self.target = target
        self.batch_size = batch_size
        self.seed = seed
        self.op_type = op_type
        self.base_time = base_time or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The ticks of one micro-batch are a handful of numbers; their batches are generated as Spark jobs.
        ticks = sorted(int(r.tick) for r in batch.select("tick").distinct().collect())
        for i in ticks:
            rows = generate_batch(
                batch.sparkSession,
                (i - 1) * self.batch_size + 1,
                self.batch_size,
                self.seed,
                self.op_type,
                self.base_time + dt.timedelta(minutes=i),
            ).withColumn("tick", F.lit(i))
            attempt = new_attempt()
            append_attempt(rows, self.target, attempt, ["tick"])
            mark_committed(batch.sparkSession, _commits(self.target), {"tick": i}, attempt)


def start_tick_generation(
    spark: SparkSession,
    ticks: str,
    handler: TickBatchHandler,
    checkpoint: str,
    files_per_batch: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Process all tick files present in ``ticks``; a later start resumes from the checkpoint."""
    stream = spark.readStream.schema(TICK_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(ticks)
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(every))
        .start()
    )


def _commits(target: str) -> str:
    # A folder whose name starts with "_" is skipped when Spark lists the target's files.
    return f"{target.rstrip('/')}/_commits"


def generated_rows(spark: SparkSession, target: str) -> DataFrame:
    """The target's rows (committed attempts only) with the loader's nine columns."""
    rows = read_committed(spark, target, _commits(target), ["tick"])
    if rows is None:
        return spark.createDataFrame([], LOADER_SCHEMA)
    return rows.select(*LOADER_COLUMNS)
