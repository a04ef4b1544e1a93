"""Analytics over the loader's run reports.

Each loader run reports its batch size, the first ID of its batch, its load
time stamp, start and end, and exit code. Reports may be collected twice
(identical copies) and arrive out of order, so every operator first keeps
one report per ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rangeloom.functions.timefmt import seconds_between, utc_day
from rangeloom.operators.audit import overlapping_loads, successful_runs
from rangeloom.operators.intervals import interval_join
from rangeloom.sources.tables import TableRef, read_table, write_table

RUN_COLUMNS = [
    "run_id",
    "request_id",
    "target_table",
    "started_at",
    "finished_at",
    "num_rows",
    "op_type",
    "op_time",
    "start_id",
    "exit_code",
    "driver_pod",
]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One report per run_id (copies are identical)."""
    return runs.dropDuplicates(["run_id"])


def reconcile_runs(runs: DataFrame, table: DataFrame) -> DataFrame:
    """Per successful run: reported batch size vs rows of its load that landed in the table.

    The run reports are joined to the table on ``op_time`` and the ID's
    bucket, then on the ID interval (see :mod:`rangeloom.operators.intervals`).
    """
    ok = successful_runs(runs).where(F.col("op_time").isNotNull() & F.col("start_id").isNotNull())
    iv = ok.select(
        "run_id",
        F.col("op_time").alias("_t"),
        F.col("start_id").alias("_s"),
        (F.col("start_id") + F.col("num_rows")).alias("_e"),
    )
    rows = table.select("op_time", "ID").where(F.col("ID").isNotNull())
    landed = (
        interval_join(rows, iv, ["op_time"], "ID", ["_t"], "_s", "_e")
        .groupBy("run_id", "ID")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("run_id")
        .agg(F.sum("_c").alias("landed"), F.count(F.lit(1)).alias("distinct_landed"))
    )
    out = ok.select("run_id", "num_rows").join(landed, "run_id", "left")
    landed_c = F.coalesce(F.col("landed"), F.lit(0)).cast("long")
    return out.select(
        "run_id",
        "num_rows",
        landed_c.alias("landed"),
        F.coalesce(F.col("distinct_landed"), F.lit(0)).cast("long").alias("distinct_landed"),
        (landed_c == F.col("num_rows")).alias("tallies"),
    )


def run_outcomes_daily(runs: DataFrame) -> DataFrame:
    """Per UTC day of started_at: runs, failed runs and rows requested by successful runs."""
    r = distinct_runs(runs)
    return r.groupBy(utc_day("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.when(F.col("exit_code") != 0, 1).otherwise(0)).cast("long").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("exit_code") == 0, F.col("num_rows"))), F.lit(0)).cast("long").alias("rows_requested"),
    )


def failed_runs(runs: DataFrame) -> DataFrame:
    """Runs that failed or never finished, and the stage each reached."""
    r = distinct_runs(runs).where((F.col("exit_code") != 0) | F.col("finished_at").isNull())
    stage = (
        F.when(F.col("start_id").isNull(), "before_read")
        .when(F.col("op_time").isNull(), "before_write")
        .otherwise("after_write")
    )
    return r.select("run_id", "started_at", "driver_pod", stage.alias("stage"))


def run_durations(runs: DataFrame) -> DataFrame:
    """Elapsed seconds of each finished run and its throughput when it succeeded."""
    r = distinct_runs(runs).where(F.col("finished_at").isNotNull())
    secs = seconds_between("started_at", "finished_at")
    return r.select(
        "run_id",
        secs.alias("seconds"),
        F.when((F.col("exit_code") == 0) & (secs > 0), F.col("num_rows") / secs).alias("rows_per_second"),
    )


def duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of finished runs' durations, and their exact count.

    ``percentile_approx`` returns observed values whose rank error is at most
    ``1 / accuracy`` of the count, from a mergeable sketch per partition.
    """
    d = run_durations(runs)
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    agg = d.agg(q.alias("_q"), F.count(F.lit(1)).alias("runs"))
    return agg.select(
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "runs"
    )


def overlapping_runs(runs: DataFrame, bucket_seconds: int = 3600, open_splits: int = 32) -> DataFrame:
    """Pairs of runs on the same target whose spans ``[started_at, finished_at]`` share an instant.

    Ended runs are matched through fixed time buckets: a run is listed
    in every bucket its span touches, pairs meet in a shared bucket, and a
    pair is kept only in the bucket holding the later of the two starts, so
    each pair appears once and only runs near each other in time are
    compared. A run without an end overlaps every run that is still going when it
    starts or begins later, so it needs no buckets; the other runs of its target
    are dealt into ``open_splits`` parts to meet it. A span that ends before it
    starts holds no instant and overlaps nothing.
    """
    r = distinct_runs(runs).select(
        "run_id",
        "target_table",
        "start_id",
        F.unix_micros("started_at").alias("_s"),
        F.unix_micros("finished_at").alias("_e"),
    )
    width = bucket_seconds * 1_000_000
    ended = r.where(F.col("_e") >= F.col("_s"))
    unended = r.where("_e IS NULL AND _s IS NOT NULL")
    spread = ended.withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("_s") / width), F.floor(F.col("_e") / width))))
    near = spread.alias("a").join(
        spread.alias("b"),
        (F.col("a.target_table") == F.col("b.target_table"))
        & (F.col("a._bucket") == F.col("b._bucket"))
        & (F.col("a.run_id") < F.col("b.run_id"))
        & (F.col("a._s") <= F.col("b._e"))
        & (F.col("b._s") <= F.col("a._e"))
        & (F.floor(F.greatest(F.col("a._s"), F.col("b._s")) / width) == F.col("a._bucket")),
    )
    split = F.pmod(F.xxhash64("run_id"), F.lit(open_splits))
    others = ended.unionByName(unended).withColumn("_split", split)
    still_open = unended.withColumn("_split", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(open_splits - 1).cast("long"))))
    late = still_open.alias("a").join(
        others.alias("b"),
        (F.col("a.target_table") == F.col("b.target_table"))
        & (F.col("a._split") == F.col("b._split"))
        & F.when(F.col("b._e").isNull(), F.col("a.run_id") < F.col("b.run_id")).otherwise(F.col("b._e") >= F.col("a._s")),
    )
    pair = [
        F.least("a.run_id", "b.run_id").alias("run_a"),
        F.greatest("a.run_id", "b.run_id").alias("run_b"),
        F.col("a.target_table").alias("target_table"),
        _same_start(F.col("a.start_id"), F.col("b.start_id")),
    ]
    return near.select(*pair).unionByName(late.select(*pair))


def _same_start(a: Column, b: Column) -> Column:
    return F.coalesce(a == b, F.lit(False)).alias("same_start_id")


def duplicate_id_causes(table: DataFrame, runs: DataFrame) -> DataFrame:
    """Why pairs of loads share IDs: their runs overlapped in time, ran one after the other, or are unknown.

    ``concurrent`` means that a run of one load overlapped a run of the other,
    so both could read the same table state; ``sequential`` means that none did
    (a rerun or retried write reused IDs); ``no_run`` means that a load has no
    successful run report.
    """
    ok = successful_runs(runs).where(F.col("op_time").isNotNull())
    counts = ok.groupBy("op_time").agg(F.count(F.lit(1)).alias("runs"))
    stamped = ok.select("run_id", "op_time")
    together = (
        overlapping_runs(ok)
        .join(stamped.withColumnsRenamed({"run_id": "run_a", "op_time": "_a"}), "run_a")
        .join(stamped.withColumnsRenamed({"run_id": "run_b", "op_time": "_b"}), "run_b")
        .select(F.least("_a", "_b").alias("load_a"), F.greatest("_a", "_b").alias("load_b"), F.lit(True).alias("_together"))
        .distinct()
    )
    pairs = (
        overlapping_loads(table)
        .join(counts.withColumnsRenamed({"op_time": "load_a", "runs": "runs_a"}), "load_a", "left")
        .join(counts.withColumnsRenamed({"op_time": "load_b", "runs": "runs_b"}), "load_b", "left")
        .join(together, ["load_a", "load_b"], "left")
    )
    cause = (
        F.when(F.col("runs_a").isNull() | F.col("runs_b").isNull(), F.lit("no_run"))
        .when(F.col("_together"), F.lit("concurrent"))
        .otherwise(F.lit("sequential"))
    )
    return pairs.select(
        "load_a",
        "load_b",
        "shared_ids",
        F.coalesce(F.col("runs_a"), F.lit(0)).alias("runs_a"),
        F.coalesce(F.col("runs_b"), F.lit(0)).alias("runs_b"),
        cause.alias("cause"),
    )


def merge_run_history(spark: SparkSession, history: TableRef, reports: DataFrame) -> int:
    """Insert reports of unseen run_ids into the run history table; known runs stay unchanged.

    Idempotent and restartable: merging the same reports again, in any order
    or split, adds nothing. The history is created on the first merge.
    Returns the number of rows inserted by this merge.
    """
    existing = read_table(spark, history, missing_ok=True, schema=reports.select(*RUN_COLUMNS).schema)
    fresh = distinct_runs(reports.select(*RUN_COLUMNS)).join(existing.select("run_id"), "run_id", "left_anti")
    observation = Observation("inserted")
    write_table(fresh.observe(observation, F.count(F.lit(1)).alias("rows")), history, "append")
    return int(observation.get.get("rows", 0))


# Expected results as DuckDB SQL stating what the run analytics return.

RUN_DURATIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM load_runs)
SELECT run_id, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds,
       CASE WHEN exit_code = 0 AND epoch_us(finished_at) > epoch_us(started_at)
            THEN num_rows / ((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) END AS rows_per_second
FROM r WHERE finished_at IS NOT NULL
"""

FAILED_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM load_runs)
SELECT run_id, started_at, driver_pod,
       CASE WHEN start_id IS NULL THEN 'before_read' WHEN op_time IS NULL THEN 'before_write' ELSE 'after_write' END AS stage
FROM r WHERE exit_code <> 0 OR finished_at IS NULL
"""

RUN_OUTCOMES_DAILY_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM load_runs)
SELECT (started_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS runs, count(*) FILTER (WHERE exit_code <> 0) AS failed,
       coalesce(sum(num_rows) FILTER (WHERE exit_code = 0), 0)::BIGINT AS rows_requested
FROM r GROUP BY 1
"""

RECONCILE_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM load_runs WHERE exit_code = 0 AND op_time IS NOT NULL AND start_id IS NOT NULL)
SELECT r.run_id, r.num_rows, count(d.ID) AS landed, count(DISTINCT d.ID) AS distinct_landed, count(d.ID) = r.num_rows AS tallies
FROM r LEFT JOIN random_data d ON d.op_time = r.op_time AND d.ID >= r.start_id AND d.ID < r.start_id + r.num_rows
GROUP BY r.run_id, r.num_rows
"""

OVERLAPPING_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM load_runs)
SELECT a.run_id AS run_a, b.run_id AS run_b, a.target_table, coalesce(a.start_id = b.start_id, false) AS same_start_id
FROM r a JOIN r b ON a.target_table = b.target_table AND a.run_id < b.run_id
 AND (b.finished_at IS NULL OR a.started_at <= b.finished_at) AND (a.finished_at IS NULL OR b.started_at <= a.finished_at)
 AND (a.finished_at IS NULL OR a.started_at <= a.finished_at) AND (b.finished_at IS NULL OR b.started_at <= b.finished_at)
"""

UPSERT_RUN_HISTORY_SQL = "SELECT DISTINCT ON (run_id) * FROM load_runs"

DUPLICATE_ID_CAUSES_SQL = """
WITH p AS (SELECT DISTINCT op_time, ID FROM random_data WHERE ID IS NOT NULL),
pairs AS (SELECT a.op_time AS load_a, b.op_time AS load_b, count(*) AS shared_ids
          FROM p a JOIN p b ON a.ID = b.ID AND a.op_time < b.op_time GROUP BY 1, 2),
r AS (SELECT DISTINCT ON (run_id) * FROM load_runs WHERE exit_code = 0 AND op_time IS NOT NULL),
s AS (SELECT op_time, count(*) AS runs FROM r GROUP BY op_time),
c AS (SELECT DISTINCT a.op_time AS load_a, b.op_time AS load_b
      FROM r a JOIN r b ON a.op_time < b.op_time AND a.target_table = b.target_table
       AND (a.finished_at IS NULL OR (a.finished_at >= a.started_at AND b.started_at <= a.finished_at))
       AND (b.finished_at IS NULL OR (b.finished_at >= b.started_at AND a.started_at <= b.finished_at)))
SELECT pairs.load_a, pairs.load_b, shared_ids, coalesce(sa.runs, 0) AS runs_a, coalesce(sb.runs, 0) AS runs_b,
       CASE WHEN sa.runs IS NULL OR sb.runs IS NULL THEN 'no_run'
            WHEN c.load_a IS NOT NULL THEN 'concurrent' ELSE 'sequential' END AS cause
FROM pairs LEFT JOIN s sa ON sa.op_time = pairs.load_a LEFT JOIN s sb ON sb.op_time = pairs.load_b
LEFT JOIN c ON c.load_a = pairs.load_a AND c.load_b = pairs.load_b
"""
