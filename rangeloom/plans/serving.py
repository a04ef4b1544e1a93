"""Catching up with the requests that a stopped loader left behind.

Pending requests are served into the tables as they stand. What a pass does
with each request is planned for all targets at once, and only the batches
that are still there at the end are generated. The rows of a pass and its run
records become visible together, by one commit marker: a pass that dies is as if
it had never run, and its requests are still pending for the next one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangeloom.functions.schema import LOADER_COLUMNS, LOADER_SCHEMA
from rangeloom.operators.batch import instant_literal
from rangeloom.operators.ordering import running_sums
from rangeloom.operators.requests import pending_requests, validated_requests
from rangeloom.operators.runs import RUN_COLUMNS
from rangeloom.plans.batches import generate_intervals, serve_plan
from rangeloom.sources.scratch import new_location
from rangeloom.sources.tables import TableRef, read_table, write_table
from rangeloom.streaming.commits import append_attempt, committed_attempts, mark_committed, new_attempt

# The loader's own columns, and the table, the pass and the attempt that a row belongs to.
_ROWS_SCHEMA = T.StructType(
    [*LOADER_SCHEMA.fields, T.StructField("target", T.StringType()), T.StructField("pass", T.LongType()), T.StructField("attempt", T.StringType())]
)
_RUNS_SCHEMA = (
    "run_id long, request_id long, target_table string, started_at timestamp, finished_at timestamp, num_rows long, "
    "op_type int, op_time timestamp, start_id long, exit_code int, driver_pod string, replaces boolean, pass long, attempt string"
)


@dataclass(frozen=True)
class ServedTables:
    """Target tables that passes load into, addressed by name.

    ``existing`` maps names to tables from before the first pass. They are only
    read: what passes add lies in the folder ``location``, and :meth:`rows` puts
    both together. An overwritten table no longer includes its earlier rows.
    """

    location: str
    existing: dict[str, TableRef] = field(default_factory=dict)

    def _committed(self, spark: SparkSession, name: str, schema: T.StructType | str) -> DataFrame:
        chosen = committed_attempts(spark, f"{self.location}/commits", ["pass"])
        if chosen.isEmpty():
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.location}/{name}").join(chosen, ["pass", "attempt"], "left_semi")

    def runs(self, spark: SparkSession) -> DataFrame:
        """The run records of all passes; ``replaces`` marks loaded overwrites."""
        return self._committed(spark, "runs", _RUNS_SCHEMA)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The current rows of all tables: the loader's nine columns and ``target``."""
        replaced = self.runs(spark).where("replaces").groupBy(F.col("target_table").alias("target")).agg(F.max("pass").alias("since"))
        added = self._committed(spark, "rows", _ROWS_SCHEMA).join(replaced, "target", "left").where("since IS NULL OR pass >= since")
        rows = added.select(*LOADER_COLUMNS, "target")
        for name, ref in self.existing.items():
            before = read_table(spark, ref).select(*LOADER_COLUMNS, F.lit(name).alias("target"))
            rows = rows.unionByName(before.join(replaced, "target", "left_anti"))
        return rows

    def states(self, spark: SparkSession) -> DataFrame:
        """Each existing table's ``target``, ``rows`` and ``first_id``, the next ID; null if its rows have none."""
        names = spark.createDataFrame([(name,) for name in self.existing], "target string")
        loaded = self.runs(spark).where("exit_code = 0").select(F.col("target_table").alias("target"))
        counted = self.rows(spark).groupBy("target").agg(F.count("*").alias("rows"), F.max("ID").cast("long").alias("max_id"))
        rows = F.coalesce("rows", F.lit(0)).cast("long")
        first_id = F.when(rows == 0, F.lit(1).cast("long")).otherwise(F.col("max_id") + 1)
        return names.union(loaded).distinct().join(counted, "target", "left").select("target", rows.alias("rows"), first_id.alias("first_id"))


def with_row_counts(plan: DataFrame, states: DataFrame) -> DataFrame:
    """Add each target's number of rows before and after every request of a :func:`serve_plan`.

    Loaded rows are summed per target; every loaded overwrite starts a new sum.
    """
    loaded = F.col("outcome") == "loaded"
    added = F.when(loaded, F.col("num_rows")).otherwise(0)
    cut = (loaded & (F.col("save_mode") == "overwrite")).cast("long")
    summed = running_sums(plan, ["target"], ["requested_at", "request_id"], {"_through": added, "_cuts": cut})
    since = summed.where("_cuts > 0").groupBy("target", F.col("_cuts").alias("_cut")).agg(F.min(F.col("_through") - added).alias("_gone"))
    first = states.select("target", F.lit(0).cast("long").alias("_cut"), (-F.col("rows")).alias("_gone"))
    gone = since.unionByName(first)
    now = gone.withColumnsRenamed({"_cut": "_cuts", "_gone": "_gone_now"})
    earlier = gone.select("target", (F.col("_cut") + 1).alias("_cuts"), F.col("_gone").alias("_gone_before"))
    both = summed.join(now, ["target", "_cuts"], "left").join(earlier, ["target", "_cuts"], "left")
    before_load = F.col("_through") - added
    return both.withColumns(
        {
            "rows_after": F.col("_through") - F.coalesce("_gone_now", F.lit(0)),
            "rows_before": before_load - F.coalesce(F.when(cut == 1, F.col("_gone_before")).otherwise(F.col("_gone_now")), F.lit(0)),
        }
    ).drop("_through", "_cuts", "_gone_now", "_gone_before")


def _check_tally(plan: DataFrame, written: DataFrame) -> None:
    """Raise unless every target got as many rows as the plan says."""
    planned = plan.where("survives").groupBy("target").agg(F.sum("num_rows").alias("planned"))
    found = written.groupBy("target").agg(F.count("*").alias("found"))
    off = planned.join(found, "target", "full").where("coalesce(planned, 0) <> coalesce(found, 0)").first()
    if off:
        raise RuntimeError(f"{off.target} got {off.found or 0} rows instead of {off.planned or 0}")


def serve_pending_requests(
    spark: SparkSession,
    tables: ServedTables,
    requests: DataFrame,
    settings: DataFrame,
    runs: DataFrame,
    op_time: dt.datetime | None = None,
    driver_pod: str = "rangeloom",
) -> DataFrame:
    """Serve every valid request without a successful run, in ``runs`` or in an earlier pass, into ``tables``.

    Each target's requests run in the order they were received, ties by
    ``request_id``, as :func:`~rangeloom.plans.batches.serve_plan` describes. A
    request that fails writes nothing and stays pending. Returns one row per
    request: its ``target_table``, ``num_rows``, ``start_id`` (null if no batch
    was written), ``exit_code`` and the table's ``rows_before`` and
    ``rows_after``. One pass at a time is assumed.
    """
    started = dt.datetime.now(dt.timezone.utc)
    op_time = op_time or started
    history = runs.select(*RUN_COLUMNS).unionByName(tables.runs(spark).select(*RUN_COLUMNS))
    waiting = pending_requests(requests, history).select("request_id")
    valid = (
        validated_requests(requests, settings)
        .where("valid")
        .join(waiting, "request_id", "left_semi")
        .drop("requested_at")
        .withColumnRenamed("received_at", "requested_at")
    )
    states = TableRef(new_location(spark, "table-states"))
    write_table(tables.states(spark), states, "errorifexists")
    before = read_table(spark, states)
    planned = TableRef(new_location(spark, "serving-plan"))
    write_table(with_row_counts(serve_plan(valid, before), before), planned, "errorifexists")
    plan = read_table(spark, planned)

    last_pass = committed_attempts(spark, f"{tables.location}/commits", ["pass"]).agg(F.max("pass")).first()[0]
    number, attempt = (last_pass or 0) + 1, new_attempt()
    rows = generate_intervals(plan.where("survives"), "seed", op_time)
    append_attempt(rows.withColumn("pass", F.lit(number)), f"{tables.location}/rows", attempt, ["target", "pass"])
    written = spark.read.schema(_ROWS_SCHEMA).parquet(f"{tables.location}/rows").where((F.col("pass") == number) & (F.col("attempt") == attempt))
    _check_tally(plan, written)

    failed = ~F.col("outcome").isin("loaded", "ignored")
    # Request IDs are unique, so run IDs that keep their distances are too.
    last_run = history.agg(F.max("run_id")).first()[0] or 0
    first_request = plan.agg(F.min("request_id")).first()[0] or 0
    records = plan.select(
        (F.col("request_id") - first_request + last_run + 1).alias("run_id"),
        "request_id",
        F.col("target").alias("target_table"),
        instant_literal(started).alias("started_at"),
        instant_literal(None).alias("finished_at"),
        "num_rows",
        "op_type",
        F.when(F.col("outcome") == "loaded", instant_literal(op_time)).alias("op_time"),
        "start_id",
        failed.cast("int").alias("exit_code"),
        F.lit(driver_pod).alias("driver_pod"),
        ((F.col("outcome") == "loaded") & (F.col("save_mode") == "overwrite")).alias("replaces"),
        F.lit(number).cast("long").alias("pass"),
    )
    append_attempt(records, f"{tables.location}/runs", attempt, ["pass"])
    mark_committed(spark, f"{tables.location}/commits", {"pass": number}, attempt)
    return plan.select(
        "request_id", F.col("target").alias("target_table"), "num_rows", "start_id", failed.cast("int").alias("exit_code"), "rows_before", "rows_after"
    )
