"""Restoring a target table from the reports of the runs that loaded it.

Every successful run reports its first ID, its batch size and its load time.
That is enough to find the rows a run should have left and did not, and to
write the whole table again. Only the random columns depend on a seed, so
restored rows hold valid, but not necessarily the lost, random values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeloom.functions.schema import MAX_ID
from rangeloom.operators.audit import successful_runs
from rangeloom.operators.batch import BatchError, data_columns
from rangeloom.operators.ordering import running_sum
from rangeloom.plans.batches import generate_intervals, interval_ids
from rangeloom.sources.tables import TableRef, read_table, write_table


def lost_rows(table: DataFrame, runs: DataFrame, seed: int = 42) -> DataFrame:
    """The rows that successful runs should have left in ``table`` but that are not there, generated again.

    A run owns ``num_rows`` IDs from ``start_id`` on, under its ``op_time``. A
    pair of load time and ID that several runs own is restored once, as the run
    with the smallest ``run_id`` wrote it. Only load times and IDs are compared
    with the table; both columns are in the join key, so a large load is spread.
    """
    owners = successful_runs(runs).where("op_time IS NOT NULL AND start_id IS NOT NULL AND num_rows > 0")
    plan = owners.select("run_id", "op_time", "op_type", "num_rows", "start_id", (F.col("start_id") + F.col("num_rows")).alias("end_id"))
    stored = table.select(F.col("op_time"), F.col("ID").cast("long").alias("_id"))
    lost = interval_ids(plan).join(stored, ["op_time", "_id"], "left_anti")
    owner = F.min_by(F.struct("num_rows", "op_type"), "run_id").alias("_owner")
    return (
        lost.groupBy("op_time", "_id")
        .agg(owner)
        .select(*data_columns("_id", F.col("_owner.num_rows"), seed), F.col("_owner.op_type").cast("int").alias("op_type"), "op_time")
    )


def repair_short_loads(spark: SparkSession, target: TableRef, runs: DataFrame, staging: TableRef, seed: int = 42) -> DataFrame:
    """Append the :func:`lost_rows` of ``target`` to it and return them.

    The rows are written to the new table ``staging`` first, so what is appended
    and what is returned are the same rows even if a task is run again. Stored
    rows stay as they are, and a second repair finds nothing to add. Raises if
    the table did not grow by the number of restored rows.
    """
    before = read_table(spark, target)
    rows_before = before.count()
    write_table(lost_rows(before, runs, seed), staging, "errorifexists")
    restored = read_table(spark, staging)
    write_table(restored, target, "append")
    added, found = restored.count(), read_table(spark, target).count() - rows_before
    if added != found:
        raise RuntimeError(f"{target.label} grew by {found} rows instead of {added}")
    return restored


def rebuild_from_runs(spark: SparkSession, runs: DataFrame, target_table: str, out: TableRef, seed: int = 42) -> DataFrame:
    """Write to the new table ``out`` what the successful runs on ``target_table`` would have left without faults.

    The runs' batches follow one another from ID 1 on, in the order of the runs'
    ``start_id``, ``op_time`` and ``run_id``; runs without a positive size add
    nothing. A history of more rows than there are IDs raises before anything is
    written. Returns the table read back, after checking its size.
    """
    ours = successful_runs(runs).where(
        (F.col("target_table") == target_table) & F.col("op_time").isNotNull() & F.col("start_id").isNotNull() & (F.col("num_rows") > 0)
    )
    total = ours.agg(F.sum(F.col("num_rows").cast("decimal(38,0)"))).first()[0] or 0
    if total > MAX_ID:
        raise BatchError(f"the runs on {target_table} hold {total} rows, more than there are IDs")
    sized = ours.select("run_id", "start_id", "op_time", "op_type", "num_rows")
    through = running_sum(sized, [], ["start_id", "op_time", "run_id"], "num_rows", "_through")
    plan = through.select(
        (F.col("_through") - F.col("num_rows") + 1).alias("start_id"), (F.col("_through") + 1).alias("end_id"), "op_type", "op_time"
    )
    write_table(generate_intervals(plan, seed), out, "errorifexists")
    rebuilt = read_table(spark, out)
    found = rebuilt.count()
    if found != total:
        raise RuntimeError(f"the rebuilt table holds {found} rows instead of {total}")
    return rebuilt
