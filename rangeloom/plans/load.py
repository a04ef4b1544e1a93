"""The verified incremental load and the jobs built from it.

One load takes three Spark actions: the state aggregate before the write
(one row to the driver), the append itself (whose row count is measured
while writing, with an ``Observation``, instead of generating the batch a
second time), and a count of the table read back afterwards.

The loader assumes a single writer per target: nothing locks the table
between reading its highest ID and appending, so two concurrent loads of
one target can write the same IDs. :mod:`rangeloom.plans.batches` plans IDs
for many queued requests at once to avoid that.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangeloom.functions.schema import LOADER_SCHEMA
from rangeloom.operators.audit import require_loader_schema
from rangeloom.operators.batch import check_batch, generate_batch
from rangeloom.operators.state import TableState, read_state
from rangeloom.sources.tables import (
    SAVE_MODES,
    MissingTableError,
    TableRef,
    normalise_save_mode,
    read_table,
    write_table,
)

LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("max_id_before", T.IntegerType()),
        T.StructField("start_id", T.LongType()),
        T.StructField("end_id", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("tallies", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class LoadReport:
    """Outcome of one verified load; ``end_id`` is exclusive."""

    target: str
    rows_before: int
    max_id_before: int | None
    start_id: int
    end_id: int
    rows_written: int
    rows_after: int
    tallies: bool


def observed_write(df: DataFrame, ref: TableRef, mode: str) -> int:
    """Write ``df`` and return the number of rows the write consumed, counted during the write."""
    observation = Observation("rows_written")
    write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), ref, mode)
    return int(observation.get.get("rows", 0))


def incremental_load(
    spark: SparkSession,
    target: TableRef,
    n: int,
    seed: int = 42,
    op_type: int | None = 1,
    op_time: dt.datetime | None = None,
    create_if_missing: bool = False,
    partitions: int | None = None,
) -> LoadReport:
    """Read the target's state, generate the next ``n`` rows, append them, read back and reconcile.

    Errors are raised before anything is written: a negative ``n``, a table
    with rows but no non-null ID, a batch that overflows the 32-bit ID, a
    target whose schema is not the loader's, and a missing target unless
    ``create_if_missing`` is set (then the table is created with the loader's
    schema, even for an empty batch).
    """
    if n < 0:
        check_batch(1, n)
    try:
        existing = read_table(spark, target)
        require_loader_schema(existing)
        state = read_state(existing)
    except MissingTableError:
        if not create_if_missing:
            raise
        state = TableState(0, None)
    start = state.next_id
    check_batch(start, n)
    if op_time is None:
        op_time = dt.datetime.now(dt.timezone.utc)
    batch = generate_batch(spark, start, n, seed, op_type, op_time, partitions)
    written = observed_write(batch, target, "append")
    rows_after = read_table(spark, target).count()
    return LoadReport(
        target=target.label,
        rows_before=state.rows,
        max_id_before=state.max_id,
        start_id=start,
        end_id=start + n,
        rows_written=written,
        rows_after=rows_after,
        tallies=reconcile_counts(state.rows, rows_after, n),
    )


def reports_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    """Load reports as a DataFrame (one row per load)."""
    return spark.createDataFrame([tuple(asdict(r).values()) for r in reports], LOAD_REPORT_SCHEMA)


def reconcile_counts(rows_before: int, rows_after: int, n: int) -> bool:
    """The loader's tally: the table grew by exactly the batch size."""
    return rows_after - rows_before - n == 0


REPEATED_SCHEMA = T.StructType(
    [
        T.StructField("round", T.IntegerType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("start_id", T.LongType()),
        T.StructField("end_id", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("tallies", T.BooleanType()),
    ]
)


def repeated_loads(
    spark: SparkSession,
    target: TableRef,
    rounds: int,
    n: int,
    seed: int = 42,
    op_type: int | None = 1,
    first_op_time: dt.datetime | None = None,
    step: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Run :func:`incremental_load` ``rounds`` times, each continuing from the state the last one left.

    Round ``r`` stamps ``first_op_time + (r - 1) * step``.
    """
    base = first_op_time or dt.datetime.now(dt.timezone.utc)
    out = []
    for r in range(1, rounds + 1):
        rep = incremental_load(spark, target, n, seed, op_type, base + (r - 1) * step)
        out.append((r, rep.rows_before, rep.start_id, rep.end_id, rep.rows_after, rep.tallies))
    return spark.createDataFrame(out, REPEATED_SCHEMA)


SINK_MODES_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("rows_after", T.LongType()),
    ]
)


def write_under_modes(spark: SparkSession, batch: DataFrame, targets: dict[str, TableRef]) -> DataFrame:
    """Write ``batch`` into one existing table per save mode and report what each mode leaves.

    ``targets`` maps a mode name (any letter case) to its table. A write that
    raises is reported as failed; ``rows_after`` is the table's count afterwards.
    """
    out = []
    for mode, ref in targets.items():
        canonical = normalise_save_mode(mode)
        try:
            write_table(batch, ref, mode)
            failed = False
        except Exception:  # the errorifexists mode reports an existing table by raising
            failed = True
        out.append((canonical, failed, read_table(spark, ref).count()))
    return spark.createDataFrame(out, SINK_MODES_SCHEMA)


def copy_table(spark: SparkSession, source: TableRef, target: TableRef) -> DataFrame:
    """Copy every row of ``source`` to a new table ``target`` and return the copy read back.

    Fails, writing nothing, when the target already exists. Rows, repeats,
    nulls, names and types are kept; the source's format may differ from the target's.
    """
    write_table(read_table(spark, source), target, "errorifexists")
    return read_table(spark, target)


def bulk_generate(
    spark: SparkSession,
    target: TableRef,
    n: int,
    seed: int = 42,
    op_type: int | None = 1,
    op_time: dt.datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Generate IDs 1 to ``n`` straight into a new table, without reading any prior state.

    The table must not exist yet. Returns the written table read back.
    """
    batch = generate_batch(spark, 1, n, seed, op_type, op_time or dt.datetime.now(dt.timezone.utc), partitions)
    write_table(batch, target, "errorifexists")
    return read_table(spark, target)


__all__ = [
    "LOADER_SCHEMA",
    "LOAD_REPORT_SCHEMA",
    "SAVE_MODES",
    "LoadReport",
    "bulk_generate",
    "copy_table",
    "incremental_load",
    "observed_write",
    "reconcile_counts",
    "repeated_loads",
    "reports_frame",
    "write_under_modes",
]
