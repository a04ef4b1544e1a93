"""Giving every row of a table an ID of its own after concurrent runs reused IDs.

The first writer of an ID keeps it. Later writers' rows are not dropped but move
behind the highest ID, and so do rows without an ID. Only rows that share an ID
or have none are compared and ordered; all others pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeloom.functions import generators as G
from rangeloom.functions.schema import LOADER_COLUMNS, MAX_ID
from rangeloom.operators.audit import successful_runs
from rangeloom.operators.batch import BatchError
from rangeloom.operators.intervals import interval_join
from rangeloom.operators.ordering import running_sum
from rangeloom.operators.state import read_state
from rangeloom.sources.tables import TableRef, read_table, write_table

# Rows are ordered by these columns: the first writer's first.
_FIRST = ["op_time", "ID", "RANDOM_STRING", "RANDOMISED"]
ROW_ORDER = _FIRST + [c for c in LOADER_COLUMNS if c not in _FIRST]


def with_later_flag(shared: DataFrame) -> DataFrame:
    """Add ``_later`` to distinct rows: whether the row is not the first of its ID, or has none."""
    # Nulls come last, also inside a struct.
    rank = F.struct(*[part for c in ROW_ORDER for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    first = shared.where("ID IS NOT NULL").groupBy("ID").agg(F.min(rank).alias("_first"))
    return shared.join(first, "ID", "left").withColumn("_later", F.col("_first").isNull() | ~rank.eqNullSafe(F.col("_first"))).drop("_first")


def moved_rows(later: DataFrame, runs: DataFrame, next_id: int) -> DataFrame:
    """The distinct rows ``later`` with new IDs from ``next_id`` on, in :data:`ROW_ORDER`.

    A row whose run is known gets the values that the run would have generated for
    the new ID; its random values stay.
    """
    placed = running_sum(later, [], [F.col(c).asc_nulls_last() for c in ROW_ORDER], F.lit(1), "_place")

    owners = successful_runs(runs).select(
        "run_id", F.col("op_time").alias("_run_time"), F.col("start_id").alias("_start"), (F.col("start_id") + F.col("num_rows")).alias("_end"), "num_rows"
    )
    owned = interval_join(placed.select("_place", "op_time", "ID"), owners, ["op_time"], "ID", ["_run_time"], "_start", "_end")
    sizes = owned.groupBy("_place").agg(F.min_by("num_rows", "run_id").alias("_n"))
    new_id = F.col("_place") + (next_id - 1)
    n = F.col("_n")
    renewed = {"CLUSTERED": G.clustered(new_id, n), "SCATTERED": G.scattered(new_id, n), "SMALL_VC": G.padded_id(new_id)}
    values = [F.when(n.isNull(), F.col(c)).otherwise(renewed[c]).alias(c) if c in renewed else F.col(c) for c in LOADER_COLUMNS[1:]]
    return placed.join(sizes, "_place", "left").select(new_id.cast("int").alias("ID"), *values)


def resolve_id_conflicts(spark: SparkSession, table: DataFrame, runs: DataFrame, out: TableRef) -> DataFrame:
    """Write ``table`` to the new table ``out`` with every ID used once, and return it read back.

    Rows that are equal in all columns count once. Raises before anything is
    written if the new IDs would pass the largest one or the table has rows but no
    ID, and afterwards if ``out`` does not hold every row. Doing it again changes nothing.
    """
    rows = table.select(*LOADER_COLUMNS)
    repeated = rows.where("ID IS NOT NULL").groupBy("ID").agg(F.count("*").alias("_copies")).where("_copies > 1").select("ID")
    shared = rows.join(repeated, "ID", "left_semi").union(rows.where("ID IS NULL")).distinct()
    single = rows.where("ID IS NOT NULL").join(repeated, "ID", "left_anti")
    distinct, ids = shared.agg(F.count("*"), F.count_distinct("ID")).first()
    next_id = read_state(rows).next_id
    if distinct - ids and next_id + distinct - ids - 1 > MAX_ID:
        raise BatchError(f"{distinct - ids} rows need new IDs from {next_id} on, past the largest ID {MAX_ID}")
    flagged = with_later_flag(shared)
    moved = moved_rows(flagged.where("_later").drop("_later"), runs, next_id)
    kept = flagged.where("NOT _later").select(*LOADER_COLUMNS)
    write_table(single.unionByName(kept).unionByName(moved), out, "errorifexists")
    written = read_table(spark, out)
    found, expected = written.count(), single.count() + distinct
    if found != expected:
        raise RuntimeError(f"{out.label} holds {found} rows instead of {expected}")
    return written


# The expected table as DuckDB SQL.
RESOLVED_IDS_SQL = """
WITH d AS (SELECT DISTINCT ID, CLUSTERED, SCATTERED, RANDOMISED, RANDOM_STRING, SMALL_VC, PADDING, op_type, op_time FROM random_data),
o AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY op_time, RANDOM_STRING, RANDOMISED, CLUSTERED, SCATTERED, SMALL_VC, PADDING, op_type) AS copy,
      FROM d),
m AS (SELECT *, (SELECT max(ID) FROM random_data) + row_number() OVER (
        ORDER BY op_time, ID, RANDOM_STRING, RANDOMISED, CLUSTERED, SCATTERED, SMALL_VC, PADDING, op_type) AS new_id
      FROM o WHERE ID IS NULL OR copy > 1),
r AS (SELECT DISTINCT ON (run_id) * FROM load_runs WHERE exit_code = 0),
s AS (SELECT new_id, arg_min(r.num_rows, r.run_id) AS n FROM m JOIN r ON r.op_time = m.op_time AND m.ID >= r.start_id AND m.ID < r.start_id + r.num_rows
      GROUP BY 1)
SELECT ID, CLUSTERED, SCATTERED, RANDOMISED, RANDOM_STRING, SMALL_VC, PADDING, op_type, op_time FROM o WHERE ID IS NOT NULL AND copy = 1
UNION ALL
SELECT new_id::INT, CASE WHEN n IS NULL THEN CLUSTERED ELSE ((new_id - 1) / n::DOUBLE)::FLOAT END,
       CASE WHEN n IS NULL THEN SCATTERED ELSE abs(new_id - 1 % n)::FLOAT END, RANDOMISED, RANDOM_STRING,
       CASE WHEN n IS NULL THEN SMALL_VC ELSE repeat(' ', greatest(49 - new_id, 0)::BIGINT) || new_id END, PADDING, op_type, op_time
FROM m LEFT JOIN s USING (new_id)
"""
