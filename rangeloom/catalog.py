"""Ready-to-run jobs over a folder of loader tables.

Each job takes a SparkSession and the folder holding the loader's tables as
Parquet (``random_data``, ``load_runs``, ``load_requests``, ``settings``,
and for the key-based generators ``orders`` and ``customer``), and returns a
DataFrame. Jobs that write (quarantines, copies, generated tables) write to
new folders below the shared scratch root (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeloom.functions import generators as G
from rangeloom.operators import audit, id_sets, id_sketches, requests, runs, state, verify
from rangeloom.operators.batch import generate_batch, id_range, stamp, typed_batch, with_generated_columns
from rangeloom.plans import batches, clustering, load, recovery, renumber, serving, twin
from rangeloom.sources.scratch import new_location
from rangeloom.sources.tables import TableRef, parquet_table, read_parquet_table, read_table, sql_over_view, write_table

# Fixed parameters of the standard jobs: batch size, seed, operation code and a pinned load time.
BATCH_SIZE = 1000
SEED = 42
OP_TYPE = 1
PINNED_OP_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BULK_ROWS = 100_000_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, name)


# --- the target table: scans, state and audits -------------------------------------------------


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of the target table, as the source supplies it."""
    return read_table(spark, parquet_table(tables_dir, "random_data"))


def select_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ID column of every stored row."""
    return table_scan(spark, tables_dir).select("ID")


def preview_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to twenty IDs for a person to inspect, in no defined order."""
    return select_ids(spark, tables_dir).limit(20)


def table_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and highest ID of the target table."""
    return state.table_state(table_scan(spark, tables_dir))


def next_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ID of the next batch."""
    return state.next_id(table_scan(spark, tables_dir))


# SQL that takes the loader's state from the session view of the target table.
STATE_SQL = "SELECT COUNT(1) AS rows, MAX(ID) AS max_id FROM tmp_view"


def sql_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loader's state through SQL text over a session view named ``tmp_view``."""
    return sql_over_view(table_scan(spark, tables_dir), "tmp_view", STATE_SQL)


def schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target table's schema compared with the loader's nine columns."""
    return audit.schema_report(spark, table_scan(spark, tables_dir).schema)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values per column of the target table."""
    return audit.table_profile(table_scan(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load time: rows, distinct IDs, ID range, null IDs, contiguity."""
    return audit.load_summary(table_scan(spark, tables_dir))


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs stored more than once."""
    return audit.duplicate_ids(table_scan(spark, tables_dir))


def id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of IDs missing between the lowest and highest stored ID."""
    return audit.id_gaps(table_scan(spark, tables_dir))


def null_id_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a null ID, written to a new quarantine table and read back."""
    out = TableRef(new_location(spark, "null-id-quarantine"))
    write_table(audit.null_id_rows(table_scan(spark, tables_dir)), out, "errorifexists")
    return read_table(spark, out)


def overlapping_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of loads that wrote the same IDs."""
    return audit.overlapping_loads(table_scan(spark, tables_dir))


def repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rows stored more than once."""
    return audit.repeated_rows(table_scan(spark, tables_dir))


def late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads overtaken by later-stamped loads holding lower IDs."""
    return audit.late_loads(table_scan(spark, tables_dir))


def verify_generated_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken generator rules per stored row; rows are split into quarantine and clean partitions."""
    out = TableRef(new_location(spark, "verified-rows"))
    return verify.verify_rows(table_scan(spark, tables_dir), _table(spark, tables_dir, "load_runs"), out)


def randomised_zero_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of zeros in RANDOMISED per load against the expected 2/(n+1)."""
    return audit.randomised_zero_share(table_scan(spark, tables_dir), _table(spark, tables_dir, "load_runs"))


def random_string_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every character across all random strings."""
    return audit.character_counts(table_scan(spark, tables_dir))


def dedupe_first_writer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ID, the first writer's winning; null-ID rows are quarantined."""
    table = table_scan(spark, tables_dir)
    quarantine = TableRef(new_location(spark, "dedupe-null-ids"))
    out = TableRef(new_location(spark, "deduplicated"))
    write_table(audit.null_id_rows(table), quarantine, "errorifexists")
    write_table(audit.first_writer_rows(table), out, "errorifexists")
    return read_table(spark, out)


def rows_loaded_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads, rows and distinct IDs per UTC day of load time."""
    return audit.rows_loaded_daily(table_scan(spark, tables_dir))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheap estimate of distinct IDs and the share of duplicates."""
    return audit.approx_distinct_ids(table_scan(spark, tables_dir))


def load_id_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct, shared and new IDs per UTC day, from one stored ID set per load."""
    stored = TableRef(new_location(spark, "load-id-sets"))
    write_table(id_sets.id_sets(table_scan(spark, tables_dir)), stored, "errorifexists")
    return id_sets.daily_id_counts(read_table(spark, stored))


def load_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated IDs that each load and the next one share or do not, from one stored sketch per load."""
    stored = TableRef(new_location(spark, "load-id-sketches"))
    write_table(id_sketches.id_sketches(table_scan(spark, tables_dir)), stored, "errorifexists")
    return id_sketches.changes_between_loads(read_table(spark, stored))


def format_load_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load time in the loader's log pattern."""
    return audit.load_times(table_scan(spark, tables_dir))


# --- generation ----------------------------------------------------------------------------------


def generate_id_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IDs of the next batch of the target table."""
    start = state.read_state(table_scan(spark, tables_dir)).next_id
    return id_range(spark, start, BATCH_SIZE)


def typed_batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs 1 to 1000 mapped to the seven typed data columns, checked against the target's schema."""
    audit.require_loader_schema(table_scan(spark, tables_dir))
    return typed_batch(id_range(spark, 1, BATCH_SIZE), BATCH_SIZE, SEED)


def next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-column batch continuing the target table."""
    start = state.read_state(table_scan(spark, tables_dir)).next_id
    return generate_batch(spark, start, BATCH_SIZE, SEED, OP_TYPE, PINNED_OP_TIME)


def stamp_load_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys stamped with one operation code and one load time."""
    return stamp(_table(spark, tables_dir, "customer").select("c_custkey"), OP_TYPE, PINNED_OP_TIME)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "orders").select("o_orderkey")


def gen_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustered values over the orders keys."""
    return _orders(spark, tables_dir).select("o_orderkey", G.clustered("o_orderkey", BATCH_SIZE).alias("clustered"))


def gen_scattered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scattered values over the orders keys."""
    return _orders(spark, tables_dir).select("o_orderkey", G.scattered("o_orderkey", BATCH_SIZE).alias("scattered"))


def gen_randomised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random values over the orders keys."""
    return _orders(spark, tables_dir).select("o_orderkey", G.randomised("o_orderkey", BATCH_SIZE, SEED).alias("randomised"))


def gen_random_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random letter strings over the orders keys."""
    return _orders(spark, tables_dir).select("o_orderkey", G.random_string("o_orderkey", 50, SEED).alias("random_string"))


def gen_padded_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded IDs over the orders keys."""
    return _orders(spark, tables_dir).select("o_orderkey", G.padded_id("o_orderkey", " ", 50, SEED).alias("small_vc"))


def gen_filler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constant filler over the orders keys."""
    return _orders(spark, tables_dir).select("o_orderkey", G.filler("x", 50).alias("padding"))


def synthetic_columns_for_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six generated columns attached to every orders row, sized by its row count."""
    orders = _orders(spark, tables_dir)
    n = orders.count()
    return with_generated_columns(orders, "o_orderkey", max(n, 1), SEED)


def bulk_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hundred million generated rows written straight to a new folder, read back."""
    audit.require_loader_schema(table_scan(spark, tables_dir))
    out = TableRef(new_location(spark, "bulk"))
    return load.bulk_generate(spark, out, BULK_ROWS, SEED, OP_TYPE, PINNED_OP_TIME)


def create_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load into a target that does not exist yet, created on request."""
    audit.require_loader_schema(table_scan(spark, tables_dir))
    target = TableRef(new_location(spark, "created-target"))
    report = load.incremental_load(spark, target, BATCH_SIZE, SEED, OP_TYPE, PINNED_OP_TIME, create_if_missing=True)
    return load.reports_frame(spark, [report])


def copy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole target table copied to a new location, read back."""
    return load.copy_table(spark, parquet_table(tables_dir, "random_data"), TableRef(new_location(spark, "copy")))


def resolve_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target table rewritten so that every row has an ID of its own; later writers' rows move behind the highest ID."""
    out = TableRef(new_location(spark, "resolved-ids"))
    return renumber.resolve_id_conflicts(spark, table_scan(spark, tables_dir), _table(spark, tables_dir, "load_runs"), out)


def clustered_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target table rewritten so that ranges of IDs and of load times touch few files; one row per file."""
    return clustering.write_clustered(table_scan(spark, tables_dir), TableRef(new_location(spark, "clustered")), files=64)


# --- run reports ---------------------------------------------------------------------------------


def reconcile_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported batch sizes against rows that landed."""
    return runs.reconcile_runs(_table(spark, tables_dir, "load_runs"), table_scan(spark, tables_dir))


def run_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, failures and requested rows per day."""
    return runs.run_outcomes_daily(_table(spark, tables_dir, "load_runs"))


def failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that failed or never finished."""
    return runs.failed_runs(_table(spark, tables_dir, "load_runs"))


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed time and throughput per finished run."""
    return runs.run_durations(_table(spark, tables_dir, "load_runs"))


def approx_run_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration percentiles of finished runs."""
    return runs.duration_quantiles(_table(spark, tables_dir, "load_runs"))


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of runs on one target whose run times overlap."""
    return runs.overlapping_runs(_table(spark, tables_dir, "load_runs"))


def duplicate_id_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of loads sharing IDs, with whether the runs behind them overlapped in time."""
    return runs.duplicate_id_causes(table_scan(spark, tables_dir), _table(spark, tables_dir, "load_runs"))


def upsert_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run reports merged into a new run history table, read back."""
    history = TableRef(new_location(spark, "run-history"))
    runs.merge_run_history(spark, history, _table(spark, tables_dir, "load_runs"))
    return read_table(spark, history).select(*runs.RUN_COLUMNS)


def rebuild_from_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target table written anew from its run reports, as complete runs one after another would have left it."""
    out = TableRef(new_location(spark, "rebuilt"))
    return recovery.rebuild_from_runs(spark, _table(spark, tables_dir, "load_runs"), "test.randomData", out, SEED)


# --- settings and requests -----------------------------------------------------------------------


def resolve_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed parameter row per configuration set."""
    return requests.resolve_settings(_table(spark, tables_dir, "settings"))


def validate_load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated requests; rejected ones are also written to a new rejects table."""
    checked = requests.validated_requests(_table(spark, tables_dir, "load_requests"), _table(spark, tables_dir, "settings"))
    out = TableRef(new_location(spark, "validated-requests"))
    write_table(checked.select(*requests.VALIDATION_COLUMNS), out, "errorifexists")
    written = read_table(spark, out)
    write_table(written.where("NOT valid"), TableRef(new_location(spark, "rejected-requests")), "errorifexists")
    return written


def plan_load_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID intervals for all valid append requests, serialised per target."""
    return batches.plan_load_batches(
        _table(spark, tables_dir, "load_requests"),
        _table(spark, tables_dir, "settings"),
        {"test.randomData": table_scan(spark, tables_dir)},
    )


def multi_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every queued request served into a new warehouse folder; one report row per request."""
    warehouse = new_location(spark, "warehouse")
    report = batches.serve_requests(
        _table(spark, tables_dir, "load_requests"), _table(spark, tables_dir, "settings"), warehouse, PINNED_OP_TIME
    )
    return report


def serve_pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request without a successful run, served into the tables as they stand; one row per request."""
    tables = serving.ServedTables(new_location(spark, "served"), {"test.randomData": parquet_table(tables_dir, "random_data")})
    inputs = [_table(spark, tables_dir, name) for name in ("load_requests", "settings", "load_runs")]
    return serving.serve_pending_requests(spark, tables, *inputs, PINNED_OP_TIME)


def request_volume_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests and rows asked for per target."""
    return requests.request_volume(_table(spark, tables_dir, "load_requests"))


def top_target_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested targets."""
    return requests.top_targets(_table(spark, tables_dir, "load_requests"), 10)


def request_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue arrival delays per configuration set."""
    return requests.request_latency(_table(spark, tables_dir, "load_requests"))


def pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests no successful run has served yet."""
    return requests.pending_requests(_table(spark, tables_dir, "load_requests"), _table(spark, tables_dir, "load_runs"))


def request_service_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue wait of each served request."""
    return requests.service_lag(_table(spark, tables_dir, "load_requests"), _table(spark, tables_dir, "load_runs"))


# --- invented tables ----------------------------------------------------------------------------


def order_line_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, price, rebate, return flag and ship date of every order line."""
    return _table(spark, tables_dir, "lineitem").select(
        F.col("l_quantity").cast("double").alias("quantity"),
        F.col("l_extendedprice").cast("double").alias("price"),
        (F.col("l_extendedprice") * F.col("l_discount")).cast("double").alias("rebate"),
        F.col("l_returnflag").alias("flag"),
        F.col("l_shipdate").cast("date").alias("ship_date"),
    )


def synthetic_twin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many invented order lines as there are real ones, distributed and correlated like them."""
    return twin.synthetic_twin(order_line_values(spark, tables_dir), SEED)


# Expected results as DuckDB SQL for the key-based generators and stamps, whose values are fixed by formula.

GEN_CLUSTERED_SQL = "SELECT o_orderkey, ((o_orderkey - 1) / 1000)::FLOAT AS clustered FROM orders"
GEN_SCATTERED_SQL = "SELECT o_orderkey, abs(o_orderkey - 1)::FLOAT AS scattered FROM orders"
GEN_PADDED_ID_SQL = (
    "SELECT o_orderkey, repeat(' ', greatest(49 - o_orderkey, 0)::INT) || o_orderkey::VARCHAR AS small_vc FROM orders"
)
GEN_FILLER_SQL = "SELECT o_orderkey, repeat('x', 50) AS padding FROM orders"
STAMP_LOAD_METADATA_SQL = (
    "SELECT c_custkey, 1 AS op_type, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS op_time FROM customer"
)
