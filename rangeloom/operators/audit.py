"""Audits of a loader target table.

The target table collects the batches of many loader runs. Concurrent runs,
retried writes, short writes, late commits and hand edits leave duplicate
IDs, repeated rows, gaps, null IDs and broken values behind. These
operators find and measure them. Each is a plan of scans, partial
aggregates and equi-joins: grouping keys that may be hot (one load time can
hold a large share of the rows) are always pre-aggregated map-side, and
order-dependent steps go through :mod:`rangeloom.operators.ordering`.

A load is the set of rows sharing one ``op_time``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangeloom.functions import generators as G
from rangeloom.functions.schema import EXPECTED_TYPES, LOADER_COLUMNS
from rangeloom.functions.timefmt import LOG_PATTERN, format_utc, utc_day
from rangeloom.operators.ordering import dominance_counts, with_next_value


class SchemaMismatchError(ValueError):
    """The target table's schema is not the loader's nine-column schema."""


def _count() -> Column:
    return F.count(F.lit(1))


def load_summary(df: DataFrame) -> DataFrame:
    """Per load time: rows, distinct IDs, ID range, null IDs and whether the IDs are contiguous."""
    per_id = df.groupBy("op_time", "ID").agg(_count().alias("_rows"))
    summary = per_id.groupBy("op_time").agg(
        F.sum("_rows").alias("rows"),
        F.count("ID").alias("distinct_ids"),
        F.min("ID").alias("min_id"),
        F.max("ID").alias("max_id"),
        F.coalesce(F.sum(F.when(F.col("ID").isNull(), F.col("_rows"))), F.lit(0)).alias("null_ids"),
    )
    span = F.col("max_id").cast("long") - F.col("min_id").cast("long") + 1
    return summary.withColumn(
        "contiguous", (F.col("distinct_ids") > 0) & F.coalesce(span == F.col("distinct_ids"), F.lit(False))
    )


def duplicate_ids(df: DataFrame) -> DataFrame:
    """IDs stored in more than one row: copies, distinct loads, and whether all copies are identical.

    IDs are counted first on the ID column alone; only the rows of repeated
    IDs are then grouped by their full content.
    """
    repeated = df.where(F.col("ID").isNotNull()).groupBy("ID").agg(_count().alias("copies")).where("copies > 1")
    variants = (
        df.join(repeated.select("ID"), "ID", "left_semi")
        .groupBy(*LOADER_COLUMNS)
        .agg(_count().alias("_n"))
    )
    per_id = variants.groupBy("ID").agg(
        F.sum("_n").alias("copies"),
        F.count_distinct("op_time").alias("loads"),
        _count().alias("_variants"),
    )
    return per_id.select("ID", "copies", "loads", (F.col("_variants") == 1).alias("identical"))


def id_gaps(df: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """Maximal runs of missing IDs strictly between the lowest and highest stored ID."""
    ids = df.where(F.col("ID").isNotNull()).select(F.col("ID").cast("long").alias("ID")).distinct()
    nxt = with_next_value(ids, "ID", [], value_bits=32, bucket_bits=bucket_bits, out="_next")
    gaps = nxt.where(F.col("_next") > F.col("ID") + 1)
    return gaps.select(
        (F.col("ID") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("ID") - 1).alias("missing"),
    )


def null_id_rows(df: DataFrame) -> DataFrame:
    """Rows whose ID is null, all columns unchanged, repeats kept."""
    return df.where(F.col("ID").isNull())


def repeated_rows(df: DataFrame) -> DataFrame:
    """Distinct full rows stored two or more times, with their number of copies.

    A 128-bit fingerprint of each row is counted first, which shuffles 16
    bytes per row; only rows whose fingerprint repeats are grouped by their
    full content, so the result is exact.
    """
    fp = fingerprint(df.columns)
    marked = df.withColumns({"_fp1": fp[0], "_fp2": fp[1]})
    seen_twice = marked.groupBy("_fp1", "_fp2").agg(_count().alias("_n")).where("_n > 1").select("_fp1", "_fp2")
    return (
        marked.join(seen_twice, ["_fp1", "_fp2"], "left_semi")
        .groupBy(*df.columns)
        .agg(_count().alias("copies"))
        .where("copies > 1")
    )


def fingerprint(columns: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row's columns and of which of them are null.

    The null bitmap tells apart rows that differ only in where a null sits,
    which the hash alone (it skips nulls) would not.
    """
    nulls = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        nulls = nulls.bitwiseOR(F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    parts = [nulls, *[F.col(c) for c in columns]]
    return G.keyed_hash(7, 11, *parts), G.keyed_hash(13, 17, *parts)


def overlapping_loads(df: DataFrame) -> DataFrame:
    """Pairs of loads that hold at least one common non-null ID, with the number of shared IDs.

    Each ID is reduced, in one aggregation with map-side sets, to the sorted
    set of loads holding it; IDs with the same set of two or more loads are
    counted together, and pairs are formed per distinct set, not per ID.
    """
    holders = (
        df.where(F.col("ID").isNotNull())
        .groupBy("ID")
        .agg(F.sort_array(F.collect_set("op_time")).alias("_loads"))
        .where(F.size("_loads") > 1)
    )
    by_set = holders.groupBy("_loads").agg(_count().alias("_ids"))
    pairs = (
        by_set.select("_loads", "_ids", F.posexplode("_loads").alias("_i", "load_a"))
        .select("_ids", "load_a", "_i", F.posexplode("_loads").alias("_j", "load_b"))
        .where(F.col("_i") < F.col("_j"))
    )
    return pairs.groupBy("load_a", "load_b").agg(F.sum("_ids").alias("shared_ids"))


def load_minimums(df: DataFrame) -> DataFrame:
    """Per load with at least one non-null ID: its lowest ID."""
    return df.where(F.col("ID").isNotNull()).groupBy("op_time").agg(F.min("ID").alias("min_id"))


def late_loads(df: DataFrame) -> DataFrame:
    """Loads stamped earlier than some load holding lower IDs, with how many loads overtook them.

    A load ``L`` is overtaken by ``M`` when ``M`` has a later ``op_time`` and a
    lower ``min_id``. The count is an exact two-dimensional dominance count
    over the per-load minimums (see :func:`dominance_counts`).
    """
    mins = load_minimums(df).withColumn("_t", F.unix_micros("op_time"))
    counted = dominance_counts(mins, "op_time", "min_id", "_t", "overtaken_by")
    return counted.where(F.col("overtaken_by") > 0).select("op_time", "min_id", "overtaken_by")


def randomised_zero_share(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Per load whose successful runs agree on one batch size ``n >= 2``: zeros among RANDOMISED vs ``2/(n+1)``."""
    sizes = (
        successful_runs(runs)
        .where(F.col("op_time").isNotNull())
        .groupBy("op_time")
        .agg(F.min("num_rows").alias("n"), F.max("num_rows").alias("_n_max"))
        .where((F.col("n") == F.col("_n_max")) & (F.col("n") >= 2))
        .drop("_n_max")
    )
    counts = (
        df.where(F.col("RANDOMISED").isNotNull())
        .groupBy("op_time")
        .agg(_count().alias("rows"), F.sum(F.when(F.col("RANDOMISED") == 0, 1).otherwise(0)).cast("long").alias("zeros"))
    )
    joined = counts.join(sizes, "op_time", "inner").where(F.col("rows") > 0)
    return joined.select(
        "op_time",
        F.col("n").cast("long").alias("n"),
        "rows",
        "zeros",
        (F.col("zeros") / F.col("rows")).alias("zero_share"),
        (F.lit(2.0) / (F.col("n") + 1)).alias("expected_share"),
    )


def successful_runs(runs: DataFrame) -> DataFrame:
    """One row per run with exit code 0 (reports collected twice count once)."""
    return runs.where(F.col("exit_code") == 0).dropDuplicates(["run_id"])


def character_counts(df: DataFrame, column: str = "RANDOM_STRING") -> DataFrame:
    """Occurrences of every character (Unicode code point) over all non-null values of a string column."""
    # Splitting on the empty pattern yields code points (supplementary characters stay whole); an empty
    # string yields one empty piece, which is not a character.
    chars = df.where(F.col(column).isNotNull()).select(F.explode(F.split(F.col(column), "")).alias("ch"))
    return chars.where(F.col("ch") != "").groupBy("ch").agg(_count().alias("occurrences"))


def first_writer_rows(df: DataFrame) -> DataFrame:
    """One row per non-null ID: the earliest load's row; ties by smallest RANDOM_STRING, then RANDOMISED (nulls last).

    Rows whose ID is stored once pass as they are. Of the others, the winner is
    the minimum of an ordered struct, an aggregate that Spark combines map-side,
    so an ID with many copies never lands whole in one task.
    """
    rows = df.where(F.col("ID").isNotNull()).select(*LOADER_COLUMNS)
    repeated = rows.groupBy("ID").agg(_count().alias("_copies")).where("_copies > 1").select("ID")
    order = F.struct(
        F.col("op_time").alias("_t"),
        F.col("RANDOM_STRING").isNull().alias("_s_null"),
        F.col("RANDOM_STRING").alias("_s"),
        F.col("RANDOMISED").isNull().alias("_r_null"),
        F.col("RANDOMISED").alias("_r"),
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(LOADER_COLUMNS)],
    )
    winners = rows.join(repeated, "ID", "left_semi").groupBy("ID").agg(F.min(order).alias("_w"))
    return rows.join(repeated, "ID", "left_anti").unionByName(
        winners.select(*[F.col(f"_w._c{i}").alias(c) for i, c in enumerate(LOADER_COLUMNS)])
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls and distinct non-null values.

    Each column is counted on its own, so a columnar source reads only that
    column. Values are grouped as they are: floats by value (-0.0 equals 0.0),
    strings byte for byte.
    """
    profiles = []
    for c in df.columns:
        counts = df.agg(_count().alias("rows"), F.count(F.col(c)).alias("_set"), F.count_distinct(F.col(c)).alias("distinct_values"))
        profiles.append(
            counts.select(F.lit(c).alias("column_name"), "rows", (F.col("rows") - F.col("_set")).alias("nulls"), "distinct_values")
        )
    return reduce(DataFrame.union, profiles)


def schema_rows(schema: T.StructType) -> list[tuple[str, str | None, str | None, bool]]:
    """Compare a schema with the loader's nine columns (names case-insensitive, nullability ignored).

    One entry per expected column, then one per extra stored column:
    ``(column_name, expected_type, found_type, matches)``. Pure metadata.
    """
    stored = {f.name.lower(): f for f in schema.fields}
    rows: list[tuple[str, str | None, str | None, bool]] = []
    expected_names = set()
    for name, type_name in EXPECTED_TYPES:
        expected_names.add(name.lower())
        found = stored.get(name.lower())
        found_type = found.dataType.simpleString().upper() if found else None
        rows.append((name, type_name, found_type, found_type == type_name))
    for f in schema.fields:
        if f.name.lower() not in expected_names:
            rows.append((f.name, None, f.dataType.simpleString().upper(), False))
    return rows


def schema_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """:func:`schema_rows` as a DataFrame."""
    out_schema = "column_name string, expected_type string, found_type string, matches boolean"
    return spark.createDataFrame(schema_rows(schema), out_schema)


def require_loader_schema(df: DataFrame) -> None:
    """Stop a load when any expected column is missing or has another type (no Spark job runs)."""
    bad = [r for r in schema_rows(df.schema) if r[1] and not r[3]]
    if bad:
        detail = ", ".join(f"{name} (expected {want}, found {got})" for name, want, got, _ in bad)
        raise SchemaMismatchError(f"target schema does not match the loader's: {detail}")


def rows_loaded_daily(df: DataFrame) -> DataFrame:
    """Per UTC day of op_time: distinct loads, rows and distinct non-null IDs."""
    dated = df.select(utc_day("op_time").alias("day"), "op_time", "ID")
    per_load_id = dated.groupBy("day", "op_time", "ID").agg(_count().alias("_rows"))
    per_id = per_load_id.groupBy("day", "ID").agg(F.sum("_rows").alias("_rows"))
    volume = per_id.groupBy("day").agg(F.sum("_rows").alias("rows"), F.count("ID").alias("distinct_ids"))
    loads = per_load_id.select("day", "op_time").distinct().groupBy("day").agg(_count().alias("loads"))
    return volume.join(loads, "day").select("day", "loads", "rows", "distinct_ids")


def approx_distinct_ids(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-null IDs (relative SD ``rsd``)."""
    agg = df.agg(_count().alias("rows"), F.approx_count_distinct("ID", rsd).alias("distinct_ids_approx"))
    return agg.select(
        "rows",
        F.col("distinct_ids_approx").cast("long").alias("distinct_ids_approx"),
        F.when(F.col("rows") > 0, 1 - F.col("distinct_ids_approx") / F.col("rows")).alias("duplicate_share_approx"),
    )


def load_times(df: DataFrame, pattern: str = LOG_PATTERN) -> DataFrame:
    """Each distinct load time with its text in the loader's log pattern (UTC)."""
    return df.select("op_time").distinct().select("op_time", format_utc("op_time", pattern).alias("load_time_text"))


# Expected results as DuckDB SQL (tables as views under their names) stating what the audits return.

LOAD_SUMMARY_SQL = """
SELECT op_time, count(*) AS rows, count(DISTINCT ID) AS distinct_ids, min(ID) AS min_id, max(ID) AS max_id,
       count(*) FILTER (WHERE ID IS NULL) AS null_ids,
       coalesce(count(DISTINCT ID) > 0 AND max(ID)::BIGINT - min(ID) + 1 = count(DISTINCT ID), false) AS contiguous
FROM random_data GROUP BY op_time
"""

DUPLICATE_IDS_SQL = """
SELECT ID, count(*) AS copies, count(DISTINCT op_time) AS loads,
       count(DISTINCT (ID, CLUSTERED, SCATTERED, RANDOMISED, RANDOM_STRING, SMALL_VC, PADDING, op_type, op_time)) = 1
         AS identical
FROM random_data WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) > 1
"""

ID_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT ID::BIGINT AS id FROM random_data WHERE ID IS NOT NULL),
     nxt AS (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM ids)
SELECT id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - id - 1 AS missing FROM nxt WHERE next_id > id + 1
"""

NULL_ID_ROWS_SQL = "SELECT * FROM random_data WHERE ID IS NULL"

OVERLAPPING_LOADS_SQL = """
WITH p AS (SELECT DISTINCT op_time, ID FROM random_data WHERE ID IS NOT NULL)
SELECT a.op_time AS load_a, b.op_time AS load_b, count(*) AS shared_ids
FROM p a JOIN p b ON a.ID = b.ID AND a.op_time < b.op_time GROUP BY a.op_time, b.op_time
"""

REPEATED_ROWS_SQL = """
SELECT ID, CLUSTERED, SCATTERED, RANDOMISED, RANDOM_STRING, SMALL_VC, PADDING, op_type, op_time, count(*) AS copies
FROM random_data GROUP BY ALL HAVING count(*) > 1
"""

LATE_LOADS_SQL = """
WITH l AS (SELECT op_time, min(ID) AS min_id FROM random_data WHERE ID IS NOT NULL GROUP BY op_time)
SELECT a.op_time, a.min_id, count(*) AS overtaken_by
FROM l a JOIN l b ON b.op_time > a.op_time AND b.min_id < a.min_id GROUP BY a.op_time, a.min_id
"""

RANDOM_STRING_LETTER_COUNTS_SQL = """
SELECT ch, count(*) AS occurrences
FROM (SELECT unnest(string_split(RANDOM_STRING, '')) AS ch FROM random_data WHERE RANDOM_STRING IS NOT NULL)
WHERE ch <> '' GROUP BY ch
"""

DEDUPE_FIRST_WRITER_SQL = """
SELECT ID, CLUSTERED, SCATTERED, RANDOMISED, RANDOM_STRING, SMALL_VC, PADDING, op_type, op_time
FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY op_time, RANDOM_STRING NULLS LAST, RANDOMISED NULLS LAST,
                                   CLUSTERED NULLS FIRST, SCATTERED NULLS FIRST, SMALL_VC NULLS FIRST,
                                   PADDING NULLS FIRST, op_type NULLS FIRST) AS rn
      FROM random_data WHERE ID IS NOT NULL)
WHERE rn = 1
"""

ROWS_LOADED_DAILY_SQL = """
SELECT (op_time AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT op_time) AS loads, count(*) AS rows,
       count(DISTINCT ID) AS distinct_ids
FROM random_data GROUP BY 1
"""

FORMAT_LOAD_TIME_SQL = """
SELECT DISTINCT op_time, strftime(op_time AT TIME ZONE 'UTC', '%d/%m/%Y %H:%M:%S.%S') AS load_time_text FROM random_data
"""

TABLE_STATE_SQL = "SELECT count(*) AS rows, max(ID) AS max_id FROM random_data"

NEXT_ID_SQL = "SELECT (CASE WHEN count(*) = 0 THEN 1 ELSE max(ID) + 1 END)::BIGINT AS next_id FROM random_data"

SELECT_IDS_SQL = "SELECT ID FROM random_data"

TABLE_SCAN_SQL = "SELECT * FROM random_data"

RANDOMISED_ZERO_SHARE_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM load_runs WHERE exit_code = 0),
     s AS (SELECT op_time, min(num_rows) AS n FROM r WHERE op_time IS NOT NULL GROUP BY op_time
           HAVING min(num_rows) = max(num_rows) AND min(num_rows) >= 2),
     c AS (SELECT op_time, count(*) AS rows, count(*) FILTER (WHERE RANDOMISED = 0) AS zeros
           FROM random_data WHERE RANDOMISED IS NOT NULL GROUP BY op_time)
SELECT c.op_time, s.n, c.rows, c.zeros, c.zeros / c.rows AS zero_share, 2.0 / (s.n + 1) AS expected_share
FROM c JOIN s USING (op_time) WHERE c.rows > 0
"""

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values "
    "FROM random_data"
    for c in LOADER_COLUMNS
)
