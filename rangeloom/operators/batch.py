"""Generating loader batches: ID ranges, the typed data columns and load stamps.

A batch is the half-open ID interval ``[start, start + n)``. Spark's ``range``
distributes it without a shuffle, and the generators of
:mod:`rangeloom.functions.generators` turn each ID into the seven typed data
columns in one projection. The result depends only on ``(start, n, seed)``,
never on the number of partitions, so a retried task regenerates exactly the
rows it lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeloom.functions import generators as G
from rangeloom.functions.schema import DATA_COLUMNS, MAX_ID

# Rows per partition of a generated range: about 150 MB of rows in memory
# and a Parquet file of roughly half that, whatever the batch size.
ROWS_PER_PARTITION = 1_000_000


class BatchError(ValueError):
    """A batch that the loader must not generate or write."""


def check_batch(start: int, n: int) -> None:
    """Reject a negative size or a batch whose last ID does not fit the 32-bit ID column."""
    if n < 0:
        raise BatchError(f"batch size must not be negative, got {n}")
    if n > 0 and start + n - 1 > MAX_ID:
        raise BatchError(f"batch [{start}, {start + n}) ends past the largest ID {MAX_ID}")
    if n > 0 and start < -MAX_ID - 1:
        raise BatchError(f"batch start {start} is below the smallest ID")


def range_partitions(spark: SparkSession, n: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions for ``n`` generated rows: bounded partition size, at least the cluster's parallelism."""
    wanted = -(-n // rows_per_partition) if n > 0 else 1
    return max(1, min(max(wanted, spark.sparkContext.defaultParallelism), max(n, 1)))


def id_range(spark: SparkSession, start: int, n: int, partitions: int | None = None) -> DataFrame:
    """``n`` consecutive integers from ``start`` in column ``id`` (BIGINT), each exactly once."""
    if n < 0:
        raise BatchError(f"batch size must not be negative, got {n}")
    parts = partitions or range_partitions(spark, n)
    return spark.range(start, start + n, 1, parts)


def data_columns(
    key: Column | str,
    n: int | Column,
    seed: int = 42,
    string_length: int = 50,
    pad_chars: str = " ",
    pad_width: int = 50,
    filler_chars: str = "x",
    filler_length: int = 50,
) -> list[Column]:
    """The seven typed data columns computed from an integer key and batch size."""
    return [
        G.as_key(key).cast("int").alias("ID"),
        G.clustered(key, n).alias("CLUSTERED"),
        G.scattered(key, n).alias("SCATTERED"),
        G.randomised(key, n, seed).alias("RANDOMISED"),
        G.random_string(key, string_length, seed).alias("RANDOM_STRING"),
        G.padded_id(key, pad_chars, pad_width, seed).alias("SMALL_VC"),
        G.filler(filler_chars, filler_length).alias("PADDING"),
    ]


def typed_batch(ids: DataFrame, n: int, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Map a frame of IDs to the loader's seven typed data columns.

    IDs outside the 32-bit range fail the cast (ANSI mode) instead of wrapping.
    """
    if n <= 0:
        raise BatchError("typed rows need a positive batch size")
    return ids.select(*data_columns(F.col(id_col), n, seed))


def instant_literal(op_time: dt.datetime | None) -> Column:
    """A timestamp literal for one instant; naive datetimes are read as UTC."""
    if op_time is None:
        op_time = dt.datetime.now(dt.timezone.utc)
    if op_time.tzinfo is None:
        op_time = op_time.replace(tzinfo=dt.timezone.utc)
    micros = (op_time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros).cast("long"))


def stamp(df: DataFrame, op_type: int | None, op_time: dt.datetime | None = None) -> DataFrame:
    """Add ``op_type`` and ``op_time`` to every row.

    ``op_time`` is pinned on the driver when it is not given, so every row of
    one write, and every later action over the same frame, carries the same
    instant. A null ``op_type`` stamps null.
    """
    return df.withColumn("op_type", F.lit(op_type).cast("int")).withColumn("op_time", instant_literal(op_time))


def generate_batch(
    spark: SparkSession,
    start: int,
    n: int,
    seed: int = 42,
    op_type: int | None = 1,
    op_time: dt.datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The nine-column batch of IDs ``start`` to ``start + n - 1``, stamped with one load time."""
    check_batch(start, n)
    ids = id_range(spark, start, n, partitions)
    if n == 0:
        typed = ids.select(*data_columns(F.col("id"), 1, seed))
    else:
        typed = typed_batch(ids, n, seed)
    return stamp(typed, op_type, op_time)


def with_generated_columns(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Attach the six generated columns to an existing table, keyed on its own integer key.

    The key keeps its own name and type; the formulas use its value as it is,
    so keys may start at 0 or have gaps.
    """
    generated = [c for c in data_columns(F.col(key), n, seed)][1:]
    return df.select(F.col(key), *generated)


__all__ = [
    "DATA_COLUMNS",
    "ROWS_PER_PARTITION",
    "BatchError",
    "check_batch",
    "data_columns",
    "generate_batch",
    "id_range",
    "instant_literal",
    "range_partitions",
    "stamp",
    "typed_batch",
    "with_generated_columns",
]
