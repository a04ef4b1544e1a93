"""Rewriting a table so that reading a range of IDs or of load times touches few files.

Loads leave files of very different sizes, and the rows of one range of IDs or
times may lie in any of them. The rewritten table's files form a grid: the rows
are cut into slices by ID, and each slice into files by load time. A narrow
range of IDs then meets the files of one slice, and a narrow range of times
about one file of each slice, whether or not the two are related.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangeloom.operators.ordering import running_sum
from rangeloom.sources.tables import TableRef, read_table, write_table


# Up to this many rows per file, rows are ranked by key exactly, so that no file stays empty.
RANKED_ROWS = 100


def _slice(table: DataFrame, rows: int, ends: list[int], key: str) -> Column:
    """The number of each row's slice; slice ``i`` gets the rows of the files up to ``ends[i]``."""
    files, inner = ends[-1], ends[:-1]
    if rows <= RANKED_ROWS * files:
        rank = F.row_number().over(Window.orderBy(key, *_others(table, key))) - 1
        return sum((F.when(F.floor(rank * files / rows) >= end, 1).otherwise(0) for end in inner), F.lit(0))
    bounds = table.agg(F.percentile_approx(key, [end / files for end in inner]).alias("bounds")).first()["bounds"] or []
    by_key = sum((F.when(F.col(key) > F.lit(bound), 1).otherwise(0) for bound in bounds), F.lit(0))
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in table.columns]), F.lit(len(ends))).cast("int")
    return F.when(F.col(key).isNull(), spread).otherwise(by_key)


def _others(table: DataFrame, *first: str) -> list[str]:
    return [f"`{c}`" for c in table.columns if c not in first]


def with_file_numbers(table: DataFrame, rows: int, files: int, key: str = "ID", time: str = "op_time") -> DataFrame:
    """Add ``_file``, from 0 to ``files - 1``: the grid cell of each of the ``rows`` rows. Cells hold nearly equal numbers.

    Rows without a key are spread over all slices of a large table. A time or key
    that many rows share may fill several files.
    """
    slices = math.isqrt(files)
    ends = [files * (i + 1) // slices for i in range(slices)]
    per_slice = [end - start for start, end in zip([0, *ends], ends)]
    sliced = table.withColumn("_slice", _slice(table, rows, ends, key))
    sizes = sliced.groupBy("_slice").agg(F.count("*").alias("_size"))
    # All columns take part in the order, so a task that runs again numbers its rows in the same way.
    order = [time, key, *_others(table, time, key)]
    placed = running_sum(sliced, ["_slice"], order, F.lit(1), "_place").join(F.broadcast(sizes), "_slice")  # a row per slice
    width, first = (F.array(*[F.lit(x) for x in values])[F.col("_slice")] for values in (per_slice, [0, *ends[:-1]]))
    cell = first + F.floor((F.col("_place") - 1) * width / F.col("_size"))
    return placed.withColumn("_file", cell.cast("int")).drop("_slice", "_place", "_size")


def write_clustered(table: DataFrame, out: TableRef, files: int = 64, key: str = "ID", time: str = "op_time") -> DataFrame:
    """Write every row of ``table`` to the new table ``out`` in ``files`` files, or one per row if it has fewer.

    Returns :func:`file_ranges` of the new table. Raises if it does not hold as
    many rows as ``table``. The rows are shuffled and stored once on the way.
    """
    rows = table.count()
    files = max(1, min(files, rows))
    cells = with_file_numbers(table, rows, files, key, time) if rows else table.withColumn("_file", F.lit(0))
    write_table(cells.repartitionById(files, F.col("_file")).drop("_file"), out, "errorifexists")
    written = read_table(table.sparkSession, out)
    if written.count() != rows:
        raise RuntimeError(f"{out.label} holds {written.count()} rows instead of {rows}")
    return file_ranges(written, key, time)


def file_ranges(table: DataFrame, key: str = "ID", time: str = "op_time") -> DataFrame:
    """One row per file of a stored table: ``file_no`` from 1 on, ``rows`` and the lowest and highest key and load time."""
    named = table.select(F.input_file_name().alias("_name"), F.col(key).alias("_key"), F.col(time).alias("_time"))
    ranges = named.groupBy("_name").agg(
        F.count("*").alias("rows"),
        F.min("_key").alias(f"min_{key.lower()}"),
        F.max("_key").alias(f"max_{key.lower()}"),
        F.min("_time").alias(f"min_{time}"),
        F.max("_time").alias(f"max_{time}"),
    )
    return ranges.select(F.row_number().over(Window.orderBy("_name")).alias("file_no"), *ranges.columns[1:])
