"""Estimates of which IDs loads have in common, from one stored sketch per load.

A theta sketch keeps the smallest hashes of a load's IDs. It has a bounded size,
however many IDs the load holds, and sketches can be merged and subtracted
without reading the table again. Sets of fewer IDs than a sketch has entries are
counted exactly. See :mod:`rangeloom.operators.id_sets` for exact sets, whose
size grows with the IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeloom.operators.ordering import with_next_value

#: Sketches have 2**14 entries (up to 128 KB); the standard error of a count is then below 1 %.
LOG_ENTRIES = 14


def id_sketches(table: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """``(op_time, ids)``: a sketch of the distinct IDs of each load. Null IDs are left out."""
    return table.groupBy("op_time").agg(F.theta_sketch_agg("ID", log_entries).alias("ids"))


def merged_sketches(sketches: DataFrame, choices: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """``(choice, ids)``: one sketch for all loads of each choice in ``choices (op_time, choice)``.

    The order in which loads are merged makes no difference to its estimate.
    """
    return sketches.join(choices, "op_time").groupBy("choice").agg(F.theta_union_agg("ids", log_entries).alias("ids"))


def compared_sketches(sketches: DataFrame, pairs: DataFrame, key: str = "op_time") -> DataFrame:
    """For each row of ``pairs (a, b)``, estimate the distinct IDs that only ``a``, only ``b`` and both of them hold.

    ``a`` and ``b`` are values of ``key`` in ``sketches``. The standard error of each
    number is below 1 % of the distinct IDs that both hold together.
    """
    of_a = sketches.select(F.col(key).alias("a"), F.col("ids").alias("ids_a"))
    of_b = sketches.select(F.col(key).alias("b"), F.col("ids").alias("ids_b"))
    return pairs.join(of_a, "a").join(of_b, "b").select(
        "a",
        "b",
        F.theta_sketch_estimate(F.theta_difference("ids_a", "ids_b")).alias("only_a"),
        F.theta_sketch_estimate(F.theta_difference("ids_b", "ids_a")).alias("only_b"),
        F.theta_sketch_estimate(F.theta_intersection("ids_a", "ids_b")).alias("in_both"),
    )


def changes_between_loads(sketches: DataFrame) -> DataFrame:
    """Each load against the next one: ``op_time``, ``next_op_time``, ``only_here``, ``only_next`` and ``in_both``.

    A load that was run again shows up as IDs in both. The last load has no row.
    """
    times = with_next_value(sketches.where("op_time IS NOT NULL").select(F.unix_micros("op_time").alias("micros")), "micros")
    pairs = times.where("next_value IS NOT NULL").select(F.timestamp_micros("micros").alias("a"), F.timestamp_micros("next_value").alias("b"))
    return compared_sketches(sketches, pairs).toDF("op_time", "next_op_time", "only_here", "only_next", "in_both")


# The exact numbers as DuckDB SQL over the table itself; estimates equal them while loads are small.
CHANGES_BETWEEN_LOADS_SQL = """
WITH p AS (SELECT DISTINCT op_time, ID FROM random_data WHERE op_time IS NOT NULL),
t AS (SELECT op_time, lead(op_time) OVER (ORDER BY op_time) AS next_op_time FROM (SELECT DISTINCT op_time FROM p)),
n AS (SELECT op_time, count(ID) AS ids FROM p GROUP BY 1),
b AS (SELECT t.op_time, count(*) AS ids FROM t JOIN p x ON x.op_time = t.op_time
      JOIN p y ON y.op_time = t.next_op_time AND y.ID = x.ID GROUP BY 1)
SELECT t.op_time, t.next_op_time, n.ids - coalesce(b.ids, 0) AS only_here,
       m.ids - coalesce(b.ids, 0) AS only_next, coalesce(b.ids, 0) AS in_both
FROM t JOIN n ON n.op_time = t.op_time JOIN n m ON m.op_time = t.next_op_time LEFT JOIN b ON b.op_time = t.op_time
"""
