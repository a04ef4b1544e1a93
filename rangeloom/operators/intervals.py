"""Joining points to the integer intervals that contain them.

A join of table rows to run reports on ``op_time`` alone compares every row
of a load time with every run of that load time; a backfill that stamps one
load time from many runs turns that into a large nested comparison inside
one hot key. Adding a bucket of the ID to the join key keeps it selective:
each interval is listed under every fixed-width bucket it overlaps (a
bounded, small expansion of the small side), each point carries its own
bucket, and the equi-join on ``(keys, bucket)`` only meets intervals near
the point before the exact range condition is applied. The hot key is split
across as many join keys as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# IDs per bucket: 2**20, so an INT ID range spans at most 4096 buckets.
BUCKET_BITS = 20


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    point_keys: list[str],
    point: str,
    interval_keys: list[str],
    start: str,
    end: str,
    how: str = "inner",
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Join each point to the intervals ``[start, end)`` that contain it, with equal keys.

    ``how`` is ``inner`` or ``left`` (points without an interval kept). The
    interval columns must be named apart from the point columns.
    """
    spread = intervals.where(F.col(end) > F.col(start)).withColumn(
        "_ib",
        F.explode(
            F.sequence(
                F.shiftright(F.col(start).cast("long"), bucket_bits),
                F.shiftright(F.col(end).cast("long") - 1, bucket_bits),
            )
        ),
    )
    marked = points.withColumn("_pb", F.shiftright(F.col(point).cast("long"), bucket_bits))
    cond = [marked[p] == spread[i] for p, i in zip(point_keys, interval_keys)]
    cond += [marked["_pb"] == spread["_ib"], marked[point] >= spread[start], marked[point] < spread[end]]
    joined = marked.join(spread, cond, how)
    return joined.drop("_pb", "_ib")
