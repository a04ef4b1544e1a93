"""Order-dependent computations whose windows stay bounded in size.

A window partitioned by a hot key (one load time, one target) puts every row
of that key into one task. The helpers here split such groups:

- :func:`with_next_value` finds each value's successor through fixed-width
  buckets of the value. A window never holds more than ``2**bucket_bits``
  distinct values, and buckets are chained through a recursively computed
  summary, one level per ``bucket_bits`` of the value's width.
- :func:`running_sums` computes running sums per key with a distributed
  prefix scan: the rows are range-partitioned on ``(keys, order)``, each
  block sums locally, and block totals (at most one per partition and key)
  give every block its offset.
- :func:`dominance_counts` counts, per point, the points with a smaller first
  and a larger second coordinate, as 32 one-dimensional running counts over
  aligned binary blocks of the first coordinate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangeloom.sources.scratch import scratch_root


def with_next_value(
    df: DataFrame,
    value: str,
    groups: list[str] | tuple[str, ...] = (),
    value_bits: int = 64,
    bucket_bits: int = 20,
    out: str = "next_value",
    _level: int = 0,
) -> DataFrame:
    """Add ``out``: the smallest value greater than ``value`` in the same group, or null.

    ``df`` must hold distinct, non-null ``(groups..., value)`` rows of an
    integer type that fits ``value_bits`` bits (32 for INT, 64 for BIGINT).
    """
    groups = list(groups)
    if value_bits <= bucket_bits:
        # At most 2**bucket_bits distinct values per group: one bounded window.
        w = Window.partitionBy(*groups).orderBy(value)
        return df.withColumn(out, F.lead(value).over(w))
    bucket = f"_bucket{_level}"
    first = f"_first{_level}"
    next_bucket = f"_next_bucket{_level}"
    next_first = f"_next_first{_level}"
    bucketed = df.withColumn(bucket, F.shiftright(F.col(value), bucket_bits))
    inside = bucketed.withColumn(out, F.lead(value).over(Window.partitionBy(*groups, bucket).orderBy(value)))
    firsts = bucketed.groupBy(*groups, bucket).agg(F.min(value).alias(first))
    chained = with_next_value(
        firsts.select(*groups, bucket), bucket, groups, value_bits - bucket_bits, bucket_bits, next_bucket, _level + 1
    )
    following = chained.join(
        firsts.select(*groups, F.col(bucket).alias(next_bucket), F.col(first).alias(next_first)),
        [*groups, next_bucket],
        "left",
    ).select(*groups, bucket, next_first)
    return (
        inside.join(following, [*groups, bucket], "left")
        .withColumn(out, F.coalesce(F.col(out), F.col(next_first)))
        .drop(bucket, next_first)
    )


def use_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the session's ``spark.checkpoint.dir`` when it has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root(spark))


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    value: Column | str,
    out: str = "running_sum",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` per ``keys`` in ``order``; see :func:`running_sums`."""
    return running_sums(df, keys, order, {out: value}, partitions)


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    values: dict[str, Column | str],
    partitions: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``values``: its inclusive running sum per ``keys`` in ``order``.

    ``order`` must make rows unique within a key, so the result is
    deterministic. No task holds more than one range partition of rows.
    The block numbers are physical partition ids. The local sums and the
    block totals would otherwise each plan their own range exchange, with
    separately sampled bounds, and disagree on the blocks; so the blocked
    rows are checkpointed once (to the shared checkpoint folder) and both
    read the same blocks.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    use_checkpoint_dir(spark)
    blocked = (
        df.withColumns({f"_value_{out}": F.col(v) if isinstance(v, str) else v for out, v in values.items()})
        .repartitionByRange(parts, *[F.col(k) for k in keys], *order_cols)
        .withColumn("_block", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_block", *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = blocked.withColumns({f"_local_{out}": F.sum(f"_value_{out}").over(inside) for out in values})
    totals = blocked.groupBy(*keys, "_block").agg(*[F.sum(f"_value_{out}").alias(f"_total_{out}") for out in values])
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_block", *[F.coalesce(F.sum(f"_total_{out}").over(before), F.lit(0)).alias(f"_offset_{out}") for out in values]
    )
    return (
        local.join(offsets, [*keys, "_block"], "inner")
        .withColumns({out: F.col(f"_local_{out}") + F.col(f"_offset_{out}") for out in values})
        .drop("_block", *[f"_{part}_{out}" for out in values for part in ("value", "local", "offset")])
    )


def dominance_counts(points: DataFrame, key: str, x: str, y: str, out: str = "dominated_by") -> DataFrame:
    """For each point, count the other points with a smaller ``x`` and a larger ``y``.

    ``x`` is a 32-bit integer; ``y`` values must be distinct. The count is
    exact and distributed: the points with ``x`` below a point's ``x`` form at
    most 32 aligned binary blocks of the offset ``x``, so each point asks 32
    one-dimensional questions "how many points in block B have a larger y",
    and every block answers them with one running count over ``y``
    descending (see :func:`running_sum`). Work is 64 rows per point.
    Points whose count is zero are returned with 0.
    """
    u = (F.col(x).cast("long") + F.lit(2**31)).alias("_u")
    base = points.select(F.col(key), u, F.col(y).alias("_y"))
    levels = base.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(31))))
    data = levels.select(
        F.lit(None).cast(points.schema[key].dataType).alias("_q"),
        "_k",
        F.expr("shiftright(_u, _k)").alias("_node"),
        "_y",
        F.lit(1).alias("_is_point"),
    )
    asks = levels.where(F.expr("shiftright(_u, _k) & 1") == 1).select(
        F.col(key).alias("_q"),
        "_k",
        F.expr("shiftright(_u, _k) ^ 1").alias("_node"),
        "_y",
        F.lit(0).alias("_is_point"),
    )
    # Descending y; at equal y the question comes first so only strictly larger y count.
    counted = running_sum(
        data.unionByName(asks),
        ["_k", "_node"],
        [F.col("_y").desc(), F.col("_is_point").asc(), F.col("_q").asc_nulls_last()],
        "_is_point",
        "_above",
    )
    per_point = counted.where(F.col("_is_point") == 0).groupBy(F.col("_q").alias(key)).agg(
        F.sum("_above").alias(out)
    )
    return points.join(per_point, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long"))
