"""Finding the rows in which two copies of a table differ.

Counting rows after a copy does not show rows that arrived changed, and comparing
all rows moves both tables through a shuffle. Here the copies are compared by a
tree of hashes over ranges of IDs: each side sums up the hashes of its rows by
wide ranges, those ranges that differ by narrower ones, and only rows in narrow
ranges that still differ are compared in full. Every level reads only what
differed one level above, and shuffles one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeloom.sources.scratch import new_location
from rangeloom.sources.tables import TableRef, read_table, write_table

# The IDs of one range agree but for this many low bits, level by level.
LEVELS = (18, 12, 6)


def _range_of(key: str, bits: int):
    return F.shiftright(F.col(key).cast("long"), bits)


def range_sums(df: DataFrame, key: str, bits: int) -> DataFrame:
    """Rows and summed hashes per range of ``key``; rows without a key form the range null.

    A sum does not depend on the order of the rows, and a row stored twice counts
    twice. The halves of a hash are summed apart, so that two billion rows of one
    range do not overflow.
    """
    # A hash skips nulls, so their places go in as text; adding 0 makes -0.0 equal to 0.0.
    floats = {f.name for f in df.schema.fields if f.dataType.simpleString() in ("float", "double")}
    values = [F.col(f"`{c}`") + F.lit(0).cast("float") if c in floats else F.col(f"`{c}`") for c in df.columns]
    nulls = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    hashed = df.select(_range_of(key, bits).alias("range"), F.xxhash64(nulls, *values).alias("hash"))
    return hashed.groupBy("range").agg(
        F.count("*").alias("rows"),
        F.sum(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned("hash", 32)).alias("high"),
    )


def rows_in_ranges(df: DataFrame, key: str, bits: int, ranges: DataFrame) -> DataFrame:
    """The rows of ``df`` in ``ranges``. The lowest and highest of them limit what is read from storage."""
    least, most, without = ranges.agg(F.min("range"), F.max("range"), F.count(F.when(F.col("range").isNull(), 1))).first()
    wanted = F.lit(False) if least is None else F.col(key).between(least << bits, ((most + 1) << bits) - 1)
    if without:
        wanted = wanted | F.col(key).isNull()
    near = df.where(wanted)
    return near.join(ranges.withColumnRenamed("range", "_range"), _range_of(key, bits).eqNullSafe(F.col("_range")), "left_semi")


def differing_ranges(a: DataFrame, b: DataFrame, key: str, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """The narrowest ranges of ``key`` in which the two copies differ, in column ``range``."""
    spark, ranges = a.sparkSession, None
    for above, bits in zip((None, *levels), levels):
        sides = [df if ranges is None else rows_in_ranges(df, key, above, ranges) for df in (a, b)]
        signed = [range_sums(df, key, bits).withColumn("sign", F.lit(sign)) for df, sign in zip(sides, (1, -1))]
        sums = [F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("rows", "low", "high")]
        found = signed[0].union(signed[1]).groupBy("range").agg(*sums).where("rows <> 0 OR low <> 0 OR high <> 0")
        kept = TableRef(new_location(spark, "differing-ranges"))
        write_table(found.select("range"), kept, "errorifexists")
        ranges = read_table(spark, kept)
        if ranges.isEmpty():
            break
    return ranges


def table_difference(a: DataFrame, b: DataFrame, key: str = "ID", levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """Each distinct row that two copies of a table hold a different number of times, with both numbers.

    ``key`` is an integer column. Nulls equal nulls, floats are compared by value
    and strings byte for byte; the copies may store their rows in any order.
    Returns the columns of ``a``, ``copies_a`` and ``copies_b``. Raises if the
    copies' columns differ in name or type. Ranges are told apart by 64-bit hashes.
    """
    columns = [(f.name, f.dataType) for f in a.schema.fields]
    if columns != [(f.name, f.dataType) for f in b.schema.fields]:
        raise ValueError(f"the copies differ in their columns: {a.schema.simpleString()} and {b.schema.simpleString()}")
    ranges = differing_ranges(a, b, key, levels)
    sides = [rows_in_ranges(df, key, levels[-1], ranges) for df in (a, b)]
    both = sides[0].withColumn("_in_a", F.lit(1)).union(sides[1].withColumn("_in_a", F.lit(0)))
    names = [F.col(f"`{name}`") for name, _ in columns]
    counted = both.groupBy(*names).agg(F.sum("_in_a").alias("copies_a"), F.sum(1 - F.col("_in_a")).alias("copies_b"))
    return counted.where("copies_a <> copies_b")
