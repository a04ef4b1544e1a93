"""The IDs that each load holds, stored as bitmaps.

How many different IDs some loads hold together, and how many of them more than
one load holds, cannot be told from counts per load. From stored sets it can,
for any choice of loads and without reading the table again. A set takes about
one bit per ID where IDs are dense.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeloom.functions.timefmt import utc_day


def id_sets(table: DataFrame) -> DataFrame:
    """``(op_time, bucket, ids)``: the IDs of each load, as one bitmap for each range of IDs that it touches.

    Repeated IDs count once. A load with null IDs has a row without a bucket, so
    that it is known even if it has no other IDs.
    """
    return table.groupBy("op_time", F.bitmap_bucket_number("ID").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("ID")).alias("ids")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, with the bitmap at the end as a number whose bits are the IDs."""
    for batch in batches:
        *keys, ids = (column.to_pylist() for column in batch.columns)
        yield from zip(*keys, (int.from_bytes(b, "little") for b in ids))


def count_ids(sets: DataFrame, choices: DataFrame) -> DataFrame:
    """``(choice, distinct_ids, shared_ids)`` for every choice of loads in ``choices (op_time, choice)``.

    ``choice`` is a BIGINT; a load may be in any number of choices. Shared IDs are
    those that at least two of the choice's loads hold. A choice without IDs has
    zeros. A task holds two bitmaps at a time.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (choice, bucket), loads in groupby(_rows(batches), itemgetter(0, 1)):
            once = twice = 0
            for _, _, ids in loads:
                twice |= once & ids
                once |= ids
            counts = (0, 0) if bucket is None else (once.bit_count(), twice.bit_count())
            yield pa.record_batch([[choice], [counts[0]], [counts[1]]], ["choice", "distinct_ids", "shared_ids"])

    chosen = sets.join(choices, "op_time").select("choice", "bucket", "ids")
    dealt = chosen.repartition("choice", "bucket").sortWithinPartitions("choice", "bucket")
    found = dealt.mapInArrow(counted, "choice long, distinct_ids long, shared_ids long")
    return found.groupBy("choice").agg(F.sum("distinct_ids").alias("distinct_ids"), F.sum("shared_ids").alias("shared_ids"))


def count_new_ids(sets: DataFrame, places: DataFrame) -> DataFrame:
    """``(place, new_ids)``: the IDs of the loads at each place of an order that no load at an earlier place holds.

    ``places (op_time, place)`` gives every load one BIGINT place.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, of_bucket in groupby(_rows(batches), itemgetter(0)):
            seen = 0
            for place, loads in groupby(of_bucket, itemgetter(1)):
                before = seen.bit_count()
                for _, _, ids in loads:
                    seen |= ids
                yield pa.record_batch([[place], [seen.bit_count() - before]], ["place", "new_ids"])

    placed = sets.where("bucket IS NOT NULL").join(places, "op_time").select("bucket", "place", "ids")
    dealt = placed.repartition("bucket").sortWithinPartitions("bucket", "place")
    return dealt.mapInArrow(counted, "place long, new_ids long").groupBy("place").agg(F.sum("new_ids").alias("new_ids"))


def daily_id_counts(sets: DataFrame, days: int = 30) -> DataFrame:
    """Per UTC date of the loads: its distinct IDs, those of the last ``days`` dates, the shared ones among these, and new ones.

    Columns: ``day``, ``distinct_ids``, ``distinct_ids_30d``, ``shared_ids_30d``
    (named for the default of ``days``) and ``new_ids``, those that no earlier
    date's loads hold.
    """
    loads = sets.select("op_time").distinct().select("op_time", F.unix_date(utc_day("op_time")).cast("long").alias("place"))
    dates = loads.select("place").distinct()
    # Every load counts for its own date and the following ones, as far as the table has them.
    spans = loads.select("op_time", F.explode(F.sequence("place", F.col("place") + days - 1)).alias("choice"))
    windows = spans.join(dates.withColumnRenamed("place", "choice"), "choice", "left_semi")
    own = count_ids(sets, loads.withColumnRenamed("place", "choice")).select(F.col("choice").alias("place"), "distinct_ids")
    recent = count_ids(sets, windows).toDF("place", "distinct_ids_30d", "shared_ids_30d")
    joined = own.join(recent, "place").join(count_new_ids(sets, loads), "place", "left")
    return joined.select(
        F.date_from_unix_date(F.col("place").cast("int")).alias("day"),
        "distinct_ids",
        "distinct_ids_30d",
        "shared_ids_30d",
        F.coalesce("new_ids", F.lit(0)).cast("long").alias("new_ids"),
    )


# The expected daily counts as DuckDB SQL over the table itself.
DAILY_ID_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT op_time, (op_time AT TIME ZONE 'UTC')::DATE AS day, ID FROM random_data),
days AS (SELECT DISTINCT day FROM p),
recent AS (SELECT d.day, p.ID, count(*) AS loads FROM days d JOIN p ON p.day BETWEEN d.day - 29 AND d.day
           WHERE p.ID IS NOT NULL GROUP BY 1, 2),
first AS (SELECT ID, min(day) AS day FROM p WHERE ID IS NOT NULL GROUP BY 1)
SELECT d.day, (SELECT count(DISTINCT ID) FROM p WHERE p.day = d.day) AS distinct_ids,
       (SELECT count(*) FROM recent r WHERE r.day = d.day) AS distinct_ids_30d,
       (SELECT count(*) FROM recent r WHERE r.day = d.day AND loads > 1) AS shared_ids_30d,
       (SELECT count(*) FROM first f WHERE f.day = d.day) AS new_ids
FROM days d
"""
