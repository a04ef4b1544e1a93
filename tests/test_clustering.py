"""The clustered table: the same rows, in files of equal size that ranges of IDs and times rarely meet."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rangeloom.plans.clustering import write_clustered
from rangeloom.sources.tables import TableRef, read_parquet_table


def files_met(values, spans):
    """The mean number of files that meet one of 100 ranges of nearly equal row counts; ranges with over 2 % are left out."""
    values = np.sort(np.array(values))
    edges = values[[len(values) * i // 100 for i in range(100)]]
    places = np.searchsorted(np.unique(edges), values, "right")
    met = []
    for place in np.unique(places):
        inside = values[places == place]
        if len(inside) <= 0.02 * len(values):
            met.append(sum(lo <= inside[-1] and inside[0] <= hi for lo, hi in spans if lo is not None))
    return np.mean(met)


def check(table, out, files):
    ranges = write_clustered(table, TableRef(out), files=64).collect()
    written = table.sparkSession.read.parquet(out)
    assert written.columns == table.columns
    assert written.exceptAll(table).count() == 0 and table.exceptAll(written).count() == 0
    n = table.count()
    assert [r.file_no for r in ranges] == list(range(1, files + 1)) and sum(r.rows for r in ranges) == n
    assert max((r.rows for r in ranges), default=0) <= 2 * n / max(files, 1)
    return ranges


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_target_table(spark, data_dir, scratch, folder):
    table = read_parquet_table(spark, os.path.join(data_dir, folder), "random_data")
    ranges = check(table, f"{scratch}/out", 64)
    ids = [r.ID for r in table.where("ID IS NOT NULL").select("ID").collect()]
    times = [r.op_time for r in table.select("op_time").collect()]
    assert files_met(ids, [(r.min_id, r.max_id) for r in ranges]) <= 20
    if len(set(times)) > 100:
        assert files_met(times, [(r.min_op_time, r.max_op_time) for r in ranges]) <= 20


def test_unrelated_ids_and_times(spark, scratch):
    table = spark.range(20_000).select(
        F.pmod(F.xxhash64("id"), F.lit(10**6)).cast("int").alias("ID"), F.timestamp_seconds(F.pmod(F.xxhash64("id", "id"), F.lit(10**6))).alias("op_time")
    )
    ranges = check(table, f"{scratch}/out", 64)
    rows = table.collect()
    assert files_met([r.ID for r in rows], [(r.min_id, r.max_id) for r in ranges]) <= 20
    assert files_met([r.op_time for r in rows], [(r.min_op_time, r.max_op_time) for r in ranges]) <= 20


@pytest.mark.parametrize("n", [1, 63, 64, 65, 100])
def test_small_tables_fill_every_file(spark, scratch, n):
    nulls = F.when(F.col("id") % 5 > 0, F.col("id")).cast("int")
    table = spark.range(n).select(nulls.alias("ID"), F.timestamp_seconds(F.col("id") % 3).alias("op_time"))
    check(table, f"{scratch}/out", min(n, 64))


def test_a_table_without_ids(spark, scratch):
    table = spark.range(1000).select(F.lit(None).cast("int").alias("ID"), F.timestamp_seconds("id").alias("op_time"))
    ranges = write_clustered(table, TableRef(f"{scratch}/out")).collect()
    assert sum(r.rows for r in ranges) == 1000 and all(r.min_id is None for r in ranges)
    assert write_clustered(table.limit(0), TableRef(f"{scratch}/none")).count() == 0
