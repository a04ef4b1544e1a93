"""Differences between two copies of a table, against counting their rows in Python."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rangeloom.plans.difference import differing_ranges, rows_in_ranges, table_difference
from rangeloom.sources.tables import read_parquet_table


def expected(a, b):
    counts = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
    return {row: tuple(c[row] for c in counts) for row in counts[0] | counts[1] if counts[0][row] != counts[1][row]}


def found(difference):
    rows = [tuple(r) for r in difference.collect()]
    assert len(rows) == len({r[:-2] for r in rows})
    return {r[:-2]: r[-2:] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_damaged_copy(spark, data_dir, folder):
    table = read_parquet_table(spark, os.path.join(data_dir, folder), "random_data")
    damaged = table.where("ID IS NULL OR ID % 83 <> 5").withColumn("SMALL_VC", F.when(F.col("ID") % 101 == 0, " ").otherwise(F.col("SMALL_VC")))
    damaged = damaged.union(damaged.where("ID IS NULL OR ID % 500 = 1")).repartition(3)
    result = found(table_difference(table, damaged))
    assert result == expected(table, damaged) and len(result) > 20
    assert found(table_difference(damaged, table)) == {row: n[::-1] for row, n in result.items()}
    assert table_difference(table, table.repartition(2)).count() == 0


def test_values_that_are_easily_confused(spark):
    schema = "ID long, x double, `a.b` string, c string"
    rows = [(1, 0.0, "a", None), (2, 1.0, None, "a"), (3, None, "É", ""), (-1, 2.0, "a ", "b"), (None, 1.0, "a", "b"), (2**62, 1.0, "", "")]
    other = [(1, -0.0, "a", None), (2, 1.0, "a", None), (3, None, "É", ""), (-1, 2.0, "A ", "b"), (None, 1.0, "a", "b"), (-(2**62), 1.0, "", "")]
    a, b = spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)
    assert found(table_difference(a, b)) == expected(a, b)
    assert table_difference(a, a.limit(0)).count() == len(rows) and table_difference(a.limit(0), a.limit(0)).count() == 0
    with pytest.raises(ValueError, match="columns"):
        table_difference(a, b.drop("c"))


def test_equal_ranges_are_not_read_again(spark, scratch):
    spark.range(0, 1_000_000, 1, 8).withColumn("value", F.col("id") * 3).write.parquet(f"{scratch}/a")
    a = spark.read.parquet(f"{scratch}/a")
    b = a.withColumn("value", F.when(F.col("id").isin(700_000, 700_100), 0).otherwise(F.col("value")))
    ranges = differing_ranges(a, b, "id")
    again = rows_in_ranges(a, "id", 6, ranges)
    assert again.count() == 128
    plan = again._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(id,699968)" in plan and "LessThanOrEqual(id,700159)" in plan
    assert table_difference(a, b, "id").count() == 4
