"""The generated table behind a format name, read at once and as a stream."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from rangeloom.functions.schema import LOADER_COLUMNS, MAX_ID
from rangeloom.operators.batch import generate_batch
from rangeloom.sources.generated import register

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def options(**given):
    return {name: str(value) for name, value in given.items()}


@pytest.mark.parametrize("start, n, per_partition", [(1, 1000, 100_000), (1, 1, 1), (1, 130, 7), (MAX_ID - 24_999, 25_000, 9_000)])
def test_rows_equal_the_generated_batch(spark, start, n, per_partition):
    register(spark)
    read = spark.read.format("rangeloom").options(**options(start=start, num_rows=n, rows_per_partition=per_partition)).load()
    made = generate_batch(spark, start, n, 42, 1, T0)
    assert read.columns == LOADER_COLUMNS
    assert [f.dataType for f in read.schema] == [f.dataType for f in made.schema]
    assert read.count() == n and read.exceptAll(made).count() == 0


def test_other_options(spark):
    register(spark)
    given = options(num_rows=50, seed=-7, op_type="", op_time="2026-02-03T04:05:06.000007+02:00")
    read = spark.read.format("rangeloom").options(**given).load()
    moment = dt.datetime(2026, 2, 3, 2, 5, 6, 7, tzinfo=dt.timezone.utc)
    assert read.exceptAll(generate_batch(spark, 1, 50, -7, None, moment)).count() == 0


def test_empty_and_impossible_tables(spark):
    register(spark)
    empty = spark.read.format("rangeloom").option("num_rows", "0").load()
    assert empty.count() == 0 and empty.columns == LOADER_COLUMNS
    for wrong in (options(num_rows=-1), options(num_rows=2, start=MAX_ID), options(num_rows=5, rows_per_second=1), {}):
        with pytest.raises(Exception, match="negative|largest ID|since|num_rows"):
            spark.read.format("rangeloom").options(**wrong).load().collect()


def test_a_restarted_stream_repeats_and_skips_nothing(spark, scratch):
    register(spark)
    n, since = 3000, dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=300)

    def run(per_second):
        given = options(num_rows=n, rows_per_partition=170, rows_per_second=per_second, since=since.isoformat())
        stream = spark.readStream.format("rangeloom").options(**given).load()
        writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True)
        writer.start(f"{scratch}/rows").awaitTermination()
        return spark.read.parquet(f"{scratch}/rows")

    first = run(3).count()
    assert 900 <= first < n
    assert first <= run(3).count() < n
    whole = run(100)
    assert whole.count() == n and whole.exceptAll(generate_batch(spark, 1, n, 42, 1, T0)).count() == 0
    assert run(200).count() == n
    with pytest.raises(StreamingQueryException, match="fewer rows"):
        run(0.1)
