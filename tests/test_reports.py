"""Jobs without DuckDB SQL, checked against exact computations or their stated laws."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from rangeloom import catalog
from rangeloom.functions.schema import LOADER_COLUMNS
from rangeloom.operators.audit import schema_report
from rangeloom.operators.runs import run_durations
from rangeloom.plans.load import bulk_generate
from rangeloom.sources.tables import TableRef, read_parquet_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_distinct_ids_within_five_percent(spark, tables):
    row = catalog.approx_distinct_ids(spark, tables).first()
    table = read_parquet_table(spark, tables, "random_data")
    exact = table.where("ID IS NOT NULL").select("ID").distinct().count()
    assert row.rows == table.count()
    assert abs(row.distinct_ids_approx - exact) <= 0.05 * exact
    assert row.duplicate_share_approx == pytest.approx(1 - row.distinct_ids_approx / row.rows)


def test_duration_quantiles_rank_within_one_percent(spark, tables):
    row = catalog.approx_run_duration_quantiles(spark, tables).first()
    secs = sorted(r.seconds for r in run_durations(read_parquet_table(spark, tables, "load_runs")).collect())
    assert row.runs == len(secs)
    slack = max(1, math.ceil(0.01 * len(secs)))
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * len(secs))
        ranks = [i + 1 for i, s in enumerate(secs) if s == value]
        assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_preview_is_a_sub_multiset(spark, tables):
    preview = [r.ID for r in catalog.preview_ids(spark, tables).collect()]
    ids = [r.ID for r in read_parquet_table(spark, tables, "random_data").select("ID").collect()]
    assert len(preview) == min(20, len(ids))
    assert all(preview.count(v) <= ids.count(v) for v in set(preview))


def test_schema_report_flags_missing_extra_and_wrong_types(spark):
    schema = spark.createDataFrame([], "id bigint, CLUSTERED float, extra string").schema
    rows = {r.column_name: r for r in schema_report(spark, schema).collect()}
    assert rows["ID"].found_type == "BIGINT" and not rows["ID"].matches
    assert rows["CLUSTERED"].matches
    assert rows["op_time"].found_type is None and not rows["op_time"].matches
    assert rows["extra"].expected_type is None and rows["extra"].found_type == "STRING"
    good = {r.column_name: r.matches for r in catalog.schema_check(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01").collect()}
    assert set(good) == set(LOADER_COLUMNS) and all(good.values())


def test_next_batch_continues_the_table(spark, tables):
    top = read_parquet_table(spark, tables, "random_data").agg(F.max("ID")).first()[0]
    ids = sorted(r.id for r in catalog.generate_id_range(spark, tables).collect())
    assert ids == list(range(top + 1, top + 1001))
    batch = catalog.next_batch(spark, tables)
    assert sorted(r.ID for r in batch.collect()) == ids
    assert batch.select("op_time").distinct().count() == 1


def test_synthetic_columns_follow_the_formulas(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    out = catalog.synthetic_columns_for_table(spark, tables)
    n = read_parquet_table(spark, tables, "orders").count()
    for r in out.where("o_orderkey IN (0, 1, 48, 49, 14999)").collect():
        k = r.o_orderkey
        assert r.CLUSTERED == pytest.approx((k - 1) / n, rel=1e-6)
        assert r.SCATTERED == abs(k - 1)
        assert r.SMALL_VC == " " * max(0, 49 - k) + str(k)
        assert 0 <= r.RANDOMISED <= n - 1


def test_bulk_generation_round_trip(spark, scratch):
    first = bulk_generate(spark, TableRef(f"{scratch}/a"), 100_000, op_time=T0, partitions=3)
    second = bulk_generate(spark, TableRef(f"{scratch}/b"), 100_000, op_time=T0, partitions=11)
    assert first.count() == 100_000 and first.select("ID").distinct().count() == 100_000
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    with pytest.raises(Exception):
        bulk_generate(spark, TableRef(f"{scratch}/a"), 10, op_time=T0)


def test_run_history_merge_is_idempotent_and_order_free(spark, data_dir, scratch):
    from rangeloom.operators.runs import RUN_COLUMNS, merge_run_history

    reports = read_parquet_table(spark, os.path.join(data_dir, "odd"), "load_runs")
    whole = TableRef(f"{scratch}/whole")
    assert merge_run_history(spark, whole, reports) == reports.select("run_id").distinct().count()
    assert merge_run_history(spark, whole, reports) == 0
    split = TableRef(f"{scratch}/split")
    late, early = reports.where("started_at >= '2026-07-01'"), reports.where("started_at < '2026-07-01'")
    merge_run_history(spark, split, late)
    merge_run_history(spark, split, reports)
    merge_run_history(spark, split, early)
    a = spark.read.parquet(whole.location).select(*RUN_COLUMNS)
    b = spark.read.parquet(split.location).select(*RUN_COLUMNS)
    assert a.count() == b.count() == reports.select("run_id").distinct().count()
    assert a.exceptAll(b).count() == 0
