"""Tables addressed by format and options: round trips through several data sources and SQL over a view."""

import datetime as dt

import pytest

from rangeloom.functions.schema import LOADER_SCHEMA
from rangeloom.operators.batch import generate_batch
from rangeloom.operators.state import read_state
from rangeloom.plans.load import copy_table, incremental_load
from rangeloom.sources.tables import TableRef, normalise_save_mode, read_table, sql_over_view, write_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(tuple(r) for r in df.orderBy("ID").collect())


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_loads_through_file_formats(spark, scratch, fmt):
    target = TableRef(f"{scratch}/{fmt}", fmt, schema=LOADER_SCHEMA if fmt == "json" else None)
    incremental_load(spark, target, 50, op_time=T0, create_if_missing=True)
    rep = incremental_load(spark, target, 50, op_time=T0 + dt.timedelta(hours=1))
    assert (rep.start_id, rep.rows_after, rep.tallies) == (51, 100, True)


def test_jdbc_table_through_embedded_derby(spark):
    # An in-process, in-memory database: no server is started.
    url = "jdbc:derby:memory:rangeloom_test;create=true"
    ref = TableRef(None, "jdbc", {"url": url, "dbtable": "RANDOM_DATA", "driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    batch = generate_batch(spark, 1, 200, op_time=T0)
    write_table(batch, ref, "overwrite")
    back = read_table(spark, ref)
    assert read_state(back).max_id == 200
    assert _rows(back.select("ID", "RANDOM_STRING")) == _rows(batch.select("ID", "RANDOM_STRING"))


def test_copy_between_formats(spark, scratch):
    src = TableRef(f"{scratch}/src", "parquet")
    write_table(generate_batch(spark, 1, 100, op_time=T0), src, "errorifexists")
    copy = copy_table(spark, src, TableRef(f"{scratch}/dst", "orc"))
    assert _rows(copy) == _rows(read_table(spark, src))


def test_sql_over_a_session_view(spark):
    df = spark.createDataFrame([(1,), (3,), (None,)], "ID int")
    row = sql_over_view(df, "tmp_view", "SELECT COUNT(1) AS rows, MAX(ID) AS max_id FROM tmp_view").first()
    assert (row.rows, row.max_id) == (3, 3)


def test_save_mode_names(spark):
    assert normalise_save_mode("  Append ") == "append"
    assert normalise_save_mode("error") == "errorifexists"
    with pytest.raises(ValueError):
        normalise_save_mode("upsert")
