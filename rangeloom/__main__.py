"""Run one verified incremental load from the command line (for ``spark-submit`` or ``python -m rangeloom``).

Example::

    spark-submit --py-files rangeloom.zip rangeloom/__main__.py --location s3://bucket/test/randomData --rows 100000
    python -m rangeloom --location /data/randomData --rows 1000 --create
"""

from __future__ import annotations

import argparse
import json
import sys
from dataclasses import asdict

from pyspark.sql import SparkSession

from rangeloom.plans.load import incremental_load
from rangeloom.sources.tables import TableRef


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="rangeloom", description="Append the next generated batch to a table and reconcile.")
    p.add_argument("--location", help="table location (omit for sources addressed by options, such as JDBC)")
    p.add_argument("--format", default="parquet", help="data source format (default parquet)")
    p.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="connector option, repeatable")
    p.add_argument("--name", help="table name used in the report")
    p.add_argument("--rows", type=int, required=True, help="batch size")
    p.add_argument("--seed", type=int, default=42, help="seed of the random columns")
    p.add_argument("--op-type", type=int, default=1, help="operation code stamped on the batch")
    p.add_argument("--create", action="store_true", help="create the table when it does not exist")
    return p.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    options = dict(o.split("=", 1) for o in args.option)
    session = spark or SparkSession.builder.appName("rangeloom-load").getOrCreate()
    target = TableRef(args.location, args.format, options, name=args.name)
    report = asdict(incremental_load(session, target, args.rows, args.seed, args.op_type, create_if_missing=args.create))
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main()
