"""Shared scratch space for tables a job writes, such as quarantines and copies.

The root is the cluster's shared checkpoint folder, named by the session
setting ``spark.checkpoint.dir`` (or the folder set on the SparkContext). Each
job takes a new, uniquely named folder below it, so concurrent or repeated
runs never collide and nothing existing is overwritten.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session that runs in a single process may leave the setting out and gets a
    new temporary folder; on a cluster, that raises.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="rangeloom-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_location(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing location below the scratch root for one job's table."""
    return f"{scratch_root(spark)}/rangeloom/{purpose}-{uuid.uuid4().hex}"
