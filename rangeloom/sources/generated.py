"""Generated rows behind a format name, for tests and trials that should not need a load first.

After :func:`register`, ``spark.read.format("rangeloom")`` gives the loader's
nine columns for a range of IDs, and ``spark.readStream`` the same rows as a
stream. They equal those of :func:`rangeloom.operators.batch.generate_batch`
value by value, because both hash the same keys; here the hash runs over numpy
arrays, and rows reach Spark as Arrow batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from rangeloom.functions.generators import TAG_RANDOM_STRING, TAG_RANDOMISED
from rangeloom.functions.schema import LOADER_SCHEMA
from rangeloom.operators.batch import check_batch

# Rows of one Arrow batch.
BATCH_ROWS = 10_000

# The constants of the 64-bit xxHash.
_PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8)


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _hashed(*keys: np.ndarray | int) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for BIGINT ``keys``, as unsigned numbers."""
    p1, p2, p3, p4, p5 = _PRIMES
    result = np.array([42], np.uint64)
    for key in keys:
        key = np.atleast_1d(np.asarray(key, np.int64)).view(np.uint64)
        result = (result + p5 + np.uint64(8)) ^ (_rotated(key * p2, 31) * p1)
        result = _rotated(result, 27) * p1 + p4
        result = (result ^ (result >> np.uint64(33))) * p2
        result = (result ^ (result >> np.uint64(29))) * p3
        result ^= result >> np.uint64(32)
    return result


def generated_rows(first: int, end: int, n: int, seed: int, op_type: int | None, op_time: dt.datetime) -> pa.RecordBatch:
    """The rows of the IDs from ``first`` up to ``end`` in a batch of ``n`` rows."""
    ids = np.arange(first, end, dtype=np.int64)
    keys = ids.view(np.uint64)
    draws = _hashed((keys ^ _hashed(seed, TAG_RANDOMISED)).view(np.int64)) >> np.uint64(1)
    mixed = (keys ^ _hashed(seed, TAG_RANDOM_STRING)).view(np.int64)
    halves = []
    for position in range(25):
        hashed = _hashed(mixed, position)
        halves += [hashed & np.uint64(0xFFFFFFFF), hashed >> np.uint64(32)]
    letters = _LETTERS[(np.stack(halves, axis=1) * np.uint64(52)) >> np.uint64(32)]
    columns = {
        "ID": pa.array(ids.astype(np.int32)),
        "CLUSTERED": pa.array(((ids - 1) / n).astype(np.float32)),
        "SCATTERED": pa.array(np.abs(ids - 1 % n).astype(np.float32)),
        "RANDOMISED": pa.array((draws % np.uint64(n + 1) % np.uint64(n)).astype(np.float32)),
        "RANDOM_STRING": pa.array(np.ascontiguousarray(letters).view("S50").ravel()).cast(pa.string()),
        "SMALL_VC": pa.array([" " * (49 - i) + str(i) for i in ids.tolist()]),
        "PADDING": pa.array(["x" * 50] * len(ids)),
        "op_type": pa.array([op_type] * len(ids), pa.int32()),
        "op_time": pa.array([op_time] * len(ids), pa.timestamp("us", "UTC")),
    }
    return pa.record_batch(columns)


@dataclass
class IdRange(InputPartition):
    """The IDs that one task generates; ``end`` is not included."""

    first: int
    end: int


class _Rows:
    """The options of a read, checked, and the rows they stand for."""

    def __init__(self, options: dict[str, str]):
        self.start, self.n = int(options.get("start", 1)), int(options["num_rows"])
        self.seed = int(options.get("seed", 42))
        op_type = options.get("op_type", "1")
        self.op_type = int(op_type) if op_type else None
        self.op_time = _instant(options.get("op_time", "2024-01-01T00:00:00+00:00"))
        self.per_partition = int(options.get("rows_per_partition", 100_000))
        rate, since = options.get("rows_per_second"), options.get("since")
        if (rate is None) != (since is None):
            raise ValueError("a stream that fills up needs both rows_per_second and since")
        self.rate, self.since = (float(rate), _instant(since)) if rate else (None, None)
        check_batch(self.start, self.n)

    def ranges(self, first: int, end: int) -> list[IdRange]:
        """The IDs of the rows numbered ``first`` to ``end - 1``, from 0 on, cut into partitions."""
        step = self.per_partition
        return [IdRange(self.start + i, self.start + min(i + step, end)) for i in range(first, end, step)]

    def read(self, partition: IdRange) -> Iterator[pa.RecordBatch]:
        for first in range(partition.first, partition.end, BATCH_ROWS):
            end = min(first + BATCH_ROWS, partition.end)
            yield generated_rows(first, end, self.n, self.seed, self.op_type, self.op_time)


def _instant(text: str) -> dt.datetime:
    moment = dt.datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


class _BatchReader(_Rows, DataSourceReader):
    def partitions(self) -> list[IdRange]:
        return self.ranges(0, self.n) or [IdRange(self.start, self.start)]


class _StreamReader(_Rows, DataSourceStreamReader):
    """Offsets count rows, so a restart from a checkpoint goes on with the next row."""

    def initialOffset(self) -> dict:
        return {"rows": 0}

    def latestOffset(self) -> dict:
        if self.rate is None:
            return {"rows": self.n}
        passed = (dt.datetime.now(dt.timezone.utc) - self.since).total_seconds()
        return {"rows": min(self.n, max(0, int(passed * self.rate)))}

    def partitions(self, start: dict, end: dict) -> list[IdRange]:
        if end["rows"] < start["rows"]:
            raise ValueError("the table holds fewer rows than were read before; since, rows_per_second or num_rows changed")
        return self.ranges(start["rows"], end["rows"])


class GeneratedTable(DataSource):
    """The format ``rangeloom``: one generated row for each ID from ``start`` on.

    Options: ``num_rows`` (required), ``start`` (1), ``seed`` (42), ``op_type``
    (1; empty for null), ``op_time`` (2024-01-01, UTC unless it says otherwise)
    and ``rows_per_partition``. Read as a stream, all rows are there at once, or
    the table fills up: by ``rows_per_second`` from the instant ``since`` on. A
    stream that is restarted with options by which the table would have shrunk fails.
    A negative size and IDs past the largest one are errors.
    """

    @classmethod
    def name(cls) -> str:
        return "rangeloom"

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dataType) for f in LOADER_SCHEMA.fields])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``rangeloom`` known to the session."""
    spark.dataSource.register(GeneratedTable)
