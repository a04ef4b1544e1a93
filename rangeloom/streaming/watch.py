"""Watching loader runs and requests while their events keep arriving.

Both services keep a little state per run or request and a timer that fires when
the event time has moved on far enough. An answer is given once, also after a
restart from the checkpoint, and does not depend on how the streams are cut into
micro-batches. Events may be out of order by up to ``late_by``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rangeloom.streaming.triggers import trigger_options

HOUR = 3_600_000_000  # in microseconds, like all times in the states
DAY = 24 * HOUR

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_CHANGES_ONLY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_by_key(spark: SparkSession):
    """Start queries with the state store that supports stateful processors; the session's own choices are put back afterwards.

    Every micro-batch opens and saves each partition of the state, however little
    has changed in it. So there are no more partitions than tasks that run at
    once, and a micro-batch saves only its changes. The checkpoint keeps the
    number of partitions for later starts.
    """
    partitions = min(int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism)
    chosen = {
        _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        _CHANGES_ONLY: "true",
        _PARTITIONS: str(partitions),
    }
    before = {name: spark.conf.get(name, None) for name in chosen}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)


def _timer(micros: int) -> int:
    """The first whole millisecond not before a time; timers have no finer ones."""
    return -(-micros // 1000)


class StalledRuns(StatefulProcessor):
    """Reports a run whose end is not seen within ``limit`` microseconds of its start.

    The state of a run is gone when both its start and its end have been seen.
    Only runs that never end leave a row behind.
    """

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", "started long, target string, reported boolean")

    def _report(self, run_id: int, started: int, target: str) -> Row:
        return Row(run_id=run_id, target_table=target, started=started, stalled=started + self.limit)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if key[0] is None:
            return  # such events only tell the time
        start = end = None
        for row in rows:
            if row.is_end:
                end = row.micros
            else:
                start = (row.micros, row.target_table)
        if not self.run.exists():
            if start and end is not None:
                if end - start[0] > self.limit:
                    yield self._report(key[0], *start)
            elif start:
                self.run.update((*start, False))
                self.handle.registerTimer(_timer(start[0] + self.limit))
            else:
                self.run.update((None, None, False))  # the end came first, so the run is in time
            return
        started, target, reported = self.run.get()
        if started is None:
            if start:
                self.run.clear()
        elif end is not None:
            self.run.clear()
            self.handle.deleteTimer(_timer(started + self.limit))
            if end - started > self.limit and not reported:
                yield self._report(key[0], started, target)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        started, target, reported = self.run.get() if self.run.exists() else (None, None, False)
        if started is not None and not reported:
            self.run.update((started, target, True))
            yield self._report(key[0], started, target)

    def close(self) -> None:
        pass


class ServedRequests(StatefulProcessor):
    """Matches each request with the run that served it first, at most ``limit`` microseconds before or after it came in.

    A run without its request is kept until no request can match it any more. Of
    an answered request a mark is kept, so that copies of it are not answered again.
    """

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.request = handle.getValueState("request", "received long, answered boolean")
        self.runs = handle.getListState("runs", "finished long, run_id long")

    def _first_run(self, received: int) -> tuple[int, int] | None:
        return min((tuple(r) for r in self.runs.get() if abs(r[0] - received) <= self.limit), default=None)

    def _set_timer(self, received: int) -> None:
        """Wait until no earlier run can come, or until no run can."""
        first = self._first_run(received)
        self.handle.registerTimer(_timer(first[0] if first else received + self.limit))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        yield from ()
        if key[0] is None:
            return  # such events only tell the time
        received, answered = self.request.get() if self.request.exists() else (None, False)
        if answered:
            return
        for row in rows:
            if row.run_id is not None:
                self.runs.appendValue((row.micros, row.run_id))
                if received is None:
                    self.handle.registerTimer(_timer(row.micros + self.limit))
            elif received is None or row.micros < received:
                received = row.micros
        if received is not None:
            self.request.update((received, False))
            self._set_timer(received)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        received, answered = self.request.get() if self.request.exists() else (None, False)
        now = expiredTimerInfo.getExpiryTimeInMs()
        if answered:
            return
        if received is None:
            kept = [tuple(r) for r in self.runs.get() if _timer(r[0] + self.limit) > now]
            self.runs.put(kept) if kept else self.runs.clear()
            return
        first = self._first_run(received)
        if now < _timer(first[0] if first else received + self.limit):
            return  # a timer from before the request or a better run was known
        self.request.update((received, True))
        self.runs.clear()
        yield Row(request_id=key[0], received=received, run_id=first[1] if first else None, served=first is not None)

    def close(self) -> None:
        pass


def _start(events: DataFrame, key: str, processor: StatefulProcessor, answer: str, out: str, checkpoint: str, every: str | None) -> StreamingQuery:
    found = events.groupBy(key).transformWithState(processor, answer, "Append", "EventTime")
    times = {"started": "started_at", "stalled": "stalled_at", "received": "received_at"}
    named = found.select(*[F.timestamp_micros(c).alias(times[c]) if c in times else c for c in found.columns])
    with state_by_key(events.sparkSession):
        return named.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(**trigger_options(every)).start(out)


RUN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("at", T.TimestampType()),
    ]
)


def start_stalled_runs(
    events: DataFrame, out: str, checkpoint: str, limit: int = HOUR, late_by: str = "1 minute", every: str | None = None
) -> StreamingQuery:
    """Append to ``out`` each run that did not end within ``limit`` microseconds, once the time has passed.

    ``events`` is a stream of :data:`RUN_EVENT_SCHEMA`: one ``start`` and at most one
    ``end`` per run. An event without a ``run_id`` only says that time has moved on.
    An end before the start counts as in time.
    """
    timed = events.withWatermark("at", late_by).select("run_id", "target_table", "at", (F.col("event") == "end").alias("is_end"), F.unix_micros("at").alias("micros"))
    return _start(timed, "run_id", StalledRuns(limit), "run_id long, target_table string, started long, stalled long", out, checkpoint, every)


def start_request_watch(
    requests: DataFrame, runs: DataFrame, out: str, checkpoint: str, limit: int = DAY, late_by: str = "1 minute", every: str | None = None
) -> StreamingQuery:
    """Append to ``out`` one answer per request: the run that served it first, or none once ``limit`` has passed.

    ``requests`` is a stream with ``request_id`` and ``received_at``, ``runs`` one
    with ``run_id``, ``request_id``, ``finished_at`` and ``exit_code``. A run serves
    its request if it succeeded and finished at most ``limit`` microseconds before
    or after the request came in. Of several copies of a request the earliest
    counts. Rows without a ``request_id`` only say that time has moved on. The
    stream that is behind sets the time for both.
    """
    asked = requests.select("request_id", F.lit(None).cast("long").alias("run_id"), F.col("received_at").alias("at"))
    good = F.when(F.col("exit_code") == 0, F.col("request_id"))
    ended = runs.where("finished_at IS NOT NULL").select(good.alias("request_id"), "run_id", F.col("finished_at").alias("at"))
    both = asked.withWatermark("at", late_by).union(ended.withWatermark("at", late_by))
    timed = both.select("request_id", "run_id", "at", F.unix_micros("at").alias("micros"))
    return _start(timed, "request_id", ServedRequests(limit), "request_id long, received long, run_id long, served boolean", out, checkpoint, every)
