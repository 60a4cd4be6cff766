"""Task runs followed live: reported while they are open, closed and corrected as events arrive.

Every task keeps its starts and endings in Spark's state store, one entry per
distinct time. A batch merges its rows into the entries of the tasks it
touches and reports the runs that are new or different: a run just started, a
run that has ended, and runs that a late row splits, closes earlier or moves to
another machine. A start never disappears, so a reported run is only ever
replaced, never withdrawn.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from clusterlens.schemas import AFTER_WINDOW, EVICT, LOST, SCHEDULE, TASK_KEY
from clusterlens.streaming.jobs import COMPACT_EVERY, _run, _upsert_sink
from clusterlens.streaming.sinks import read_upserts

RUN_KEY = [*TASK_KEY, "run_start"]
RUN_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("task_index", IntegerType()),
        StructField("run_start", LongType()),
        StructField("machine_id", LongType()),
        StructField("run_end", LongType()),
        StructField("end_type", IntegerType()),
        StructField("duration", LongType()),
    ]
)
MOMENT_SCHEMA = StructType(
    [
        StructField("time", LongType()),
        StructField("starts", BooleanType()),
        StructField("machine_id", LongType()),
        StructField("end_type", IntegerType()),
    ]
)

# Stateful processors need the RocksDB state store, which also keeps large state out of the JVM's heap.
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The processor travels to executors by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What a task did at one time: (did it start, on which machine, how did a run end).
Moment = tuple[bool, int | None, int | None]


def merged(old: Moment | None, event_type: int, machine_id: int | None) -> Moment:
    """A task's moment with one more event in it; repeated events change nothing."""
    starts, machine, end = old or (False, None, None)
    if event_type == SCHEDULE:
        known = [m for m in (machine, machine_id) if m is not None]
        return True, max(known, default=None), end
    return starts, machine, event_type if end is None else min(end, event_type)


def runs_of(moments: dict[int, Moment]) -> dict[int, tuple]:
    """``run_start`` to (machine, end, end type, duration) of one task."""
    runs, start = {}, None
    for time in sorted(moments):
        starts, machine, end = moments[time]
        if starts:
            start = time
            runs[start] = (machine, None, None, None)
        if end is not None and start is not None and runs[start][1] is None:
            inside = not {start, time} & {0, AFTER_WINDOW}
            runs[start] = (runs[start][0], time, end, time - start if inside else None)
    return runs


class RunTracker(StatefulProcessor):
    """Merges a task's new events into its state and reports the runs they change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.moments = handle.getListState("moments", MOMENT_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        moments = {m[0]: (m[1], m[2], m[3]) for m in self.moments.get()} if self.moments.exists() else {}
        before = runs_of(moments)
        for row in rows:
            moments[row.timestamp] = merged(moments.get(row.timestamp), row.event_type, row.machine_id)
        self.moments.put([(time, *moment) for time, moment in moments.items()])
        for start, run in runs_of(moments).items():
            if before.get(start) != run:
                yield Row(**dict(zip(RUN_SCHEMA.names, (*key, start, *run), strict=True)))

    def close(self) -> None:
        pass


def task_runs_stream(task_events: DataFrame) -> DataFrame:
    """The runs that change with each batch, with their full new values."""
    wanted = (F.col("event_type") == SCHEDULE) | F.col("event_type").between(EVICT, LOST)
    events = task_events.where(wanted & F.col("timestamp").isNotNull() & F.col("job_id").isNotNull() & F.col("task_index").isNotNull())
    return (
        events.select(*TASK_KEY, "timestamp", "event_type", "machine_id")
        .groupBy(*TASK_KEY)
        .transformWithState(RunTracker(), RUN_SCHEMA, "Update", "None")
    )


def start_task_runs(
    task_events: DataFrame, out: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
):
    """Keep the table of runs at ``out`` current as task events arrive, in any order and however late."""
    conf = task_events.sparkSession.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ROCKSDB)
    try:
        return _run(
            task_runs_stream(task_events), "task_runs", "update", checkpoint,
            _upsert_sink(out, RUN_KEY, RUN_SCHEMA, compact_every), available_now,
        )
    finally:
        conf.set(PROVIDER, before)


def read_task_runs(spark: SparkSession, out: str) -> DataFrame:
    """Every run reported so far, as last corrected."""
    return read_upserts(spark, out, RUN_KEY, RUN_SCHEMA)
