"""Streaming versions of the incremental analyses.

Each job reads one or two trace tables as streams of files landing in a
folder, keeps its result current in a written table (see
``clusterlens.streaming.sinks``) and records its progress in a checkpoint
folder, so a stopped query restarts where it left off with no row lost or
counted twice. ``start_*`` functions return the running ``StreamingQuery``;
``read_*`` functions return the current result table.

Rows may arrive hours or days after rows with later timestamps. The
aggregations here are keyed by priority, CPU value, task or machine and
count every row whatever its lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from clusterlens.operators.filters import REQUEST_COLUMNS
from clusterlens.operators.sequences import machine_outages
from clusterlens.operators.state import task_latest_state
from clusterlens.plans.jobs import evictions_by_priority
from clusterlens.plans.machines import cpu_distribution
from clusterlens.plans.resources import USAGE_BY_PRIORITY_COLUMNS
from clusterlens.schemas import AFTER_WINDOW, MACHINE_UPDATE, SCHEMAS
from clusterlens.streaming.sinks import (
    BATCH,
    DELETED,
    compact_upserts,
    read_batches,
    read_log,
    read_snapshot,
    read_upserts,
    write_base,
    write_batch,
)

HOUR_MICROS = 3_600_000_000

# Upsert logs are compacted into a base after every this many batches.
COMPACT_EVERY = 20


def read_stream(
    spark: SparkSession, table: str, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Open ``path`` as a stream of new files of trace table ``table`` (Parquet or headerless CSV)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "csv":
        return reader.option("header", "false").csv(path)
    return reader.format(fmt).load(path)


def _run(df: DataFrame, name: str, mode: str, checkpoint: str, sink, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_sink(table: str):
    """Write each micro-batch's output rows to its own folder of ``table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    return sink


def _upsert_sink(table: str, key: list[str], schema: StructType, every: int = COMPACT_EVERY):
    """Write each micro-batch's changed rows to its own folder; compact every ``every`` batches."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
        if (int(batch_id) + 1) % every == 0:
            compact_upserts(batch.sparkSession, table, key, schema, batch_id)

    return sink


# Evictions per priority.

EVICTIONS_SCHEMA = StructType([StructField("priority", SCHEMAS["task_events"]["priority"].dataType), StructField("eviction_count", LongType())])


def evictions_by_priority_stream(task_events: DataFrame) -> DataFrame:
    """The batch eviction count, which Spark maintains incrementally over a stream."""
    return evictions_by_priority(task_events)


def start_evictions_by_priority(task_events: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Running eviction counts per priority; each batch writes the complete (small) result."""
    return _run(
        evictions_by_priority_stream(task_events), "evictions_by_priority", "complete", checkpoint,
        _batch_sink(out), available_now,
    )


def read_evictions_by_priority(spark: SparkSession, out: str) -> DataFrame:
    return read_snapshot(spark, out, EVICTIONS_SCHEMA)


# Machine event rows per CPU capacity.

CPU_SCHEMA = StructType([StructField("cpu", SCHEMAS["machine_events"]["cpu"].dataType), StructField("event_count", LongType())])


def cpu_distribution_stream(machine_events: DataFrame) -> DataFrame:
    """The batch CPU distribution, which Spark maintains incrementally over a stream."""
    return cpu_distribution(machine_events)


def start_cpu_distribution(machine_events: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Running event counts per CPU capacity; each batch writes the complete result."""
    return _run(
        cpu_distribution_stream(machine_events), "cpu_distribution", "complete", checkpoint,
        _batch_sink(out), available_now,
    )


def read_cpu_distribution(spark: SparkSession, out: str) -> DataFrame:
    return read_snapshot(spark, out, CPU_SCHEMA)


# Task events per hour of trace time and event type.

HOURLY_KEY = ["window_start", "event_type"]
HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", LongType()),
        StructField("event_type", SCHEMAS["task_events"]["event_type"].dataType),
        StructField("event_count", LongType()),
    ]
)


def task_events_per_hour_stream(task_events: DataFrame) -> DataFrame:
    """Task events per hour of trace time and event type, however late they arrive.

    An hour can change until the stream ends, so none is ever retired: the
    state has one row per hour and event type of the trace. Rows marked "after
    the trace" carry no time and are left out.
    """
    timed = task_events.where(F.col("timestamp").isNotNull() & (F.col("timestamp") != F.lit(AFTER_WINDOW)))
    start = F.col("timestamp") - F.col("timestamp") % F.lit(HOUR_MICROS)
    return timed.groupBy(start.alias("window_start"), "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def start_task_events_per_hour(
    task_events: DataFrame, out: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
):
    """Hourly counts; each batch upserts the hours whose count changed."""
    return _run(
        task_events_per_hour_stream(task_events), "task_events_per_hour", "update", checkpoint,
        _upsert_sink(out, HOURLY_KEY, HOURLY_SCHEMA, compact_every), available_now,
    )


def read_task_events_per_hour(spark: SparkSession, out: str) -> DataFrame:
    return read_upserts(spark, out, HOURLY_KEY, HOURLY_SCHEMA)


# Latest state per task.

_TE = SCHEMAS["task_events"]
TASK_KEY = ["job_id", "task_index"]
TASK_STATE_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("task_index", _TE["task_index"].dataType),
        StructField("priority", _TE["priority"].dataType),
        StructField("task_scheduling_class", _TE["task_scheduling_class"].dataType),
        StructField("machine_id", LongType()),
        *[StructField(c, _TE[c].dataType) for c in REQUEST_COLUMNS],
        StructField("last_event_type", _TE["event_type"].dataType),
        StructField("event_count", LongType()),
        StructField("eviction_count", LongType()),
    ]
)



def task_latest_state_stream(task_events: DataFrame) -> DataFrame:
    """Per task, its latest attributes and event counts: the batch reduction, run incrementally.

    Latest values are ``max`` over (timestamp, event_type, value) structs, so
    a late row older than the stored state never overwrites newer values.
    """
    return task_latest_state(task_events)


def start_task_latest_state(
    task_events: DataFrame, out: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
):
    """Upsert one row per changed task into the state table at ``out`` after each batch."""
    return _run(
        task_latest_state_stream(task_events), "task_latest_state", "update", checkpoint,
        _upsert_sink(out, TASK_KEY, TASK_STATE_SCHEMA, compact_every), available_now,
    )


def read_task_latest_state(spark: SparkSession, out: str) -> DataFrame:
    return read_upserts(spark, out, TASK_KEY, TASK_STATE_SCHEMA)


# Mean usage per priority over the task event x usage window pairing.

_TU = SCHEMAS["task_usage"]
_SIDE_FIELDS = [
    StructField("job_id", LongType()),
    StructField("task_index", _TE["task_index"].dataType),
    StructField("is_event", BooleanType()),
    StructField("priority", _TE["priority"].dataType),
    StructField("rows", LongType()),
]
for _c in USAGE_BY_PRIORITY_COLUMNS:
    _SIDE_FIELDS += [StructField(f"sum_{_c}", _TU[_c].dataType), StructField(f"n_{_c}", LongType())]
PAIR_STATE_SCHEMA = StructType(_SIDE_FIELDS)
PAIR_KEY = ["job_id", "task_index", "is_event", "priority"]

USAGE_BY_PRIORITY_SCHEMA = StructType(
    [StructField("priority", _TE["priority"].dataType)] + [StructField(c, _TU[c].dataType) for c in USAGE_BY_PRIORITY_COLUMNS]
)


def usage_by_priority_rows(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """The rows of both streams that belong to a task, in one stream."""
    values = USAGE_BY_PRIORITY_COLUMNS
    events = task_events.select(
        "job_id", "task_index", F.lit(True).alias("is_event"), "priority",
        *[F.lit(None).cast(_TU[c].dataType).alias(c) for c in values],
    )
    usage = task_usage.select(
        "job_id", "task_index", F.lit(False).alias("is_event"), F.lit(None).cast(_TE["priority"].dataType).alias("priority"),
        *values,
    )
    return events.unionByName(usage).where(F.col("job_id").isNotNull() & F.col("task_index").isNotNull())


def _added_up(log: DataFrame) -> DataFrame:
    """The statistics of each task from those of its batches."""
    totals = [f.name for f in PAIR_STATE_SCHEMA.fields if f.name not in PAIR_KEY]
    return log.groupBy(*PAIR_KEY).agg(*[F.sum(c).alias(c) for c in totals])


def _pair_sink(table: str, every: int):
    """Write each micro-batch's statistics per task to its own folder; add them up every ``every`` batches."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in USAGE_BY_PRIORITY_COLUMNS:
        aggs += [F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}")]

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*PAIR_KEY).agg(*aggs), table, batch_id)
        if (int(batch_id) + 1) % every == 0:
            write_base(_added_up(read_log(batch.sparkSession, table, base_below=int(batch_id))), table, batch_id)

    return sink


def start_usage_by_priority(
    task_events: DataFrame,
    task_usage: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Keep statistics per task at ``out/totals`` current; see ``read_usage_by_priority``.

    A stream-stream join would have to keep every row of both sides
    forever, since a pair may complete at any distance in time. The mean
    over pairs only needs, per task, the event count per priority and the
    usage sums and counts. These add up over batches, so each batch writes
    those of its own rows, and the stream itself keeps no state.
    """
    return _run(
        usage_by_priority_rows(task_events, task_usage), "usage_by_priority", "append", checkpoint,
        _pair_sink(f"{out.rstrip('/')}/totals", compact_every), available_now,
    )


def read_usage_by_priority(spark: SparkSession, out: str) -> DataFrame:
    """Mean usage per priority over all pairs, from the current per-task statistics."""
    log = read_log(spark, f"{out.rstrip('/')}/totals")
    state = spark.createDataFrame([], PAIR_STATE_SCHEMA) if log is None else _added_up(log)
    events = state.where(F.col("is_event")).select("job_id", "task_index", "priority", F.col("rows").alias("_w"))
    usage = state.where(~F.col("is_event")).drop("is_event", "priority", "rows")
    joined = events.join(usage, ["job_id", "task_index"], "inner")
    w = F.col("_w")
    return joined.groupBy("priority").agg(
        *[
            F.try_divide(F.sum(w * F.col(f"sum_{c}")), F.sum(w * F.col(f"n_{c}")).cast("double")).alias(c)
            for c in USAGE_BY_PRIORITY_COLUMNS
        ]
    )


# Machine outages, corrected when late rows change which events are adjacent.

OUTAGE_SCHEMA = StructType(
    [
        StructField("machine_id", LongType()),
        StructField("remove_time", LongType()),
        StructField("add_time", LongType()),
        StructField("downtime", LongType()),
    ]
)


# The event log lies in this many parts by machine; a batch reads only those of the machines it touched.
MACHINE_PARTS = 64
PART = "machine_part"
EVENT_LOG_SCHEMA = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("machine_id", LongType()),
        StructField("event_type", IntegerType()),
        StructField(PART, IntegerType()),
    ]
)


def touched_history(spark: SparkSession, events_log: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The machines of a written batch, and all their events up to it."""
    touched = read_batches(spark, events_log, [batch_id], EVENT_LOG_SCHEMA).select("machine_id", PART).distinct()
    parts = [row[PART] for row in touched.select(PART).distinct().collect()]
    log = read_log(spark, events_log, upto=batch_id, schema=EVENT_LOG_SCHEMA).where(F.col(PART).isin(parts))
    machines = touched.select("machine_id")
    return machines, log.join(machines, "machine_id", "left_semi").select("timestamp", "machine_id", "event_type")


def _outage_sink(out: str, every: int = COMPACT_EVERY):
    events_log = f"{out.rstrip('/')}/events"
    outages_log = f"{out.rstrip('/')}/outages"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = batch.where(
            F.col("timestamp").isNotNull()
            & F.col("machine_id").isNotNull()
            & ~F.col("event_type").eqNullSafe(F.lit(MACHINE_UPDATE))
        ).select(
            "timestamp", "machine_id", "event_type", F.pmod(F.hash("machine_id"), F.lit(MACHINE_PARTS)).alias(PART)
        )
        write_batch(kept, events_log, batch_id, partition_by=PART)
        # Recompute the outage list of every machine this batch touched, from
        # all of that machine's events so far, and replace its earlier list;
        # a machine left with no outage gets a tombstone.
        touched, history = touched_history(spark, events_log, int(batch_id))
        outages = machine_outages(history).withColumn(DELETED, F.lit(False))
        tombstones = touched.join(outages.select("machine_id"), "machine_id", "left_anti").select(
            "machine_id",
            F.lit(None).cast("bigint").alias("remove_time"),
            F.lit(None).cast("bigint").alias("add_time"),
            F.lit(None).cast("bigint").alias("downtime"),
            F.lit(True).alias(DELETED),
        )
        write_batch(outages.unionByName(tombstones), outages_log, batch_id)
        if (int(batch_id) + 1) % every == 0:
            events = read_log(
                spark, events_log, upto=int(batch_id), base_below=int(batch_id), schema=EVENT_LOG_SCHEMA
            ).drop(BATCH)
            write_base(events, events_log, batch_id, partition_by=PART)
            write_base(_current_outages(spark, outages_log, base_below=int(batch_id)), outages_log, batch_id)

    return sink


def start_machine_outages(
    machine_events: DataFrame, out: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
):
    """Keep the outage table at ``out/outages`` current as machine events arrive.

    Each batch appends its ADD and REMOVE events to ``out/events`` and
    rewrites the outage list of every machine it touched, so an outage
    reported earlier is withdrawn or corrected when a late row lands between
    its two events.
    """
    return _run(
        machine_events, "machine_outages", "append", checkpoint, _outage_sink(out, compact_every), available_now
    )


def _current_outages(spark: SparkSession, table: str, base_below: int | None = None) -> DataFrame:
    log = read_log(spark, table, base_below=base_below)
    if log is None:
        return spark.createDataFrame([], OUTAGE_SCHEMA)
    if DELETED not in log.columns:
        log = log.withColumn(DELETED, F.lit(False))
    newest = log.groupBy("machine_id").agg(F.max(BATCH).alias("_newest"))
    current = log.join(newest, "machine_id").where(
        (F.col(BATCH) == F.col("_newest")) & ~F.coalesce(F.col(DELETED), F.lit(False))
    )
    return current.select(*[F.col(f.name).cast(f.dataType) for f in OUTAGE_SCHEMA.fields])


def read_machine_outages(spark: SparkSession, out: str) -> DataFrame:
    """Current outages: per machine, the list written by the newest batch that touched it."""
    return _current_outages(spark, f"{out.rstrip('/')}/outages")
