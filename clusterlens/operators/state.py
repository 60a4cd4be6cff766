"""Current state of machines, jobs and tasks, reduced from their event logs.

"Latest" is the trace's rule for the current value of an attribute: among an
entity's rows that carry a non-null value, the one with the greatest
``(timestamp, event_type, value)``; the value breaks ties, so the result does
not depend on row order. Each latest value is a ``max`` over a struct, an
ordinary partial aggregate, so hot entities (a job with a fifth of all task
events) are reduced on the map side and every entity costs one shuffled row
per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions import latest
from clusterlens.operators.filters import REQUEST_COLUMNS
from clusterlens.schemas import EVICT, SUBMIT

_ORDER = ("timestamp", "event_type")


def _last_event_type():
    # Struct comparison puts null fields lowest, so a null event_type loses ties.
    return F.max(F.struct(F.col("timestamp").alias("t"), F.col("event_type").alias("e")))["e"]


def machine_latest_capacity(machine_events: DataFrame) -> DataFrame:
    """One row per machine: latest cpu, memory and platform, last event type, event count."""
    return (
        machine_events.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            latest("cpu", *_ORDER).alias("cpu"),
            latest("memory", *_ORDER).alias("memory"),
            latest("platform", *_ORDER).alias("platform"),
            _last_event_type().alias("last_event_type"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )


def task_latest_state(task_events: DataFrame) -> DataFrame:
    """One row per task (job_id, task_index): latest attributes and event counts."""
    return (
        task_events.where(F.col("job_id").isNotNull() & F.col("task_index").isNotNull())
        .groupBy("job_id", "task_index")
        .agg(
            latest("priority", *_ORDER).alias("priority"),
            latest("task_scheduling_class", *_ORDER).alias("task_scheduling_class"),
            latest("machine_id", *_ORDER).alias("machine_id"),
            *[latest(c, *_ORDER).alias(c) for c in REQUEST_COLUMNS],
            _last_event_type().alias("last_event_type"),
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("event_type") == EVICT).alias("eviction_count"),
        )
    )


def job_latest_state(job_events: DataFrame) -> DataFrame:
    """One row per job: latest class, user and logical name, first submit, last event, event count."""
    return (
        job_events.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            latest("job_scheduling_class", *_ORDER).alias("job_scheduling_class"),
            latest("user_name", *_ORDER).alias("user_name"),
            latest("logical_job_name", *_ORDER).alias("logical_job_name"),
            F.min(F.when(F.col("event_type") == SUBMIT, F.col("timestamp"))).alias("submit_time"),
            _last_event_type().alias("last_event_type"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )


def job_task_counts(task_events: DataFrame) -> DataFrame:
    """Per job: task event rows, distinct tasks, distinct machines and eviction rows.

    Spark plans the two distinct counts with an expand step and a two-level
    aggregate, so the first shuffle is keyed by (job, task) or (job, machine)
    and a job with millions of tasks spreads over all partitions.
    """
    return (
        task_events.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.countDistinct("task_index").alias("task_count"),
            F.countDistinct("machine_id").alias("machine_count"),
            F.count_if(F.col("event_type") == EVICT).alias("eviction_count"),
        )
    )


def task_usage_means(task_usage: DataFrame) -> DataFrame:
    """Per task: usage windows, time span, mean CPU, peak memory, mean assigned memory and disk."""
    return (
        task_usage.where(F.col("job_id").isNotNull() & F.col("task_index").isNotNull())
        .groupBy("job_id", "task_index")
        .agg(
            F.count(F.lit(1)).alias("window_count"),
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
            F.avg("mean_cpu_usage_rate").alias("mean_cpu_usage_rate"),
            F.max("maximum_memory_usage").alias("maximum_memory_usage"),
            F.avg("assigned_memory_usage").alias("assigned_memory_usage"),
            F.avg("mean_local_disk_space_used").alias("mean_local_disk_space_used"),
        )
    )


def _latest_sql(value: str, table: str, key: str) -> str:
    """Reference SQL for one latest value per key, by ranking rows that carry it."""
    return f"""
  SELECT {key}, {value} FROM (
    SELECT {key}, {value}, row_number() OVER (PARTITION BY {key}
      ORDER BY timestamp DESC NULLS LAST, event_type DESC NULLS LAST, {value} DESC) AS r
    FROM {table} WHERE {value} IS NOT NULL AND {" AND ".join(f"{k.strip()} IS NOT NULL" for k in key.split(","))}
  ) WHERE r = 1"""


def _last_type_sql(table: str, key: str) -> str:
    return f"""
  SELECT {key}, event_type AS last_event_type FROM (
    SELECT {key}, event_type, row_number() OVER (PARTITION BY {key}
      ORDER BY timestamp DESC NULLS LAST, event_type DESC NULLS LAST) AS r
    FROM {table}
  ) WHERE r = 1"""


MACHINE_LATEST_CAPACITY_SQL = f"""
WITH c AS ({_latest_sql("cpu", "machine_events", "machine_id")}),
     m AS ({_latest_sql("memory", "machine_events", "machine_id")}),
     p AS ({_latest_sql("platform", "machine_events", "machine_id")}),
     l AS ({_last_type_sql("machine_events", "machine_id")}),
     n AS (SELECT machine_id, count(*) AS event_count FROM machine_events
           WHERE machine_id IS NOT NULL GROUP BY machine_id)
SELECT n.machine_id, c.cpu, m.memory, p.platform, l.last_event_type, n.event_count
FROM n LEFT JOIN c USING (machine_id) LEFT JOIN m USING (machine_id)
       LEFT JOIN p USING (machine_id) LEFT JOIN l USING (machine_id)
"""

_TASK = "job_id, task_index"

TASK_LATEST_STATE_SQL = f"""
WITH pr AS ({_latest_sql("priority", "task_events", _TASK)}),
     sc AS ({_latest_sql("task_scheduling_class", "task_events", _TASK)}),
     ma AS ({_latest_sql("machine_id", "task_events", _TASK)}),
     rc AS ({_latest_sql("resource_request_cpu_cores", "task_events", _TASK)}),
     rr AS ({_latest_sql("resource_request_ram", "task_events", _TASK)}),
     rd AS ({_latest_sql("resource_request_local_disk_space", "task_events", _TASK)}),
     l AS ({_last_type_sql("task_events", _TASK)}),
     n AS (SELECT job_id, task_index, count(*) AS event_count,
                  count(*) FILTER (WHERE event_type = 2) AS eviction_count
           FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL
           GROUP BY job_id, task_index)
SELECT n.job_id, n.task_index, pr.priority, sc.task_scheduling_class, ma.machine_id,
       rc.resource_request_cpu_cores, rr.resource_request_ram, rd.resource_request_local_disk_space,
       l.last_event_type, n.event_count, n.eviction_count
FROM n LEFT JOIN pr USING (job_id, task_index) LEFT JOIN sc USING (job_id, task_index)
       LEFT JOIN ma USING (job_id, task_index) LEFT JOIN rc USING (job_id, task_index)
       LEFT JOIN rr USING (job_id, task_index) LEFT JOIN rd USING (job_id, task_index)
       LEFT JOIN l USING (job_id, task_index)
"""

JOB_LATEST_STATE_SQL = f"""
WITH c AS ({_latest_sql("job_scheduling_class", "job_events", "job_id")}),
     u AS ({_latest_sql("user_name", "job_events", "job_id")}),
     g AS ({_latest_sql("logical_job_name", "job_events", "job_id")}),
     l AS ({_last_type_sql("job_events", "job_id")}),
     n AS (SELECT job_id, count(*) AS event_count,
                  min(CASE WHEN event_type = 0 THEN timestamp END) AS submit_time
           FROM job_events WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT n.job_id, c.job_scheduling_class, u.user_name, g.logical_job_name, n.submit_time,
       l.last_event_type, n.event_count
FROM n LEFT JOIN c USING (job_id) LEFT JOIN u USING (job_id) LEFT JOIN g USING (job_id)
       LEFT JOIN l USING (job_id)
"""

JOB_TASK_COUNTS_SQL = """
SELECT job_id, count(*) AS event_count, count(DISTINCT task_index) AS task_count,
       count(DISTINCT machine_id) AS machine_count,
       count(*) FILTER (WHERE event_type = 2) AS eviction_count
FROM task_events WHERE job_id IS NOT NULL GROUP BY job_id
"""

TASK_USAGE_MEANS_SQL = """
SELECT job_id, task_index, count(*) AS window_count, min(start_time) AS first_start,
       max(end_time) AS last_end, avg(mean_cpu_usage_rate) AS mean_cpu_usage_rate,
       max(maximum_memory_usage) AS maximum_memory_usage,
       avg(assigned_memory_usage) AS assigned_memory_usage,
       avg(mean_local_disk_space_used) AS mean_local_disk_space_used
FROM task_usage WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY job_id, task_index
"""
