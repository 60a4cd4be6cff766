"""Schemas and domain constants of the compute-cluster trace.

The trace has four tables. Every column is nullable; no table has a unique
key. Times are microsecond offsets from the start of a 29-day window, not
calendar instants: 0 means "before the window" and 2**63 - 1 "after it".
Resources are normalized to the largest machine (1.0).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Job and task event codes.
SUBMIT = 0
SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5
LOST = 6
UPDATE_PENDING = 7
UPDATE_RUNNING = 8

# Machine event codes.
MACHINE_ADD = 0
MACHINE_REMOVE = 1
MACHINE_UPDATE = 2

# Length of the trace window: 29 days in microseconds.
TRACE_WINDOW_MICROS = 29 * 24 * 60 * 60 * 1000 * 1000  # 2,505,600,000,000

# The same product evaluated in 32-bit integer arithmetic, which wraps to
# 1,634,066,432. The as-coded downtime score divides by this value.
WRAPPED_WINDOW_MICROS = 1_634_066_432

# Timestamp that marks an event after the end of the trace window.
AFTER_WINDOW = 9_223_372_036_854_775_807

_TYPES = {"bigint": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType()}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


MACHINE_EVENTS = _schema(
    "timestamp bigint, machine_id bigint, event_type int, platform string, cpu double, memory double"
)

JOB_EVENTS = _schema(
    "timestamp bigint, missing_info int, job_id bigint, event_type int, user_name string,"
    " job_scheduling_class int, job_name string, logical_job_name string"
)

TASK_EVENTS = _schema(
    "timestamp bigint, missing_info int, job_id bigint, task_index int, machine_id bigint,"
    " event_type int, user_name string, task_scheduling_class int, priority int,"
    " resource_request_cpu_cores double, resource_request_ram double,"
    " resource_request_local_disk_space double, different_machine_constraint int"
)

TASK_USAGE = _schema(
    "start_time bigint, end_time bigint, job_id bigint, task_index int, machine_id bigint,"
    " mean_cpu_usage_rate double, canonical_memory_usage double, assigned_memory_usage double,"
    " unmapped_page_cache_memory_usage double, total_page_cache_memory_usage double,"
    " maximum_memory_usage double, mean_disk_io_time double, mean_local_disk_space_used double,"
    " maximum_cpu_usage double, maximum_disk_io_time double, cycles_per_instruction double,"
    " memory_accesses_per_instruction double, sample_portion double, aggregation_type int,"
    " sampled_cpu_usage double"
)

SCHEMAS = {
    "machine_events": MACHINE_EVENTS,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
}

TABLES = tuple(SCHEMAS)

# A task is identified by the pair (job_id, task_index).
TASK_KEY = ("job_id", "task_index")
