"""Structured Streaming jobs that keep analyses current as trace files arrive."""

from clusterlens.streaming.jobs import (
    read_cpu_distribution,
    read_evictions_by_priority,
    read_machine_outages,
    read_stream,
    read_task_events_per_hour,
    read_task_latest_state,
    read_usage_by_priority,
    start_cpu_distribution,
    start_evictions_by_priority,
    start_machine_outages,
    start_task_events_per_hour,
    start_task_latest_state,
    start_usage_by_priority,
)
from clusterlens.streaming.runs import read_task_runs, start_task_runs

__all__ = [
    "read_cpu_distribution",
    "read_evictions_by_priority",
    "read_machine_outages",
    "read_stream",
    "read_task_events_per_hour",
    "read_task_latest_state",
    "read_task_runs",
    "read_usage_by_priority",
    "start_cpu_distribution",
    "start_evictions_by_priority",
    "start_machine_outages",
    "start_task_events_per_hour",
    "start_task_latest_state",
    "start_task_runs",
    "start_usage_by_priority",
]
