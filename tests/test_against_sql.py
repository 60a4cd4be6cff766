"""Each analysis and operator against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from clusterlens import analyses as A
from clusterlens.operators import aggregates, filters, joins, sequences, state
from clusterlens.plans import accounts, jobs, machines, resources, runs
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for

CASES = {
    "cpu_distribution": (A.cpu_distribution, machines.CPU_DISTRIBUTION_SQL),
    "lost_compute_power": (A.lost_compute_power, machines.LOST_COMPUTE_POWER_SQL),
    "avg_tasks_per_job": (A.avg_tasks_per_job, jobs.AVG_TASKS_PER_JOB_SQL),
    "priority_by_scheduling_class": (A.priority_by_scheduling_class, jobs.PRIORITY_BY_SCHEDULING_CLASS_SQL),
    "evictions_by_priority": (A.evictions_by_priority, jobs.EVICTIONS_BY_PRIORITY_SQL),
    "task_machine_distribution": (A.task_machine_distribution, jobs.TASK_MACHINE_DISTRIBUTION_SQL),
    "request_usage_correlation": (A.request_usage_correlation, resources.REQUEST_USAGE_CORRELATION_SQL),
    "usage_by_priority": (A.usage_by_priority, resources.USAGE_BY_PRIORITY_SQL),
    "eviction_resource_peaks": (A.eviction_resource_peaks, resources.EVICTION_RESOURCE_PEAKS_SQL),
    "cpu_distribution_corrected": (A.cpu_distribution_corrected, machines.CPU_DISTRIBUTION_CORRECTED_SQL),
    "lost_compute_power_corrected": (A.lost_compute_power_corrected, machines.LOST_COMPUTE_POWER_CORRECTED_SQL),
    "avg_tasks_per_job_corrected": (A.avg_tasks_per_job_corrected, jobs.AVG_TASKS_PER_JOB_CORRECTED_SQL),
    "priority_by_scheduling_class_corrected": (
        A.priority_by_scheduling_class_corrected,
        jobs.PRIORITY_BY_SCHEDULING_CLASS_CORRECTED_SQL,
    ),
    "evictions_by_priority_corrected": (A.evictions_by_priority_corrected, jobs.EVICTIONS_BY_PRIORITY_CORRECTED_SQL),
    "task_machine_distribution_corrected": (
        A.task_machine_distribution_corrected,
        jobs.TASK_MACHINE_DISTRIBUTION_CORRECTED_SQL,
    ),
    "request_usage_correlation_corrected": (
        A.request_usage_correlation_corrected,
        resources.REQUEST_USAGE_CORRELATION_CORRECTED_SQL,
    ),
    "usage_by_priority_corrected": (A.usage_by_priority_corrected, resources.USAGE_BY_PRIORITY_CORRECTED_SQL),
    "eviction_resource_peaks_corrected": (
        A.eviction_resource_peaks_corrected,
        resources.EVICTION_RESOURCE_PEAKS_CORRECTED_SQL,
    ),
    "request_usage_per_task": (A.request_usage_per_task, resources.REQUEST_USAGE_PER_TASK_SQL),
    "machine_latest_capacity": (A.machine_latest_capacity, state.MACHINE_LATEST_CAPACITY_SQL),
    "machine_downtime_by_platform": (A.machine_downtime_by_platform, machines.MACHINE_DOWNTIME_BY_PLATFORM_SQL),
    "eviction_share_by_scheduling_class": (
        A.eviction_share_by_scheduling_class,
        jobs.EVICTION_SHARE_BY_SCHEDULING_CLASS_SQL,
    ),
    "scheduling_delays": (A.scheduling_delays, jobs.SCHEDULING_DELAYS_SQL),
    "task_endings_by_priority": (A.task_endings_by_priority, jobs.TASK_ENDINGS_BY_PRIORITY_SQL),
    "machine_outages": (A.machine_outages, sequences.MACHINE_OUTAGES_SQL),
    "task_latest_state": (A.task_latest_state, state.TASK_LATEST_STATE_SQL),
    "job_latest_state": (A.job_latest_state, state.JOB_LATEST_STATE_SQL),
    "job_task_counts": (A.job_task_counts, state.JOB_TASK_COUNTS_SQL),
    "task_usage_means": (A.task_usage_means, state.TASK_USAGE_MEANS_SQL),
    "group_count_values": (A.group_count_values, aggregates.GROUP_COUNT_VALUES_SQL),
    "group_count_rows": (A.group_count_rows, aggregates.GROUP_COUNT_ROWS_SQL),
    "group_means": (A.group_means, aggregates.GROUP_MEANS_SQL),
    "global_means": (A.global_means, aggregates.GLOBAL_MEANS_SQL),
    "mean_group_size": (A.mean_group_size, aggregates.MEAN_GROUP_SIZE_SQL),
    "global_sum_count": (A.global_sum_count, aggregates.GLOBAL_SUM_COUNT_SQL),
    "share_where": (A.share_where, aggregates.SHARE_WHERE_SQL),
    "pearson_correlation": (A.pearson_correlation, aggregates.PEARSON_CORRELATION_SQL),
    "floor_decimals": (A.floor_decimals_of_cpu_rate, A.FLOOR_DECIMALS_SQL),
    "project_columns": (A.project_columns, filters.PROJECT_COLUMNS_SQL),
    "filter_not_null": (A.filter_not_null, filters.FILTER_NOT_NULL_SQL),
    "filter_event_type": (A.filter_event_type, filters.FILTER_EVENT_TYPE_SQL),
    "exclude_event_type": (A.exclude_event_type, filters.EXCLUDE_EVENT_TYPE_SQL),
    "filter_group_size": (A.filter_group_size, filters.FILTER_GROUP_SIZE_SQL),
    "filter_above_mean": (A.filter_above_mean, filters.FILTER_ABOVE_MEAN_SQL),
    "join_job_tasks": (A.join_job_tasks, joins.JOIN_JOB_TASKS_SQL),
    "join_task_usage": (A.join_task_usage, joins.JOIN_TASK_USAGE_SQL),
    "join_event_interval": (A.join_event_interval, joins.JOIN_EVENT_INTERVAL_SQL),
    "pair_event_gaps": (A.pair_event_gaps, sequences.PAIR_EVENT_GAPS_SQL),
    "total_gap_per_key": (A.total_gap_per_key, sequences.TOTAL_GAP_PER_KEY_SQL),
    "skip_first_event": (A.skip_first_event, sequences.SKIP_FIRST_EVENT_SQL),
    "task_runs": (A.task_runs, runs.TASK_RUNS_SQL),
    "machine_peak_tasks": (A.machine_peak_tasks, runs.MACHINE_PEAK_TASKS_SQL),
    "run_survival_by_priority": (A.run_survival_by_priority, runs.RUN_SURVIVAL_BY_PRIORITY_SQL),
    "lost_work_by_priority": (A.lost_work_by_priority, runs.LOST_WORK_BY_PRIORITY_SQL),
    "cluster_utilization_by_hour": (A.cluster_utilization_by_hour, accounts.CLUSTER_UTILIZATION_BY_HOUR_SQL),
    "user_resource_accounts": (A.user_resource_accounts, accounts.USER_RESOURCE_ACCOUNTS_SQL),
    "trim_unpaired_event": (A.trim_unpaired_event, sequences.TRIM_UNPAIRED_EVENT_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder_name, request):
    folder = request.getfixturevalue(folder_name)
    run, sql = CASES[name]
    got = spark_rows(run(spark, folder))
    want = duck_rows(duck_for(folder), sql)
    assert_same_rows(got, want, name)



# Times compared as their decimal text, character by character.
TEXT_INTERVAL_SQL = """
SELECT e.job_id, e.task_index, e.timestamp, u.start_time, u.end_time,
       u.maximum_memory_usage, u.maximum_cpu_usage, u.maximum_disk_io_time
FROM task_events e JOIN task_usage u
  ON e.job_id = u.job_id AND e.task_index = u.task_index
 AND CAST(u.start_time AS VARCHAR) <= CAST(e.timestamp AS VARCHAR)
 AND CAST(e.timestamp AS VARCHAR) <= CAST(u.end_time AS VARCHAR)
WHERE e.event_type = 2
"""


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_text_order_interval_join_matches_sql(spark, folder_name, request):
    from clusterlens.operators.joins import eviction_windows
    from clusterlens.sources import load_trace

    folder = request.getfixturevalue(folder_name)
    t = load_trace(spark, folder)
    got = spark_rows(eviction_windows(t["task_events"], t["task_usage"], time_as_text=True))
    want = duck_rows(duck_for(folder), TEXT_INTERVAL_SQL)
    assert_same_rows(got, want, "text-order interval join")
