"""Every analysis and operator, run against a folder of Parquet trace tables.

Each function takes a session and a folder holding ``machine_events.parquet``,
``job_events.parquet``, ``task_events.parquet`` and ``task_usage.parquet``,
opens only the tables it reads and returns the lazy result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterlens import operators as ops
from clusterlens import plans
from clusterlens.functions import floor_decimals
from clusterlens.sources.parquet import read_trace_parquet


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_trace_parquet(spark, name, f"{folder}/{name}.parquet")


def _me(spark, folder):
    return _t(spark, folder, "machine_events")


def _je(spark, folder):
    return _t(spark, folder, "job_events")


def _te(spark, folder):
    return _t(spark, folder, "task_events")


def _tu(spark, folder):
    return _t(spark, folder, "task_usage")


# The nine questions, as the classic trace reports compute them.


def cpu_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return plans.cpu_distribution(_me(spark, folder))


def lost_compute_power(spark: SparkSession, folder: str) -> DataFrame:
    return plans.lost_compute_power(_me(spark, folder))


def avg_tasks_per_job(spark: SparkSession, folder: str) -> DataFrame:
    return plans.avg_tasks_per_job(_te(spark, folder))


def priority_by_scheduling_class(spark: SparkSession, folder: str) -> DataFrame:
    return plans.priority_by_scheduling_class(_je(spark, folder), _te(spark, folder))


def evictions_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return plans.evictions_by_priority(_te(spark, folder))


def task_machine_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return plans.task_machine_distribution(_te(spark, folder))


def request_usage_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return plans.request_usage_correlation(_te(spark, folder), _tu(spark, folder))


def usage_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return plans.usage_by_priority(_te(spark, folder), _tu(spark, folder))


def eviction_resource_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return plans.eviction_resource_peaks(_te(spark, folder), _tu(spark, folder))


# The same questions, answered as asked.


def cpu_distribution_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return plans.cpu_distribution_corrected(_me(spark, folder))


def lost_compute_power_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return plans.lost_compute_power_corrected(_me(spark, folder))


def avg_tasks_per_job_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return plans.avg_tasks_per_job_corrected(_te(spark, folder))


def priority_by_scheduling_class_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return plans.priority_by_scheduling_class_corrected(_je(spark, folder), _te(spark, folder))


def evictions_by_priority_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return plans.evictions_by_priority_corrected(_te(spark, folder))


def task_machine_distribution_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return plans.task_machine_distribution_corrected(_te(spark, folder))


def request_usage_correlation_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return plans.request_usage_correlation_corrected(_te(spark, folder), _tu(spark, folder))


def usage_by_priority_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return plans.usage_by_priority_corrected(_te(spark, folder), _tu(spark, folder))


def eviction_resource_peaks_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return plans.eviction_resource_peaks_corrected(_te(spark, folder), _tu(spark, folder))


# Further per-task, per-job and per-machine analyses.


def request_usage_per_task(spark: SparkSession, folder: str) -> DataFrame:
    return plans.request_usage_per_task(_te(spark, folder), _tu(spark, folder))


def approx_distinct_tasks_per_job(spark: SparkSession, folder: str) -> DataFrame:
    return plans.approx_distinct_tasks_per_job(_te(spark, folder))


def usage_quantiles_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return plans.usage_quantiles_by_priority(_te(spark, folder), _tu(spark, folder))


def machine_peak_eviction_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return plans.machine_peak_eviction_correlation(_te(spark, folder), _tu(spark, folder))


def scheduling_delay_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return plans.scheduling_delay_by_class(_te(spark, folder))


def scheduling_delays(spark: SparkSession, folder: str) -> DataFrame:
    return plans.scheduling_delays(_te(spark, folder))


def eviction_share_by_scheduling_class(spark: SparkSession, folder: str) -> DataFrame:
    return plans.eviction_share_by_scheduling_class(_te(spark, folder))


def task_endings_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return plans.task_endings_by_priority(_te(spark, folder))


def machine_downtime_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return plans.machine_downtime_by_platform(_me(spark, folder))


# Task runs, and where the cluster's capacity goes.


def task_runs(spark: SparkSession, folder: str) -> DataFrame:
    return plans.task_runs(_te(spark, folder))


def machine_peak_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return plans.machine_peak_tasks(_te(spark, folder))


def run_survival_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return plans.run_survival_by_priority(_te(spark, folder))


def lost_work_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return plans.lost_work_by_priority(_te(spark, folder), _tu(spark, folder))


def cluster_utilization_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return plans.cluster_utilization_by_hour(_me(spark, folder), _te(spark, folder), _tu(spark, folder))


def user_resource_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return plans.user_resource_accounts(_je(spark, folder), _te(spark, folder), _tu(spark, folder))


def request_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return plans.request_recommendations(_je(spark, folder), _te(spark, folder), _tu(spark, folder))


def eviction_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return plans.eviction_forecast(_te(spark, folder))


# Latest states and summaries of machines, jobs and tasks.


def machine_latest_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.machine_latest_capacity(_me(spark, folder))


def machine_outages(spark: SparkSession, folder: str) -> DataFrame:
    return ops.machine_outages(_me(spark, folder))


def task_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return ops.task_latest_state(_te(spark, folder))


def job_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return ops.job_latest_state(_je(spark, folder))


def job_task_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.job_task_counts(_te(spark, folder))


def task_usage_means(spark: SparkSession, folder: str) -> DataFrame:
    return ops.task_usage_means(_tu(spark, folder))


# The operators the analyses are built from, each on the table it serves.


def group_count_values(spark: SparkSession, folder: str) -> DataFrame:
    return ops.platform_capacity_counts(_me(spark, folder))


def group_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.group_count_rows(_te(spark, folder), "event_type")


def group_means(spark: SparkSession, folder: str) -> DataFrame:
    return ops.machine_usage_means(_tu(spark, folder))


def global_means(spark: SparkSession, folder: str) -> DataFrame:
    return ops.global_means(_tu(spark, folder), *ops.filters.PEAK_COLUMNS)


def mean_group_size(spark: SparkSession, folder: str) -> DataFrame:
    return ops.mean_group_size(_je(spark, folder), "job_id", "avg_events_per_job")


def global_sum_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.global_sum_count(_tu(spark, folder), "mean_cpu_usage_rate")


def share_where(spark: SparkSession, folder: str) -> DataFrame:
    return ops.eviction_row_share(_te(spark, folder))


def pearson_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.pearson_correlation(_tu(spark, folder), "mean_cpu_usage_rate", "maximum_cpu_usage")


def floor_decimals_of_cpu_rate(spark: SparkSession, folder: str) -> DataFrame:
    usage = _tu(spark, folder)
    return usage.select(
        "job_id",
        "task_index",
        "start_time",
        "mean_cpu_usage_rate",
        floor_decimals("mean_cpu_usage_rate", 2).alias("floored"),
    )


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ops.peak_columns(_tu(spark, folder))


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return ops.with_all_requests(_te(spark, folder))


def filter_event_type(spark: SparkSession, folder: str) -> DataFrame:
    return ops.filter_event_type(_te(spark, folder), 2)


def exclude_event_type(spark: SparkSession, folder: str) -> DataFrame:
    return ops.exclude_event_type(_me(spark, folder), 2)


def filter_group_size(spark: SparkSession, folder: str) -> DataFrame:
    return ops.filter_group_size(_te(spark, folder), "job_id", 1, "event_count")


def filter_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    return ops.filter_above_mean(
        _tu(spark, folder),
        "maximum_cpu_usage",
        keep=["job_id", "task_index", "start_time", "end_time", "maximum_cpu_usage"],
    )


def join_job_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return ops.join_job_tasks(_je(spark, folder), _te(spark, folder))


def join_task_usage(spark: SparkSession, folder: str) -> DataFrame:
    return ops.join_task_usage(_te(spark, folder), _tu(spark, folder))


def join_event_interval(spark: SparkSession, folder: str) -> DataFrame:
    return ops.eviction_windows(_te(spark, folder), _tu(spark, folder))


def skip_first_event(spark: SparkSession, folder: str) -> DataFrame:
    return ops.skip_first_event(_me(spark, folder))


def trim_unpaired_event(spark: SparkSession, folder: str) -> DataFrame:
    return ops.trim_unpaired_event(_me(spark, folder))


def pair_event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return ops.pair_event_gaps(_me(spark, folder))


def total_gap_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return ops.total_gap_per_key(_me(spark, folder))



FLOOR_DECIMALS_SQL = """
SELECT job_id, task_index, start_time, mean_cpu_usage_rate,
       floor(mean_cpu_usage_rate * 100) / 100 AS floored
FROM task_usage
"""
