"""The analyses: each takes trace DataFrames and returns a lazy DataFrame."""

from clusterlens.plans.accounts import (
    cluster_utilization_by_hour,
    daily_usage_sketches,
    merged_sketches,
    request_recommendations,
    user_resource_accounts,
)
from clusterlens.plans.forecast import eviction_forecast
from clusterlens.plans.jobs import (
    approx_distinct_tasks_per_job,
    avg_tasks_per_job,
    avg_tasks_per_job_corrected,
    eviction_share_by_scheduling_class,
    evictions_by_priority,
    evictions_by_priority_corrected,
    priority_by_scheduling_class,
    priority_by_scheduling_class_corrected,
    scheduling_delay_by_class,
    scheduling_delays,
    task_endings_by_priority,
    task_machine_distribution,
    task_machine_distribution_corrected,
)
from clusterlens.plans.machines import (
    cpu_distribution,
    cpu_distribution_corrected,
    lost_compute_power,
    lost_compute_power_corrected,
    machine_downtime_by_platform,
)
from clusterlens.plans.resources import (
    eviction_resource_peaks,
    eviction_resource_peaks_corrected,
    machine_peak_eviction_correlation,
    request_usage_correlation,
    request_usage_correlation_corrected,
    request_usage_per_task,
    usage_by_priority,
    usage_by_priority_corrected,
    usage_quantiles_by_priority,
)
from clusterlens.plans.runs import lost_work_by_priority, machine_peak_tasks, run_survival_by_priority, task_runs

__all__ = [
    "approx_distinct_tasks_per_job",
    "avg_tasks_per_job",
    "avg_tasks_per_job_corrected",
    "cluster_utilization_by_hour",
    "cpu_distribution",
    "cpu_distribution_corrected",
    "daily_usage_sketches",
    "eviction_forecast",
    "eviction_resource_peaks",
    "eviction_resource_peaks_corrected",
    "eviction_share_by_scheduling_class",
    "evictions_by_priority",
    "evictions_by_priority_corrected",
    "lost_compute_power",
    "lost_compute_power_corrected",
    "lost_work_by_priority",
    "machine_downtime_by_platform",
    "machine_peak_eviction_correlation",
    "machine_peak_tasks",
    "merged_sketches",
    "priority_by_scheduling_class",
    "priority_by_scheduling_class_corrected",
    "request_recommendations",
    "request_usage_correlation",
    "request_usage_correlation_corrected",
    "request_usage_per_task",
    "run_survival_by_priority",
    "scheduling_delay_by_class",
    "scheduling_delays",
    "task_endings_by_priority",
    "task_machine_distribution",
    "task_machine_distribution_corrected",
    "task_runs",
    "usage_by_priority",
    "usage_by_priority_corrected",
    "usage_quantiles_by_priority",
    "user_resource_accounts",
]
