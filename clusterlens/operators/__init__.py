"""Table operators that the analyses are composed of."""

from clusterlens.operators.aggregates import (
    eviction_row_share,
    global_means,
    global_sum_count,
    group_count_rows,
    group_count_values,
    group_means,
    machine_usage_means,
    mean_group_size,
    pearson_correlation,
    platform_capacity_counts,
    share_where,
)
from clusterlens.operators.filters import (
    exclude_event_type,
    filter_above_mean,
    filter_event_type,
    filter_group_size,
    filter_not_null,
    peak_columns,
    project_columns,
    with_all_requests,
)
from clusterlens.operators.joins import (
    eviction_windows,
    interval_join,
    join_event_interval,
    join_job_tasks,
    join_task_usage,
    text_order_bucket,
)
from clusterlens.operators.pairs import PairSeries, paired_correlations, paired_means
from clusterlens.operators.running import known, running
from clusterlens.operators.sequences import (
    machine_outages,
    numbered_events,
    pair_event_gaps,
    skip_first_event,
    total_gap_per_key,
    trim_unpaired_event,
)
from clusterlens.operators.state import (
    job_latest_state,
    job_task_counts,
    machine_latest_capacity,
    task_latest_state,
    task_usage_means,
)

__all__ = [
    "PairSeries",
    "eviction_row_share",
    "eviction_windows",
    "exclude_event_type",
    "filter_above_mean",
    "filter_event_type",
    "filter_group_size",
    "filter_not_null",
    "global_means",
    "global_sum_count",
    "group_count_rows",
    "group_count_values",
    "group_means",
    "interval_join",
    "job_latest_state",
    "job_task_counts",
    "join_event_interval",
    "join_job_tasks",
    "join_task_usage",
    "known",
    "machine_latest_capacity",
    "machine_outages",
    "machine_usage_means",
    "mean_group_size",
    "numbered_events",
    "pair_event_gaps",
    "paired_correlations",
    "paired_means",
    "peak_columns",
    "pearson_correlation",
    "platform_capacity_counts",
    "project_columns",
    "running",
    "share_where",
    "skip_first_event",
    "task_latest_state",
    "task_usage_means",
    "text_order_bucket",
    "total_gap_per_key",
    "trim_unpaired_event",
    "with_all_requests",
]
