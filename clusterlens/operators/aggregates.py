"""Grouped and whole-table aggregates.

Every aggregate here is decomposable (count, sum, mean, min, max, co-moments),
so Spark computes it partially on the map side and shuffles one row per key
and partition. A key that holds a large share of the rows therefore costs no
more shuffle than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions import pearson_pairs, safe_ratio
from clusterlens.schemas import EVICT


def group_count_values(df: DataFrame, key: str, *columns: str, row_count: str = "row_count") -> DataFrame:
    """Per ``key`` (null is one group): the number of rows and of non-null values of each column."""
    aggs = [F.count(F.lit(1)).alias(row_count)] + [F.count(c).alias(f"{c}_count") for c in columns]
    return df.groupBy(key).agg(*aggs)


def platform_capacity_counts(machine_events: DataFrame) -> DataFrame:
    """Per machine platform: event rows, and rows that carry a CPU and a memory capacity."""
    return group_count_values(machine_events, "platform", "cpu", "memory")


def group_count_rows(df: DataFrame, key: str, name: str = "row_count") -> DataFrame:
    """Number of rows per ``key``; null is one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_means(df: DataFrame, key: str, *columns: str, count_name: str | None = None) -> DataFrame:
    """Per ``key``: the mean of each column, skipping its own nulls; optionally the row count."""
    aggs = [F.count(F.lit(1)).alias(count_name)] if count_name else []
    aggs += [F.avg(c).alias(c) for c in columns]
    return df.groupBy(key).agg(*aggs)


def machine_usage_means(task_usage: DataFrame) -> DataFrame:
    """Per machine: usage windows and mean CPU rate, assigned memory and local disk use."""
    return group_means(
        task_usage,
        "machine_id",
        "mean_cpu_usage_rate",
        "assigned_memory_usage",
        "mean_local_disk_space_used",
        count_name="window_count",
    )


def global_means(df: DataFrame, *columns: str) -> DataFrame:
    """One row: the mean of each column over the whole table, skipping nulls."""
    return df.agg(*[F.avg(c).alias(c) for c in columns])


def mean_group_size(df: DataFrame, key: str, name: str = "avg_events_per_job") -> DataFrame:
    """Mean number of rows per ``key`` group (null is one group): an aggregate of an aggregate.

    Null on an empty table.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.agg(F.avg("_n").alias(name))


def global_sum_count(df: DataFrame, column: str) -> DataFrame:
    """One pass over the table: rows, non-null values, their sum and their mean."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(column).alias("value_count"),
        F.sum(column).cast("double").alias("total"),
        F.avg(column).alias("mean"),
    )


def share_where(df: DataFrame, predicate, count_name: str, share_name: str) -> DataFrame:
    """One row: total rows, rows where ``predicate`` holds (null does not), and their share."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias(count_name),
    ).select(
        "row_count", count_name, safe_ratio(F.col(count_name), F.col("row_count")).alias(share_name)
    )


def eviction_row_share(task_events: DataFrame) -> DataFrame:
    """Share of task event rows that are evictions."""
    return share_where(task_events, F.col("event_type") == EVICT, "eviction_rows", "eviction_row_share")


def pearson_correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: the number of rows where both columns are present and their Pearson correlation."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return df.agg(F.count_if(both).alias("pair_count"), pearson_pairs(x, y).alias("correlation"))


GROUP_COUNT_VALUES_SQL = """
SELECT platform, count(*) AS row_count, count(cpu) AS cpu_count, count(memory) AS memory_count
FROM machine_events GROUP BY platform
"""

GROUP_COUNT_ROWS_SQL = "SELECT event_type, count(*) AS row_count FROM task_events GROUP BY event_type"

GROUP_MEANS_SQL = """
SELECT machine_id, count(*) AS window_count, avg(mean_cpu_usage_rate) AS mean_cpu_usage_rate,
       avg(assigned_memory_usage) AS assigned_memory_usage,
       avg(mean_local_disk_space_used) AS mean_local_disk_space_used
FROM task_usage GROUP BY machine_id
"""

GLOBAL_MEANS_SQL = """
SELECT avg(maximum_memory_usage) AS maximum_memory_usage, avg(maximum_cpu_usage) AS maximum_cpu_usage,
       avg(maximum_disk_io_time) AS maximum_disk_io_time
FROM task_usage
"""

MEAN_GROUP_SIZE_SQL = """
SELECT avg(n) AS avg_events_per_job FROM (SELECT count(*) AS n FROM job_events GROUP BY job_id)
"""

GLOBAL_SUM_COUNT_SQL = """
SELECT count(*) AS row_count, count(mean_cpu_usage_rate) AS value_count,
       sum(mean_cpu_usage_rate) AS total, avg(mean_cpu_usage_rate) AS mean
FROM task_usage
"""

SHARE_WHERE_SQL = """
SELECT count(*) AS row_count, count(*) FILTER (WHERE event_type = 2) AS eviction_rows,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE event_type = 2)) / count(*) END
         AS eviction_row_share
FROM task_events
"""

PEARSON_CORRELATION_SQL = """
SELECT count(*) AS pair_count,
       CASE WHEN count(*) >= 2 AND min(mean_cpu_usage_rate) < max(mean_cpu_usage_rate)
             AND min(maximum_cpu_usage) < max(maximum_cpu_usage)
            THEN corr(mean_cpu_usage_rate, maximum_cpu_usage) END AS correlation
FROM task_usage
WHERE mean_cpu_usage_rate IS NOT NULL AND maximum_cpu_usage IS NOT NULL
"""
