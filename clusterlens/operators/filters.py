"""Projections and filters over the trace tables.

All of them are plain ``select`` / ``where`` calls, so Catalyst pushes the
predicates into the Parquet scan and prunes the columns that are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.schemas import EVICT, MACHINE_UPDATE

REQUEST_COLUMNS = (
    "resource_request_cpu_cores",
    "resource_request_ram",
    "resource_request_local_disk_space",
)

PEAK_COLUMNS = ("maximum_memory_usage", "maximum_cpu_usage", "maximum_disk_io_time")


def project_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Keep only ``columns``, in that order; rows and values unchanged."""
    return df.select(*columns)


def peak_columns(usage: DataFrame) -> DataFrame:
    """The task, window and three peak columns that the eviction analysis reads."""
    return usage.select("job_id", "task_index", "start_time", "end_time", *PEAK_COLUMNS)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where every one of ``columns`` is non-null. NaN counts as present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def with_all_requests(task_events: DataFrame) -> DataFrame:
    """Task events whose three resource requests are all present."""
    return filter_not_null(task_events, *REQUEST_COLUMNS)


def filter_event_type(df: DataFrame, code: int = EVICT) -> DataFrame:
    """Keep rows whose ``event_type`` equals ``code``; null never matches."""
    return df.where(F.col("event_type") == F.lit(code))


def exclude_event_type(df: DataFrame, code: int = MACHINE_UPDATE) -> DataFrame:
    """Drop rows whose ``event_type`` equals ``code``; rows with null ``event_type`` stay."""
    return df.where(~F.col("event_type").eqNullSafe(F.lit(code)))


def filter_group_size(df: DataFrame, key: str, n: int = 1, count_name: str = "event_count") -> DataFrame:
    """Groups of ``key`` (null is one group) with exactly ``n`` rows: a HAVING filter."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) == F.lit(n))


def filter_above_mean(df: DataFrame, column: str, keep=None) -> DataFrame:
    """Rows whose ``column`` is strictly above its mean over the whole table.

    The mean is a one-row aggregate, joined to every row as a broadcast: its
    size is fixed at one row however large the table is. Null values never
    pass, and nothing passes when the mean is null.
    """
    mean = df.agg(F.avg(column).alias("_mean"))
    kept = df.join(F.broadcast(mean), how="cross").where(F.col(column) > F.col("_mean"))
    return kept.select(*(keep or df.columns))


# Reference SQL over the trace tables, used to test the operators above.
FILTER_NOT_NULL_SQL = """
SELECT * FROM task_events
WHERE resource_request_cpu_cores IS NOT NULL
  AND resource_request_ram IS NOT NULL
  AND resource_request_local_disk_space IS NOT NULL
"""

FILTER_EVENT_TYPE_SQL = "SELECT * FROM task_events WHERE event_type = 2"

EXCLUDE_EVENT_TYPE_SQL = "SELECT * FROM machine_events WHERE event_type IS DISTINCT FROM 2"

FILTER_GROUP_SIZE_SQL = """
SELECT job_id, count(*) AS event_count FROM task_events GROUP BY job_id HAVING count(*) = 1
"""

FILTER_ABOVE_MEAN_SQL = """
SELECT job_id, task_index, start_time, end_time, maximum_cpu_usage
FROM task_usage
WHERE maximum_cpu_usage > (SELECT avg(maximum_cpu_usage) FROM task_usage)
"""

PROJECT_COLUMNS_SQL = """
SELECT job_id, task_index, start_time, end_time,
       maximum_memory_usage, maximum_cpu_usage, maximum_disk_io_time
FROM task_usage
"""
