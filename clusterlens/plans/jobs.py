"""Job and task analyses: job size, priority by class, evictions, placement.

As-coded forms give the numbers of the classic nine trace reports (event rows stand
in for tasks, a many-to-many join weights jobs by their event counts);
corrected forms count each job and task once with its latest attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions import latest, safe_ratio
from clusterlens.operators.aggregates import mean_group_size
from clusterlens.operators.filters import filter_event_type
from clusterlens.operators.pairs import paired_means
from clusterlens.schemas import AFTER_WINDOW, EVICT, FAIL, FINISH, KILL, LOST, SCHEDULE, SUBMIT

_ORDER = ("timestamp", "event_type")


def avg_tasks_per_job(task_events: DataFrame) -> DataFrame:
    """Mean number of task event rows per job (null job_id is one job)."""
    return mean_group_size(task_events, "job_id", "avg_events_per_job")


def priority_by_scheduling_class(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Mean task priority per job scheduling class over the job-event x task-event pairing.

    A job with ``j`` job rows and ``t`` task rows weighs ``j * t``. The pairs
    are never built: job rows are counted per (job, class), task priorities
    summed per job, and the two one-row-per-key tables joined.
    """
    jobs = job_events.select("job_id", "job_scheduling_class")
    tasks = task_events.select("job_id", "priority")
    return paired_means(jobs, tasks, ["job_id"], ["job_scheduling_class"], ["priority"]).withColumnRenamed(
        "priority", "avg_priority"
    )


def evictions_by_priority(task_events: DataFrame) -> DataFrame:
    """Eviction event rows per task priority (null is one group)."""
    return filter_event_type(task_events, EVICT).groupBy("priority").agg(F.count(F.lit(1)).alias("eviction_count"))


def task_machine_distribution(task_events: DataFrame) -> DataFrame:
    """Share of jobs (null job_id is one) that have exactly one task event row."""
    per_job = task_events.groupBy("job_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_job.agg(
        safe_ratio(F.count_if(F.col("_n") == 1), F.count(F.lit(1))).alias("single_event_job_share")
    )


def avg_tasks_per_job_corrected(task_events: DataFrame) -> DataFrame:
    """Mean number of distinct tasks per job; a job without a task index counts 0."""
    per_job = (
        task_events.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.countDistinct("task_index").alias("_tasks"))
    )
    return per_job.agg(F.avg("_tasks").alias("avg_tasks_per_job"))


def latest_task_attributes(task_events: DataFrame, *columns: str) -> DataFrame:
    """One row per task (non-null job_id, task_index) with the latest value of each column."""
    return (
        task_events.where(F.col("job_id").isNotNull() & F.col("task_index").isNotNull())
        .groupBy("job_id", "task_index")
        .agg(*[latest(c, *_ORDER).alias(c) for c in columns])
    )


def priority_by_scheduling_class_corrected(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Task count and mean latest priority per (job class, task class), each task once."""
    jobs = (
        job_events.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(latest("job_scheduling_class", *_ORDER).alias("job_scheduling_class"))
        .where(F.col("job_scheduling_class").isNotNull())
    )
    tasks = latest_task_attributes(task_events, "task_scheduling_class", "priority").where(
        F.col("task_scheduling_class").isNotNull()
    )
    # A job's tasks become one row per task class before they meet the job.
    per_job = tasks.groupBy("job_id", "task_scheduling_class").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("priority").alias("_sum"), F.count("priority").alias("_known")
    )
    return (
        per_job.join(jobs, "job_id", "inner")
        .groupBy("job_scheduling_class", "task_scheduling_class")
        .agg(F.sum("_n").alias("task_count"), safe_ratio(F.sum("_sum"), F.sum("_known")).alias("avg_priority"))
    )


def _tasks_with_flags(task_events: DataFrame, attribute: str, flags: dict[str, int]) -> DataFrame:
    """One row per task: its latest ``attribute`` and, per flag name, 1 if it ever had that event type.

    Tasks with no value of ``attribute`` are left out. All partial
    aggregates, so a task with many events ships one row per partition.
    """
    return (
        task_events.where(F.col("job_id").isNotNull() & F.col("task_index").isNotNull())
        .groupBy("job_id", "task_index")
        .agg(
            latest(attribute, *_ORDER).alias(attribute),
            *[
                F.max(F.coalesce(F.col("event_type") == code, F.lit(False)).cast("int")).alias(f"_{name}")
                for name, code in flags.items()
            ],
        )
        .where(F.col(attribute).isNotNull())
    )


def evictions_by_priority_corrected(task_events: DataFrame) -> DataFrame:
    """Per latest task priority: tasks, tasks ever evicted, and their share (zero rows kept)."""
    tasks = _tasks_with_flags(task_events, "priority", {"evicted": EVICT})
    return tasks.groupBy("priority").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.sum("_evicted").cast("bigint").alias("evicted_tasks"),
        safe_ratio(F.sum("_evicted"), F.count(F.lit(1))).alias("eviction_share"),
    )


# How a task's run can end, and the event type that records it.
TASK_ENDINGS = (("evicted", EVICT), ("failed", FAIL), ("finished", FINISH), ("killed", KILL), ("lost", LOST))


def task_endings_by_priority(task_events: DataFrame) -> DataFrame:
    """Per latest task priority: tasks, and how many ever ended each way, with their shares.

    Widens the eviction question to every way a run ends (evicted, failed,
    finished, killed, lost): do high-priority tasks fail or get killed less
    often, not just evicted less often? A task counts once per ending it
    ever had, so a task evicted and later finished counts in both. Each task
    is reduced to one row first (latest priority, one flag per ending).
    """
    tasks = _tasks_with_flags(task_events, "priority", dict(TASK_ENDINGS))
    n = F.count(F.lit(1))
    return tasks.groupBy("priority").agg(
        n.alias("task_count"),
        *[F.sum(f"_{name}").cast("bigint").alias(f"{name}_tasks") for name, _ in TASK_ENDINGS],
        *[safe_ratio(F.sum(f"_{name}"), n).alias(f"{name}_share") for name, _ in TASK_ENDINGS],
    )


def task_machine_distribution_corrected(task_events: DataFrame) -> DataFrame:
    """Among jobs placed on some machine, the share whose events all name one machine.

    "Exactly one distinct machine" is tested as ``min == max`` over the
    non-null machine ids, which needs no distinct aggregation.
    """
    placed = (
        task_events.where(F.col("job_id").isNotNull() & F.col("machine_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min("machine_id").alias("_lo"), F.max("machine_id").alias("_hi"))
    )
    return placed.agg(
        F.count(F.lit(1)).alias("placed_jobs"),
        safe_ratio(F.count_if(F.col("_lo") == F.col("_hi")), F.count(F.lit(1))).alias("single_machine_job_share"),
    )


def approx_distinct_tasks_per_job(task_events: DataFrame, registers_log2: int = 14) -> DataFrame:
    """Approximate distinct tasks per job with a HyperLogLog sketch of ``2**registers_log2`` registers.

    The sketch lists its values while they are few, so small jobs are counted
    almost exactly in a few bytes, and its size is bounded for the largest.
    """
    sketch = F.hll_sketch_agg("task_index", registers_log2)
    counted = task_events.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(sketch.alias("_s"))
    return counted.select("job_id", F.coalesce(F.hll_sketch_estimate("_s"), F.lit(0)).alias("approx_task_count"))


AVG_TASKS_PER_JOB_SQL = """
SELECT avg(n) AS avg_events_per_job FROM (SELECT count(*) AS n FROM task_events GROUP BY job_id)
"""

PRIORITY_BY_SCHEDULING_CLASS_SQL = """
SELECT j.job_scheduling_class, avg(t.priority) AS avg_priority
FROM job_events j JOIN task_events t ON j.job_id = t.job_id
GROUP BY j.job_scheduling_class
"""

EVICTIONS_BY_PRIORITY_SQL = """
SELECT priority, count(*) AS eviction_count FROM task_events WHERE event_type = 2 GROUP BY priority
"""

TASK_MACHINE_DISTRIBUTION_SQL = """
SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n = 1) / count(*) END AS single_event_job_share
FROM (SELECT count(*) AS n FROM task_events GROUP BY job_id)
"""

AVG_TASKS_PER_JOB_CORRECTED_SQL = """
SELECT avg(n) AS avg_tasks_per_job FROM (
  SELECT count(DISTINCT task_index) AS n FROM task_events WHERE job_id IS NOT NULL GROUP BY job_id)
"""


def _latest_task_sql(value: str) -> str:
    return f"""(
  SELECT job_id, task_index, {value} FROM (
    SELECT job_id, task_index, {value}, row_number() OVER (PARTITION BY job_id, task_index
      ORDER BY timestamp DESC NULLS LAST, event_type DESC NULLS LAST, {value} DESC) AS r
    FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND {value} IS NOT NULL)
  WHERE r = 1)"""

PRIORITY_BY_SCHEDULING_CLASS_CORRECTED_SQL = f"""
WITH jc AS (
  SELECT job_id, job_scheduling_class FROM (
    SELECT job_id, job_scheduling_class, row_number() OVER (PARTITION BY job_id
      ORDER BY timestamp DESC NULLS LAST, event_type DESC NULLS LAST, job_scheduling_class DESC) AS r
    FROM job_events WHERE job_id IS NOT NULL AND job_scheduling_class IS NOT NULL) WHERE r = 1
), tc AS {_latest_task_sql("task_scheduling_class")},
   tp AS {_latest_task_sql("priority")}
SELECT jc.job_scheduling_class, tc.task_scheduling_class, count(*) AS task_count,
       avg(tp.priority) AS avg_priority
FROM tc JOIN jc USING (job_id) LEFT JOIN tp USING (job_id, task_index)
GROUP BY jc.job_scheduling_class, tc.task_scheduling_class
"""

EVICTIONS_BY_PRIORITY_CORRECTED_SQL = f"""
WITH tp AS {_latest_task_sql("priority")},
ev AS (SELECT DISTINCT job_id, task_index FROM task_events WHERE event_type = 2)
SELECT tp.priority, count(*) AS task_count, count(ev.job_id) AS evicted_tasks,
       count(ev.job_id) / count(*) AS eviction_share
FROM tp LEFT JOIN ev USING (job_id, task_index)
GROUP BY tp.priority
"""

TASK_ENDINGS_BY_PRIORITY_SQL = f"""
WITH tp AS {_latest_task_sql("priority")},
ends AS (
  SELECT job_id, task_index,
         max(CASE WHEN event_type = 2 THEN 1 ELSE 0 END) AS evicted,
         max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS failed,
         max(CASE WHEN event_type = 4 THEN 1 ELSE 0 END) AS finished,
         max(CASE WHEN event_type = 5 THEN 1 ELSE 0 END) AS killed,
         max(CASE WHEN event_type = 6 THEN 1 ELSE 0 END) AS lost
  FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL
  GROUP BY job_id, task_index
)
SELECT tp.priority, count(*) AS task_count,
       CAST(sum(evicted) AS BIGINT) AS evicted_tasks, CAST(sum(failed) AS BIGINT) AS failed_tasks,
       CAST(sum(finished) AS BIGINT) AS finished_tasks, CAST(sum(killed) AS BIGINT) AS killed_tasks,
       CAST(sum(lost) AS BIGINT) AS lost_tasks,
       sum(evicted) / count(*) AS evicted_share, sum(failed) / count(*) AS failed_share,
       sum(finished) / count(*) AS finished_share, sum(killed) / count(*) AS killed_share,
       sum(lost) / count(*) AS lost_share
FROM tp JOIN ends USING (job_id, task_index)
GROUP BY tp.priority
"""

TASK_MACHINE_DISTRIBUTION_CORRECTED_SQL = """
SELECT count(*) AS placed_jobs,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE m = 1) / count(*) END AS single_machine_job_share
FROM (SELECT job_id, count(DISTINCT machine_id) AS m FROM task_events
      WHERE job_id IS NOT NULL AND machine_id IS NOT NULL GROUP BY job_id)
"""


def eviction_share_by_scheduling_class(task_events: DataFrame) -> DataFrame:
    """Per latest task scheduling class: tasks, tasks ever evicted, and their share.

    The class-level companion of ``evictions_by_priority_corrected``: do
    latency-sensitive classes get evicted less often?
    """
    tasks = _tasks_with_flags(task_events, "task_scheduling_class", {"evicted": EVICT})
    return tasks.groupBy("task_scheduling_class").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.sum("_evicted").cast("bigint").alias("evicted_tasks"),
        safe_ratio(F.sum("_evicted"), F.count(F.lit(1))).alias("eviction_share"),
    )


def scheduling_delays(task_events: DataFrame) -> DataFrame:
    """Per task: its first submission, its first scheduling after it, and the delay between.

    A submission at time 0 happened before the trace began, so it is passed
    over for the next one inside the trace. A scheduling at the "after the
    trace" marker never happened inside it. Tasks without both are left out.
    """
    keyed = task_events.where(F.col("job_id").isNotNull() & F.col("task_index").isNotNull())
    firsts = keyed.groupBy("job_id", "task_index").agg(
        F.min(F.when((F.col("event_type") == SUBMIT) & (F.col("timestamp") > 0), F.col("timestamp"))).alias(
            "submit_time"
        ),
        latest("task_scheduling_class", *_ORDER).alias("task_scheduling_class"),
    )
    schedules = keyed.where(
        (F.col("event_type") == SCHEDULE) & (F.col("timestamp") < F.lit(AFTER_WINDOW))
    ).select("job_id", "task_index", F.col("timestamp").alias("_t"))
    joined = firsts.where(F.col("submit_time").isNotNull()).join(schedules, ["job_id", "task_index"], "inner")
    after = joined.where(F.col("_t") >= F.col("submit_time"))
    per_task = after.groupBy("job_id", "task_index", "submit_time", "task_scheduling_class").agg(
        F.min("_t").alias("schedule_time")
    )
    return per_task.withColumn("delay", F.col("schedule_time") - F.col("submit_time"))


def scheduling_delay_by_class(task_events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per latest task scheduling class: how long tasks wait from submission to first scheduling.

    Columns: tasks, mean delay and approximate median, 90th and 99th
    percentile of the delay, all in seconds of trace time.
    """
    delays = scheduling_delays(task_events).where(F.col("task_scheduling_class").isNotNull())
    seconds = F.col("delay") / F.lit(1_000_000.0)
    q = F.percentile_approx(seconds, [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("task_scheduling_class").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.avg(seconds).alias("mean_delay_s"),
        q.alias("_q"),
    ).select(
        "task_scheduling_class",
        "task_count",
        "mean_delay_s",
        F.col("_q")[0].alias("p50_delay_s"),
        F.col("_q")[1].alias("p90_delay_s"),
        F.col("_q")[2].alias("p99_delay_s"),
    )


EVICTION_SHARE_BY_SCHEDULING_CLASS_SQL = f"""
WITH tc AS {_latest_task_sql("task_scheduling_class")},
ev AS (SELECT DISTINCT job_id, task_index FROM task_events WHERE event_type = 2)
SELECT tc.task_scheduling_class, count(*) AS task_count, count(ev.job_id) AS evicted_tasks,
       count(ev.job_id) / count(*) AS eviction_share
FROM tc LEFT JOIN ev USING (job_id, task_index)
GROUP BY tc.task_scheduling_class
"""

SCHEDULING_DELAYS_SQL = f"""
WITH tc AS {_latest_task_sql("task_scheduling_class")},
s AS (
  SELECT job_id, task_index, min(CASE WHEN event_type = 0 AND timestamp > 0 THEN timestamp END) AS submit_time
  FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY job_id, task_index
)
SELECT s.job_id, s.task_index, s.submit_time, tc.task_scheduling_class, min(e.timestamp) AS schedule_time,
       min(e.timestamp) - s.submit_time AS delay
FROM s JOIN task_events e ON s.job_id = e.job_id AND s.task_index = e.task_index
LEFT JOIN tc ON s.job_id = tc.job_id AND s.task_index = tc.task_index
WHERE s.submit_time IS NOT NULL AND e.event_type = 1 AND e.timestamp < 9223372036854775807
  AND e.timestamp >= s.submit_time
GROUP BY s.job_id, s.task_index, s.submit_time, tc.task_scheduling_class
"""
