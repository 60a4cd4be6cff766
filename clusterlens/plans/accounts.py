"""Where the cluster's capacity goes: hour by hour, per user, and per recurring program."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.functions import latest
from clusterlens.operators.running import known
from clusterlens.plans.jobs import latest_task_attributes
from clusterlens.plans.runs import usage_hours
from clusterlens.schemas import MACHINE_ADD, MACHINE_REMOVE, TASK_KEY, TRACE_WINDOW_MICROS

_TASK = list(TASK_KEY)
_REQUESTS = ("resource_request_cpu_cores", "resource_request_ram")
HOUR = 3_600_000_000

# Totals that rise and fall are summed as decimals, so that they return to exactly 0.
_EXACT = "decimal(28,18)"


def _zero(c) -> Column:
    return F.coalesce(c, F.lit(0.0))


def capacity_changes(machine_events: DataFrame) -> DataFrame:
    """``time`` and by how much the ``cpu`` and ``memory`` of all machines in service change then.

    A machine is in service from an ADD to its next REMOVE; its capacities are
    the last known ones. Every stretch of constant capacity gives a rise at
    its start and an equal fall at its end.
    """
    kind = F.col("event_type")
    per_time = machine_events.groupBy("machine_id", "timestamp").agg(
        F.max(F.when(kind.isin(MACHINE_ADD, MACHINE_REMOVE), kind)).alias("_service"),
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(kind, F.col(c)))).alias(f"_{c}") for c in ("cpu", "memory")],
    )
    state = {"service": F.col("_service"), "cpu": F.col("_cpu.cpu"), "memory": F.col("_memory.memory")}
    now = known(per_time, ["machine_id"], "timestamp", state).where(F.col("service") == MACHINE_ADD)
    # The next row of the machine, whatever its kind, ends the stretch.
    after = known(
        per_time.select("machine_id", "timestamp"), ["machine_id"], "timestamp", {"until": F.col("timestamp")}, True, False
    )
    stretches = now.join(after, ["machine_id", "timestamp"])
    amounts = [_zero(F.col(c)).cast(_EXACT) for c in ("cpu", "memory")]
    rise = F.struct(F.col("timestamp").alias("time"), *[a.alias(c) for a, c in zip(amounts, ("cpu", "memory"))])
    fall = F.struct(F.col("until").alias("time"), *[(-a).cast(_EXACT).alias(c) for a, c in zip(amounts, ("cpu", "memory"))])
    return stretches.select(F.inline(F.array(rise, fall))).where("time is not null")


def hourly_means(changes: DataFrame, columns: tuple[str, ...], window: int = TRACE_WINDOW_MICROS) -> DataFrame:
    """The mean over every hour of totals that step by ``changes`` (``time`` and one amount per column).

    An hour's mean is the total at its start plus each change in it for the
    part of the hour that is left. Both come from one row per hour, so the
    running total is over a few hundred rows however many changes there are.
    """
    timed = changes.where(F.col("time") < window).withColumn("time", F.greatest("time", F.lit(0)))
    hour = F.call_function("div", F.col("time"), F.lit(HOUR))
    left = 1 - (F.col("time") % HOUR) / F.lit(float(HOUR))
    per_hour = timed.groupBy(hour.alias("hour")).agg(
        *[F.sum(c).alias(f"_step_{c}") for c in columns],
        *[F.sum(F.col(c).cast("double") * left).alias(f"_part_{c}") for c in columns],
    )
    hours = trace_hours(changes, window).join(per_hour, "hour", "left")
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.select(
        "hour",
        *[(_zero(F.sum(f"_step_{c}").over(earlier).cast("double")) + _zero(F.col(f"_part_{c}"))).alias(c) for c in columns],
    )


def trace_hours(df: DataFrame, window: int) -> DataFrame:
    """The numbers of all hours of the trace, in one small partition."""
    return df.sparkSession.range(0, -(-window // HOUR), 1, 1).withColumnRenamed("id", "hour")


def cluster_utilization_by_hour(
    machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame, window: int = TRACE_WINDOW_MICROS
) -> DataFrame:
    """Per hour of the trace, the mean CPU and memory in service, requested by running tasks, and used.

    A task counts as running while a usage window covers the time, with its
    latest requests. Exact repeated rows count once and null amounts add 0.
    Hours without usage keep their row. Windows are cut at full hours and
    summed per task and hour before they meet the task's requests.
    """
    windows = task_usage.distinct().where(
        (F.col("end_time") > F.col("start_time")) & (F.col("start_time") < window) & (F.col("end_time") > 0)
    )
    first, last = F.greatest("start_time", F.lit(0)), F.least("end_time", F.lit(window))
    cut = windows.select(
        *_TASK,
        first.alias("_from"),
        last.alias("_to"),
        _zero(F.col("mean_cpu_usage_rate")).alias("_cpu"),
        _zero(F.col("assigned_memory_usage")).alias("_memory"),
        F.explode(
            F.sequence(F.call_function("div", first, F.lit(HOUR)), F.call_function("div", last - 1, F.lit(HOUR)))
        ).alias("hour"),
    )
    start = F.col("hour") * HOUR
    share = (F.least(F.col("_to"), start + HOUR) - F.greatest(F.col("_from"), start)) / F.lit(float(HOUR))
    per_task = cut.groupBy(*_TASK, "hour").agg(
        F.sum(share).alias("_share"), F.sum(share * F.col("_cpu")).alias("_cpu"), F.sum(share * F.col("_memory")).alias("_memory")
    )
    requests = latest_task_attributes(task_events, *_REQUESTS)
    usage = per_task.join(requests, _TASK, "left").groupBy("hour").agg(
        F.sum(F.col("_share") * _zero(F.col(_REQUESTS[0]))).alias("cpu_requested"),
        F.sum("_cpu").alias("cpu_used"),
        F.sum(F.col("_share") * _zero(F.col(_REQUESTS[1]))).alias("memory_requested"),
        F.sum("_memory").alias("memory_used"),
    )
    capacity = hourly_means(capacity_changes(machine_events), ("cpu", "memory"), window)
    return capacity.join(usage, "hour", "left").select(
        (F.col("hour") * HOUR).alias("hour_start"),
        F.col("cpu").alias("cpu_capacity"),
        *[_zero(F.col(c)).alias(c) for c in ("cpu_requested", "cpu_used")],
        F.col("memory").alias("memory_capacity"),
        *[_zero(F.col(c)).alias(c) for c in ("memory_requested", "memory_used")],
    )


def user_resource_accounts(job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Jobs, tasks, and CPU and memory hours requested and used, per user.

    Every job that any of the three tables names belongs to exactly one user,
    its latest in the job events, or to the group without a name; so the
    columns add up to the totals of the whole trace. Requested hours are a
    task's latest requests times the length of its usage windows. Exact
    repeated rows count once; null amounts and empty windows add 0.
    """
    length = F.greatest(F.col("end_time") - F.col("start_time"), F.lit(0)) / F.lit(float(HOUR))
    used = task_usage.distinct().groupBy(*_TASK).agg(
        F.sum(length).alias("_hours"),
        F.sum(usage_hours("mean_cpu_usage_rate")).alias("cpu_hours_used"),
        F.sum(usage_hours("assigned_memory_usage")).alias("memory_hours_used"),
    )
    tasks = latest_task_attributes(task_events, *_REQUESTS).join(used, _TASK, "full")
    per_job = tasks.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.sum(F.col("_hours") * F.col(_REQUESTS[0])).alias("cpu_hours_requested"),
        F.sum("cpu_hours_used").alias("cpu_hours_used"),
        F.sum(F.col("_hours") * F.col(_REQUESTS[1])).alias("memory_hours_requested"),
        F.sum("memory_hours_used").alias("memory_hours_used"),
    )
    owners = job_events.groupBy("job_id").agg(latest("user_name", "timestamp", "event_type").alias("user_name"))
    amounts = ("cpu_hours_requested", "cpu_hours_used", "memory_hours_requested", "memory_hours_used")
    return owners.join(per_job, "job_id", "full").groupBy("user_name").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.coalesce(F.sum("task_count"), F.lit(0)).alias("task_count"),
        *[_zero(F.sum(c)).alias(c) for c in amounts],
    )


# Size of the quantile sketches: ranks are off by about a thousandth.
SKETCH_SIZE = 4096
DAY = 24 * HOUR


def daily_usage_sketches(job_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Quantile sketches of each program's peak CPU and memory per usage window, one row per day.

    A program is a ``logical_job_name``; a job counts for its latest one and
    jobs without one are left out. The rows can be stored day by day, and any
    set of them merged into the quantiles of a longer time or of several
    programs, without going back to the usage table. A day without values of
    a measure has a null sketch.
    """
    day = F.call_function("div", F.col("start_time"), F.lit(DAY)).alias("day")
    # Windows are sketched per job first, so only sketches are joined with the jobs' names.
    per_job = task_usage.distinct().groupBy("job_id", day).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count("maximum_cpu_usage").alias("_cpus"),
        F.count("maximum_memory_usage").alias("_memories"),
        F.kll_sketch_agg_double("maximum_cpu_usage", SKETCH_SIZE).alias("_cpu"),
        F.kll_sketch_agg_double("maximum_memory_usage", SKETCH_SIZE).alias("_memory"),
    )
    programs = job_programs(job_events)
    filled = per_job.join(programs, "job_id").select(
        "logical_job_name",
        "day",
        "windows",
        F.when(F.col("_cpus") > 0, F.col("_cpu")).alias("_cpu"),
        F.when(F.col("_memories") > 0, F.col("_memory")).alias("_memory"),
    )
    return merged_sketches(filled, "_cpu", "_memory", "logical_job_name", "day")


def merged_sketches(sketches: DataFrame, cpu: str, memory: str, *key: str) -> DataFrame:
    """One row per ``key`` with its windows and its sketches merged into ``cpu_sketch`` and ``memory_sketch``."""
    merged = sketches.groupBy(*key).agg(
        F.sum("windows").alias("windows"),
        *[F.count(c).alias(f"_n{i}") for i, c in enumerate((cpu, memory))],
        *[F.kll_merge_agg_double(c, SKETCH_SIZE).alias(f"_s{i}") for i, c in enumerate((cpu, memory))],
    )
    return merged.select(
        *key, "windows", *[F.when(F.col(f"_n{i}") > 0, F.col(f"_s{i}")).alias(f"{n}_sketch") for i, n in enumerate(("cpu", "memory"))]
    )


def job_programs(job_events: DataFrame) -> DataFrame:
    """``job_id`` and its latest ``logical_job_name``, for jobs that have one."""
    name = latest("logical_job_name", "timestamp", "event_type").alias("logical_job_name")
    return job_events.groupBy("job_id").agg(name).where("logical_job_name is not null")


def request_recommendations(
    job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame, covered: float = 0.99
) -> DataFrame:
    """Per recurring program: the CPU and memory that cover a share of its usage windows, beside its requests.

    ``needed_cpu`` and ``needed_memory`` are values that ``covered`` of the
    windows' peaks do not exceed, give or take a few thousandths of the
    windows. ``requested_*`` are means over the program's tasks with usage of
    their latest requests. Programs without usage have no row.
    """
    sketches = merged_sketches(
        daily_usage_sketches(job_events, task_usage), "cpu_sketch", "memory_sketch", "logical_job_name"
    )
    tasks = task_usage.select(*_TASK).distinct().join(latest_task_attributes(task_events, *_REQUESTS), _TASK, "left")
    per_job = tasks.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("_tasks"),
        *[f(c).alias(f"_{n}_{c}") for c in _REQUESTS for n, f in (("sum", F.sum), ("n", F.count))],
    )
    requested = per_job.join(job_programs(job_events), "job_id").groupBy("logical_job_name").agg(
        F.sum("_tasks").alias("task_count"),
        *[F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}")).alias(c) for c in _REQUESTS],
    )
    return requested.join(sketches, "logical_job_name").select(
        "logical_job_name",
        "task_count",
        F.col(_REQUESTS[0]).alias("requested_cpu"),
        F.kll_sketch_get_quantile_double("cpu_sketch", F.lit(covered)).alias("needed_cpu"),
        F.col(_REQUESTS[1]).alias("requested_memory"),
        F.kll_sketch_get_quantile_double("memory_sketch", F.lit(covered)).alias("needed_memory"),
    )


def _latest_sql(table: str, key: str, value: str) -> str:
    return f"""(SELECT {key}, {value} FROM (
  SELECT {key}, {value}, row_number() OVER (PARTITION BY {key}
    ORDER BY timestamp DESC NULLS LAST, event_type DESC NULLS LAST, {value} DESC) AS r
  FROM {table} WHERE {value} IS NOT NULL) WHERE r = 1)"""


_REQUESTS_SQL = f"""
tasks AS (SELECT DISTINCT job_id, task_index FROM task_events),
rc AS {_latest_sql("task_events", "job_id, task_index", "resource_request_cpu_cores")},
rm AS {_latest_sql("task_events", "job_id, task_index", "resource_request_ram")},
requests AS (SELECT job_id, task_index, resource_request_cpu_cores AS rcpu, resource_request_ram AS rram
             FROM tasks LEFT JOIN rc USING (job_id, task_index) LEFT JOIN rm USING (job_id, task_index))
"""

CLUSTER_UTILIZATION_BY_HOUR_SQL = f"""
WITH {_REQUESTS_SQL}, hours AS (SELECT range * 3600000000 AS h FROM range(696)),
usage AS (SELECT DISTINCT * FROM task_usage WHERE end_time > start_time),
used AS (
  SELECT h, sum(s * coalesce(rcpu, 0)) AS rc, sum(s * coalesce(mean_cpu_usage_rate, 0)) AS uc,
         sum(s * coalesce(rram, 0)) AS rm, sum(s * coalesce(assigned_memory_usage, 0)) AS um
  FROM (SELECT h, u.*, (least(end_time, h + 3600000000) - greatest(start_time, h)) / 3600000000.0 AS s
        FROM hours JOIN usage u ON start_time < h + 3600000000 AND end_time > h)
  LEFT JOIN requests USING (job_id, task_index) GROUP BY h
), times AS (
  SELECT machine_id, timestamp AS t, lead(timestamp) OVER (PARTITION BY machine_id ORDER BY timestamp) AS until
  FROM (SELECT DISTINCT machine_id, timestamp FROM machine_events)
), states AS (
  SELECT machine_id, t, coalesce(until, 9223372036854775807) AS until,
    (SELECT arg_max(event_type, (timestamp, event_type)) FROM machine_events m
     WHERE m.machine_id = times.machine_id AND m.timestamp <= t AND event_type IN (0, 1)) AS service,
    (SELECT arg_max(cpu, (timestamp, event_type, cpu)) FROM machine_events m
     WHERE m.machine_id = times.machine_id AND m.timestamp <= t AND cpu IS NOT NULL) AS cpu,
    (SELECT arg_max(memory, (timestamp, event_type, memory)) FROM machine_events m
     WHERE m.machine_id = times.machine_id AND m.timestamp <= t AND memory IS NOT NULL) AS memory
  FROM times
), capacity AS (
  SELECT h, sum(s * coalesce(cpu, 0)) AS cpu, sum(s * coalesce(memory, 0)) AS memory
  FROM (SELECT h, cpu, memory, (least(until, h + 3600000000) - greatest(t, h)) / 3600000000.0 AS s
        FROM hours JOIN states ON t < h + 3600000000 AND until > h AND service = 0) GROUP BY h
)
SELECT h AS hour_start, coalesce(c.cpu, 0) AS cpu_capacity, coalesce(rc, 0) AS cpu_requested, coalesce(uc, 0) AS cpu_used,
       coalesce(c.memory, 0) AS memory_capacity, coalesce(rm, 0) AS memory_requested, coalesce(um, 0) AS memory_used
FROM hours LEFT JOIN capacity c USING (h) LEFT JOIN used USING (h)
"""

USER_RESOURCE_ACCOUNTS_SQL = f"""
WITH {_REQUESTS_SQL}, owners AS {_latest_sql("job_events", "job_id", "user_name")},
jobs AS (SELECT job_id FROM job_events UNION SELECT job_id FROM task_events UNION SELECT job_id FROM task_usage),
usage AS (
  SELECT job_id, task_index, greatest(end_time - start_time, 0) / 3600000000.0 AS hours,
         mean_cpu_usage_rate AS cpu, assigned_memory_usage AS memory FROM (SELECT DISTINCT * FROM task_usage)
), sums AS (
  SELECT job_id, sum(hours * rcpu) AS rc, sum(hours * cpu) AS uc, sum(hours * rram) AS rm, sum(hours * memory) AS um
  FROM usage LEFT JOIN requests USING (job_id, task_index) GROUP BY job_id
), counts AS (
  SELECT job_id, count(*) AS n FROM (
    SELECT job_id, task_index FROM task_events UNION SELECT job_id, task_index FROM task_usage) GROUP BY job_id
)
SELECT user_name, count(*) AS job_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS task_count,
       coalesce(sum(rc), 0) AS cpu_hours_requested, coalesce(sum(uc), 0) AS cpu_hours_used,
       coalesce(sum(rm), 0) AS memory_hours_requested, coalesce(sum(um), 0) AS memory_hours_used
FROM jobs LEFT JOIN owners USING (job_id) LEFT JOIN sums USING (job_id) LEFT JOIN counts USING (job_id)
GROUP BY user_name
"""
