"""Task runs: each stretch from a task's scheduling to its end, and what follows from them.

A task may run many times. A run starts at a SCHEDULE event and ends with the
first EVICT, FAIL, FINISH, KILL or LOST event before the task is scheduled
again. Starts are found by carrying each task's last SCHEDULE time forward to
its later events (``clusterlens.operators.running``), so runs that stay open
for days are matched across time buckets and no task is sorted in one piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions import safe_ratio
from clusterlens.operators.joins import text_order_bucket
from clusterlens.operators.running import known, running
from clusterlens.plans.jobs import latest_task_attributes
from clusterlens.schemas import AFTER_WINDOW, EVICT, LOST, SCHEDULE, TASK_KEY, TRACE_WINDOW_MICROS

_TASK = list(TASK_KEY)
HOUR_MICROS = 3_600_000_000.0


def task_runs(task_events: DataFrame) -> DataFrame:
    """Every run of every task: where it ran, when it started and ended, and how.

    One row per task and distinct SCHEDULE time. ``machine_id`` is the greatest
    one that the SCHEDULE rows of that time name. ``run_end`` and ``end_type``
    are null for a run whose end is not recorded; ``duration`` is also null if
    either time only says "before" or "after the trace". Repeated rows and row
    order make no difference. Rows without a task or time are left out.
    """
    start, ending = F.col("event_type") == SCHEDULE, F.col("event_type").between(EVICT, LOST)
    events = task_events.where(start | ending).select(*_TASK, "timestamp", "event_type", "machine_id")
    placed = known(events, _TASK, "timestamp", {"run_start": F.when(start, F.col("timestamp"))})
    end = F.min(F.when(ending, F.struct("timestamp", "event_type")))
    runs = placed.where("run_start is not null").groupBy(*_TASK, "run_start").agg(
        F.max(F.when(start, F.col("machine_id"))).alias("machine_id"), end.alias("_end")
    )
    outside = [0, AFTER_WINDOW]
    timed = ~F.col("run_start").isin(outside) & ~F.col("_end.timestamp").isin(outside)
    return runs.select(
        *_TASK,
        "run_start",
        "machine_id",
        F.col("_end.timestamp").alias("run_end"),
        F.col("_end.event_type").alias("end_type"),
        F.when(timed, F.col("_end.timestamp") - F.col("run_start")).alias("duration"),
    )


def _with_next_start(runs: DataFrame) -> DataFrame:
    """Append ``next_start``, when the task is scheduled again (null if never)."""
    return known(runs, _TASK, "run_start", {"next_start": F.col("run_start")}, following=True, own=False)


def machine_peak_tasks(task_events: DataFrame) -> DataFrame:
    """Per machine: the most task runs at one time, when it first had them, and its runs in all.

    A run occupies its machine from its start up to, but not including, its
    end; without one, up to the task's next start, else for good. So a task
    that ends as another starts does not overlap it, and a run that ends as it
    starts counts nowhere. Machines without an occupying run have no row.

    The number of tasks is a running sum of starts and ends. Changes at one
    time are added up before any sorting, and each machine's sum is carried
    from hour to hour, so a busy machine spreads over many tasks.
    """
    runs = _with_next_start(task_runs(task_events)).withColumn("_stop", F.coalesce("run_end", "next_start"))
    occupying = runs.where(
        F.col("machine_id").isNotNull()
        & (F.col("run_start") < F.lit(AFTER_WINDOW))
        & (F.col("_stop").isNull() | (F.col("_stop") > F.col("run_start")))
    )
    changes = occupying.select(
        "machine_id",
        F.inline(
            F.array(
                F.struct(F.col("run_start").alias("time"), F.lit(1).alias("change"), F.lit(1).alias("started")),
                F.struct(F.col("_stop").alias("time"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
            )
        ),
    ).where("time is not null")
    per_time = changes.groupBy("machine_id", "time").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started")
    )
    levels = running(per_time, ["machine_id"], "time", "sum", {"tasks": F.col("change")})
    best = F.max(F.struct(F.col("tasks"), (-F.col("time")).alias("earliest")))
    peaks = levels.groupBy("machine_id").agg(best.alias("_peak"), F.sum("started").alias("run_count"))
    return peaks.select(
        "machine_id",
        F.col("_peak.tasks").alias("peak_tasks"),
        (-F.col("_peak.earliest")).alias("peak_start"),
        "run_count",
    )


def _magnitude(length: str):
    """A bucket that grows with a non-negative integer: its number of digits, then its first three."""
    digits = F.length(F.col(length).cast("string"))
    return digits * 1000 + text_order_bucket(3)(F.col(length))


def run_survival_by_priority(task_events: DataFrame, window: int = TRACE_WINDOW_MICROS) -> DataFrame:
    """Kaplan-Meier curves: the chance that a run is still going after a given time, per task priority.

    A run is observed from its start until it ends, its task is scheduled
    again, or the trace closes; only the first of these is an end, the others
    leave the true length unknown but still tell that the run lasted that
    long. Runs that began before the trace are left out, as their age is
    unknown. One row per latest task priority (null is a group) and observed
    length at which a run ended: ``at_risk`` runs were observed for at least
    that long, ``ended`` of them ended then, and ``survival`` is the product of
    ``1 - ended / at_risk`` so far.

    A priority may hold most of all runs, so its lengths are counted first and
    then cut into buckets by order of magnitude for the running totals.
    """
    runs = _with_next_start(task_runs(task_events)).where((F.col("run_start") > 0) & (F.col("run_start") < window))
    stop = F.least("run_end", "next_start", F.lit(window))
    observed = runs.select(
        *_TASK, (stop - F.col("run_start")).alias("run_length"), F.coalesce(F.col("run_end") == stop, F.lit(False)).alias("_ended")
    )
    with_priority = observed.join(latest_task_attributes(task_events, "priority"), _TASK, "left")
    # The running totals leave out null keys, so "no priority" is a flag beside a plain number.
    counts = with_priority.groupBy(
        F.col("priority").isNull().alias("_none"), F.coalesce("priority", F.lit(0)).alias("_p"), "run_length"
    ).agg(F.count(F.lit(1)).alias("_n"), F.count_if("_ended").alias("ended"))
    key, bucket = ["_none", "_p"], _magnitude("run_length")
    at_risk = running(counts, key, "run_length", "sum", {"at_risk": F.col("_n")}, bucket, descending=True)
    factor = 1 - F.col("ended") / F.col("at_risk")
    curve = running(at_risk.where("ended > 0"), key, "run_length", "product", {"survival": factor}, bucket)
    return curve.select(
        F.when(~F.col("_none"), F.col("_p")).alias("priority"), "run_length", "at_risk", "ended", "survival"
    )


def usage_hours(column: str):
    """A usage rate times its window's length in hours; null measures and empty windows give 0."""
    length = F.greatest(F.col("end_time") - F.col("start_time"), F.lit(0)) / F.lit(HOUR_MICROS)
    return F.coalesce(F.col(column) * length, F.lit(0.0))


def lost_work_by_priority(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """CPU and memory time per latest task priority and the way the run that used it ended.

    Every usage window counts for the next ending of its task at or after the
    window's end; ``end_type`` is null where none is recorded. Exact repeated
    rows count once. ``cpu_share`` is the part of the priority's CPU time.

    Windows and endings of a task are laid on one time line and each window
    looks ahead to the next ending, so windows never pair up with endings.
    """
    ending = F.col("event_type").between(EVICT, LOST)
    ends = task_events.where(ending).select(
        *_TASK, F.col("timestamp").alias("time"), "event_type", F.lit(None).cast("double").alias("cpu"), F.lit(None).cast("double").alias("memory")
    )
    windows = task_usage.distinct().where("end_time > start_time").select(
        *_TASK,
        F.col("end_time").alias("time"),
        F.lit(None).cast("int").alias("event_type"),
        usage_hours("mean_cpu_usage_rate").alias("cpu"),
        usage_hours("assigned_memory_usage").alias("memory"),
    )
    ahead = known(ends.unionByName(windows), _TASK, "time", {"end_type": F.col("event_type")}, following=True)
    sums = [F.sum("cpu").alias("cpu"), F.sum("memory").alias("memory")]
    per_task = ahead.where("cpu is not null").groupBy(*_TASK, "end_type").agg(*sums)
    with_priority = per_task.join(latest_task_attributes(task_events, "priority"), _TASK, "left")
    per_end = with_priority.groupBy("priority", "end_type").agg(*sums)
    # One row per way to end: a priority becomes one row and unfolds again.
    whole = per_end.groupBy("priority").agg(
        F.sum("cpu").alias("_all"), F.collect_list(F.struct("end_type", "cpu", "memory")).alias("_ends")
    )
    return whole.select("priority", "_all", F.inline("_ends")).select(
        "priority",
        "end_type",
        F.col("cpu").alias("cpu_hours"),
        F.col("memory").alias("memory_hours"),
        safe_ratio("cpu", "_all").alias("cpu_share"),
    )


TASK_RUNS_SQL = """
WITH starts AS (
  SELECT job_id, task_index, timestamp AS run_start, max(machine_id) AS machine_id,
         lead(timestamp) OVER (PARTITION BY job_id, task_index ORDER BY timestamp) AS next_start
  FROM task_events
  WHERE event_type = 1 AND job_id IS NOT NULL AND task_index IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY job_id, task_index, timestamp
), ends AS (
  SELECT s.job_id, s.task_index, s.run_start, e.timestamp AS run_end, e.event_type AS end_type,
         row_number() OVER (PARTITION BY s.job_id, s.task_index, s.run_start
                            ORDER BY e.timestamp, e.event_type) AS r
  FROM starts s JOIN task_events e ON s.job_id = e.job_id AND s.task_index = e.task_index
   AND e.event_type BETWEEN 2 AND 6 AND e.timestamp >= s.run_start
   AND (s.next_start IS NULL OR e.timestamp < s.next_start)
)
SELECT s.job_id, s.task_index, s.run_start, s.machine_id, e.run_end, e.end_type,
       CASE WHEN s.run_start NOT IN (0, 9223372036854775807) AND e.run_end NOT IN (0, 9223372036854775807)
            THEN e.run_end - s.run_start END AS duration
FROM starts s LEFT JOIN ends e
  ON s.job_id = e.job_id AND s.task_index = e.task_index AND s.run_start = e.run_start AND e.r = 1
"""

_RUNS_WITH_NEXT_SQL = f"""
runs AS (SELECT *, lead(run_start) OVER (PARTITION BY job_id, task_index ORDER BY run_start) AS next_start
         FROM ({TASK_RUNS_SQL}))"""

MACHINE_PEAK_TASKS_SQL = f"""
WITH {_RUNS_WITH_NEXT_SQL}, occupying AS (
  SELECT machine_id, run_start, coalesce(run_end, next_start) AS stop FROM runs
  WHERE machine_id IS NOT NULL AND run_start < 9223372036854775807
    AND (coalesce(run_end, next_start) IS NULL OR coalesce(run_end, next_start) > run_start)
), counted AS (
  SELECT a.machine_id, a.run_start, count(*) AS tasks
  FROM (SELECT DISTINCT machine_id, run_start FROM occupying) a JOIN occupying b
    ON a.machine_id = b.machine_id AND b.run_start <= a.run_start AND (b.stop IS NULL OR a.run_start < b.stop)
  GROUP BY a.machine_id, a.run_start
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY tasks DESC, run_start) AS r FROM counted
)
SELECT k.machine_id, k.tasks AS peak_tasks, k.run_start AS peak_start, n.run_count
FROM ranked k JOIN (SELECT machine_id, count(*) AS run_count FROM occupying GROUP BY machine_id) n USING (machine_id)
WHERE k.r = 1
"""

_PRIORITY_SQL = """
priorities AS (
  SELECT job_id, task_index, priority FROM (
    SELECT job_id, task_index, priority, row_number() OVER (PARTITION BY job_id, task_index
      ORDER BY timestamp DESC NULLS LAST, event_type DESC NULLS LAST, priority DESC) AS r
    FROM task_events WHERE priority IS NOT NULL) WHERE r = 1)"""

RUN_SURVIVAL_BY_PRIORITY_SQL = f"""
WITH {_RUNS_WITH_NEXT_SQL}, {_PRIORITY_SQL}, observed AS (
  SELECT p.priority, least(r.run_end, r.next_start, 2505600000000) - r.run_start AS run_length,
         coalesce(r.run_end = least(r.run_end, r.next_start, 2505600000000), false) AS has_end
  FROM runs r LEFT JOIN priorities p ON r.job_id = p.job_id AND r.task_index = p.task_index
  WHERE r.run_start > 0 AND r.run_start < 2505600000000
), counts AS (
  SELECT priority, run_length, count(*) AS n, count(*) FILTER (WHERE has_end) AS ended
  FROM observed GROUP BY priority, run_length
), risk AS (
  SELECT *, sum(n) OVER (PARTITION BY priority ORDER BY run_length DESC) AS at_risk FROM counts
)
SELECT priority, run_length, CAST(at_risk AS BIGINT) AS at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY priority ORDER BY run_length) AS survival
FROM risk WHERE ended > 0
"""

LOST_WORK_BY_PRIORITY_SQL = f"""
WITH {_PRIORITY_SQL}, windows AS (
  SELECT row_number() OVER () AS id, job_id, task_index, end_time,
         coalesce(mean_cpu_usage_rate, 0) * (end_time - start_time) / 3600000000.0 AS cpu,
         coalesce(assigned_memory_usage, 0) * (end_time - start_time) / 3600000000.0 AS memory
  FROM (SELECT DISTINCT * FROM task_usage) WHERE end_time > start_time
), ends AS (
  SELECT w.id, min_by(e.event_type, (e.timestamp, e.event_type)) AS end_type
  FROM windows w JOIN task_events e ON w.job_id = e.job_id AND w.task_index = e.task_index
   AND e.event_type BETWEEN 2 AND 6 AND e.timestamp >= w.end_time
  GROUP BY w.id
), sums AS (
  SELECT p.priority, e.end_type, sum(w.cpu) AS cpu_hours, sum(w.memory) AS memory_hours
  FROM windows w LEFT JOIN ends e ON w.id = e.id
  LEFT JOIN priorities p ON w.job_id = p.job_id AND w.task_index = p.task_index
  GROUP BY p.priority, e.end_type
)
SELECT *, cpu_hours / nullif(sum(cpu_hours) OVER (PARTITION BY priority), 0) AS cpu_share FROM sums
"""
