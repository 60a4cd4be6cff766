"""Resource analyses: requests against use, use by priority, usage peaks around evictions.

The as-coded forms average or correlate over every pair of a task event and
a usage window of the same task; they are computed from per-task
sufficient statistics (``clusterlens.operators.pairs``), so the pairs are
never built. The corrected forms reduce each task to one row first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions import integer_ratio, pearson_pairs, safe_ratio
from clusterlens.operators.filters import PEAK_COLUMNS, REQUEST_COLUMNS, filter_event_type, with_all_requests
from clusterlens.operators.joins import interval_join, with_likely_keys
from clusterlens.operators.pairs import PairSeries, paired_correlations, paired_means
from clusterlens.plans.jobs import latest_task_attributes
from clusterlens.schemas import AFTER_WINDOW, EVICT

TASK = ["job_id", "task_index"]

# Request column, usage column and label of each correlated resource.
RESOURCE_SERIES = (
    PairSeries("cpu", "resource_request_cpu_cores", "mean_cpu_usage_rate"),
    PairSeries("ram", "resource_request_ram", "maximum_memory_usage"),
    PairSeries("disk", "resource_request_local_disk_space", "mean_local_disk_space_used"),
)

USAGE_BY_PRIORITY_COLUMNS = ("assigned_memory_usage", "mean_cpu_usage_rate", "mean_local_disk_space_used")


def request_usage_correlation(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Pearson correlation of request and use over all (task event, usage window) pairs.

    Only task events with all three requests present take part; each pair
    counts once, so tasks with many events or windows weigh more. One row
    per resource: ``cpu``, ``ram``, ``disk``.
    """
    events = with_all_requests(task_events).select(*TASK, *REQUEST_COLUMNS)
    usage = task_usage.select(*TASK, *[s.right for s in RESOURCE_SERIES])
    return paired_correlations(events, usage, TASK, list(RESOURCE_SERIES))


def usage_by_priority(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Mean assigned memory, CPU rate and disk use per priority over all event-window pairs."""
    events = task_events.select(*TASK, "priority")
    usage = task_usage.select(*TASK, *USAGE_BY_PRIORITY_COLUMNS)
    return paired_means(events, usage, TASK, ["priority"], list(USAGE_BY_PRIORITY_COLUMNS))


def _peak_matches(task_events: DataFrame, task_usage: DataFrame, time_as_text: bool) -> DataFrame:
    """Eviction-window matches with a weight, and the table-wide mean of each peak metric.

    Repeated evictions of a task at one time are counted once per time with
    a weight, which keeps repeats from multiplying the join. Most tasks are
    never evicted; their windows are left out before the join. The means are a
    one-row aggregate, broadcast to the matches.
    """
    evictions = (
        filter_event_type(task_events, EVICT)
        .groupBy(*TASK, "timestamp")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    usage = task_usage.select(*TASK, "start_time", "end_time", *PEAK_COLUMNS)
    usage = with_likely_keys(usage, evictions.select(*TASK), TASK)
    matched = interval_join(evictions, usage, TASK, as_text=time_as_text)
    matched = matched.select("_w", *PEAK_COLUMNS)
    means = task_usage.agg(*[F.avg(c).alias(f"_mean_{c}") for c in PEAK_COLUMNS])
    return matched.crossJoin(F.broadcast(means))


def _peak_counts(task_events: DataFrame, task_usage: DataFrame, time_as_text: bool) -> DataFrame:
    matched = _peak_matches(task_events, task_usage, time_as_text)
    aggs = [F.sum("_w").alias("_matches")]
    for c in PEAK_COLUMNS:
        aggs.append(F.sum(F.when(F.col(c) > F.col(f"_mean_{c}"), F.col("_w"))).alias(f"_above_{c}"))
    counts = matched.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("metric"),
            F.coalesce(F.col(f"_above_{c}"), F.lit(0)).cast("bigint").alias("above_mean"),
            F.coalesce(F.col("_matches"), F.lit(0)).cast("bigint").alias("matches"),
        )
        for c in PEAK_COLUMNS
    ]
    return counts.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def eviction_resource_peaks(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per peak metric: eviction-window matches, those above the metric's mean, and their integer ratio.

    Times compare as decimal text, character by character, as an untyped
    reading of the raw files compares them; the ratio is integer division,
    so it is 0 unless every match is above the mean.
    """
    counts = _peak_counts(task_events, task_usage, time_as_text=True)
    return counts.withColumn("ratio", integer_ratio("above_mean", "matches"))


def eviction_resource_peaks_corrected(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per peak metric: the share of eviction-time usage windows above the metric's mean.

    Times compare as numbers and the share is a fraction. Peaks are each
    task's own; see ``machine_peak_eviction_correlation`` for machine-wide
    peaks.
    """
    counts = _peak_counts(task_events, task_usage, time_as_text=False)
    return counts.withColumn("ratio", safe_ratio("above_mean", "matches"))


def task_usage_summary(task_usage: DataFrame) -> DataFrame:
    """Per task: mean CPU rate, maximum memory and mean local disk over its usage windows."""
    return (
        task_usage.where(F.col("job_id").isNotNull() & F.col("task_index").isNotNull())
        .groupBy(*TASK)
        .agg(
            F.avg("mean_cpu_usage_rate").alias("use_cpu"),
            F.max("maximum_memory_usage").alias("use_ram"),
            F.avg("mean_local_disk_space_used").alias("use_disk"),
        )
    )


def request_usage_per_task(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per task: latest requests beside measured use, for tasks with all three requests and usage."""
    requests = latest_task_attributes(task_events, *REQUEST_COLUMNS).where(
        F.col("resource_request_cpu_cores").isNotNull()
        & F.col("resource_request_ram").isNotNull()
        & F.col("resource_request_local_disk_space").isNotNull()
    )
    joined = requests.join(task_usage_summary(task_usage), TASK, "inner")
    return joined.select(
        *TASK,
        F.col("resource_request_cpu_cores").alias("req_cpu"),
        F.col("resource_request_ram").alias("req_ram"),
        F.col("resource_request_local_disk_space").alias("req_disk"),
        "use_cpu",
        "use_ram",
        "use_disk",
    )


def request_usage_correlation_corrected(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Correlation across tasks of each task's latest request and its measured use."""
    per_task = request_usage_per_task(task_events, task_usage)
    specs = (("cpu", "req_cpu", "use_cpu"), ("ram", "req_ram", "use_ram"), ("disk", "req_disk", "use_disk"))
    aggs = []
    for name, req, use in specs:
        aggs += [pearson_pairs(req, use).alias(f"_r_{name}"), F.count(use).alias(f"_n_{name}")]
    stats = per_task.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("resource"),
            F.col(f"_r_{name}").alias("correlation"),
            F.col(f"_n_{name}").alias("task_count"),
        )
        for name, _, _ in specs
    ]
    return stats.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _tasks_with_priority(task_events: DataFrame) -> DataFrame:
    return latest_task_attributes(task_events, "priority").where(F.col("priority").isNotNull())


def usage_by_priority_corrected(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Mean per-task resource use per latest priority, each task weighing the same."""
    per_task = (
        task_usage.where(F.col("job_id").isNotNull() & F.col("task_index").isNotNull())
        .groupBy(*TASK)
        .agg(*[F.avg(c).alias(c) for c in USAGE_BY_PRIORITY_COLUMNS])
    )
    joined = _tasks_with_priority(task_events).join(per_task, TASK, "inner")
    return joined.groupBy("priority").agg(
        F.count(F.lit(1)).alias("task_count"), *[F.avg(c).alias(c) for c in USAGE_BY_PRIORITY_COLUMNS]
    )


def usage_quantiles_by_priority(
    task_events: DataFrame, task_usage: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of window CPU rate per latest task priority.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    each partition ships one summary per priority; the rank error is about
    ``1 / accuracy`` of the group size.
    """
    usage = task_usage.where(F.col("mean_cpu_usage_rate").isNotNull()).select(*TASK, "mean_cpu_usage_rate")
    joined = _tasks_with_priority(task_events).join(usage, TASK, "inner")
    q = F.percentile_approx("mean_cpu_usage_rate", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("priority").agg(F.count(F.lit(1)).alias("window_count"), q.alias("_q")).select(
        "priority",
        "window_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# Width of the time slots in which machine-wide load is measured: 5 minutes,
# the trace's usage measurement period.
SLOT_MICROS = 300_000_000

MACHINE_LOAD_METRICS = (("cpu", "mean_cpu_usage_rate"), ("memory", "assigned_memory_usage"))


def machine_peak_eviction_correlation(
    task_events: DataFrame, task_usage: DataFrame, slot: int = SLOT_MICROS
) -> DataFrame:
    """Do machine-wide usage peaks coincide with evictions on that machine?

    Machine load per slot is the mean over the slot of the CPU rate (and
    assigned memory) in use: every task window counts for the part of the slot
    that it covers, so a task restarted within a slot is not counted twice. A
    slot is a peak when its load exceeds the machine's mean slot load by more
    than one standard deviation. An eviction ends the load of its own task, so
    each is set against the slot before its own, the last full one before it.

    One row per metric: machine slots, peak slots, evictions after peak and
    other slots, evictions per slot in each, and the correlation across machine
    slots between load and the number of evictions that follow.

    Evictions in the trace's first slot have none before them and are left out.
    Slots that an eviction follows count as idle if no window covers them. A
    slot whose windows carry no value of a metric is left out of that metric's
    counts, rates and correlation. Loads and evictions of a slot come from one
    aggregation over both tables, so slots are never joined with each other;
    the thresholds are one row per machine, joined back to the slots, so no
    machine's slots are sorted together.
    """
    first, last = F.floor(F.col("start_time") / F.lit(slot)), F.floor((F.col("end_time") - 1) / F.lit(slot))
    placed = task_usage.where("machine_id is not null and end_time > start_time").select(
        "machine_id", "start_time", "end_time", *[c for _, c in MACHINE_LOAD_METRICS], F.explode(F.sequence(first, last)).alias("slot")
    )
    begin = F.col("slot") * F.lit(slot)
    share = (F.least("end_time", begin + slot) - F.greatest("start_time", begin)) / F.lit(slot)
    load = placed.select("machine_id", "slot", *[(F.col(c) * share).alias(f"load_{name}") for name, c in MACHINE_LOAD_METRICS])
    evictions = (
        filter_event_type(task_events, EVICT)
        .where(F.col("machine_id").isNotNull() & F.col("timestamp").between(slot, AFTER_WINDOW - 1))
        .select("machine_id", (F.floor(F.col("timestamp") / F.lit(slot)) - 1).alias("slot"), F.lit(True).alias("evicted"))
    )
    totals = load.unionByName(evictions, allowMissingColumns=True).groupBy("machine_id", "slot").agg(
        *[F.sum(f"load_{name}").alias(f"load_{name}") for name, _ in MACHINE_LOAD_METRICS],
        F.count("evicted").alias("evictions"),
        F.count(F.lit(1)).alias("_rows"),
    )
    idle = F.col("_rows") == F.col("evictions")
    slots = totals.select(
        "machine_id",
        "slot",
        *[F.when(idle, 0.0).otherwise(F.col(f"load_{name}")).alias(f"load_{name}") for name, _ in MACHINE_LOAD_METRICS],
        "evictions",
    )
    # Each machine's peak threshold: mean slot load plus one standard deviation.
    # One row per machine, joined back by machine; no window sorts the slots.
    thresholds = slots.groupBy("machine_id").agg(
        *[
            (F.avg(f"load_{name}") + F.coalesce(F.stddev_pop(f"load_{name}"), F.lit(0.0))).alias(f"_t_{name}")
            for name, _ in MACHINE_LOAD_METRICS
        ]
    )
    rows = []
    cols = [(F.col(f"load_{name}") > F.col(f"_t_{name}")).alias(f"peak_{name}") for name, _ in MACHINE_LOAD_METRICS]
    flagged = slots.join(thresholds, "machine_id").select(*slots.columns, *cols)
    aggs = []
    for name, _ in MACHINE_LOAD_METRICS:
        peak = F.coalesce(F.col(f"peak_{name}"), F.lit(False))
        aggs += [
            F.count(F.col(f"load_{name}")).alias(f"slots_{name}"),
            F.count_if(peak).alias(f"peaks_{name}"),
            F.sum(F.when(peak, F.col("evictions")).otherwise(0)).alias(f"pe_{name}"),
            F.sum(F.when(F.col(f"load_{name}").isNotNull() & ~peak, F.col("evictions")).otherwise(0)).alias(
                f"oe_{name}"
            ),
            pearson_pairs(F.col(f"load_{name}"), F.col("evictions").cast("double")).alias(f"r_{name}"),
        ]
    stats = flagged.agg(*aggs)
    for name, _ in MACHINE_LOAD_METRICS:
        slots_n, peaks_n = F.col(f"slots_{name}"), F.col(f"peaks_{name}")
        rows.append(
            F.struct(
                F.lit(name).alias("metric"),
                slots_n.alias("machine_slots"),
                peaks_n.alias("peak_slots"),
                F.col(f"pe_{name}").cast("bigint").alias("peak_evictions"),
                F.col(f"oe_{name}").cast("bigint").alias("off_peak_evictions"),
                safe_ratio(F.col(f"pe_{name}"), peaks_n).alias("peak_eviction_rate"),
                safe_ratio(F.col(f"oe_{name}"), slots_n - peaks_n).alias("off_peak_eviction_rate"),
                F.col(f"r_{name}").alias("load_eviction_correlation"),
            )
        )
    return stats.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


REQUEST_USAGE_CORRELATION_SQL = """
WITH p AS (
  SELECT e.resource_request_cpu_cores AS rc, e.resource_request_ram AS rr,
         e.resource_request_local_disk_space AS rd,
         u.mean_cpu_usage_rate AS uc, u.maximum_memory_usage AS ur, u.mean_local_disk_space_used AS ud
  FROM task_events e JOIN task_usage u ON e.job_id = u.job_id AND e.task_index = u.task_index
  WHERE e.resource_request_cpu_cores IS NOT NULL AND e.resource_request_ram IS NOT NULL
    AND e.resource_request_local_disk_space IS NOT NULL
)
SELECT 'cpu' AS resource,
       CASE WHEN count(uc) >= 2 AND min(CASE WHEN uc IS NOT NULL THEN rc END)
                 < max(CASE WHEN uc IS NOT NULL THEN rc END) AND min(uc) < max(uc)
            THEN corr(uc, rc) END AS correlation, count(uc) AS pair_count FROM p
UNION ALL
SELECT 'ram',
       CASE WHEN count(ur) >= 2 AND min(CASE WHEN ur IS NOT NULL THEN rr END)
                 < max(CASE WHEN ur IS NOT NULL THEN rr END) AND min(ur) < max(ur)
            THEN corr(ur, rr) END, count(ur) FROM p
UNION ALL
SELECT 'disk',
       CASE WHEN count(ud) >= 2 AND min(CASE WHEN ud IS NOT NULL THEN rd END)
                 < max(CASE WHEN ud IS NOT NULL THEN rd END) AND min(ud) < max(ud)
            THEN corr(ud, rd) END, count(ud) FROM p
"""

USAGE_BY_PRIORITY_SQL = """
SELECT e.priority, avg(u.assigned_memory_usage) AS assigned_memory_usage,
       avg(u.mean_cpu_usage_rate) AS mean_cpu_usage_rate,
       avg(u.mean_local_disk_space_used) AS mean_local_disk_space_used
FROM task_events e JOIN task_usage u ON e.job_id = u.job_id AND e.task_index = u.task_index
GROUP BY e.priority
"""


def _peaks_sql(time_as_text: bool, ratio: str) -> str:
    t, s, e = ("e.timestamp", "u.start_time", "u.end_time")
    if time_as_text:
        t, s, e = (f"CAST({x} AS VARCHAR)" for x in (t, s, e))
    return f"""
WITH m AS (SELECT avg(maximum_memory_usage) AS mm, avg(maximum_cpu_usage) AS mc,
                  avg(maximum_disk_io_time) AS md FROM task_usage),
x AS (
  SELECT u.maximum_memory_usage AS vm, u.maximum_cpu_usage AS vc, u.maximum_disk_io_time AS vd
  FROM task_events e JOIN task_usage u ON e.job_id = u.job_id AND e.task_index = u.task_index
  WHERE e.event_type = 2 AND {s} <= {t} AND {t} <= {e}
), c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE vm > m.mm) AS am,
         count(*) FILTER (WHERE vc > m.mc) AS ac, count(*) FILTER (WHERE vd > m.md) AS ad
  FROM x CROSS JOIN m
)
SELECT 'maximum_memory_usage' AS metric, am AS above_mean, n AS matches, {ratio.format(a="am")} AS ratio FROM c
UNION ALL SELECT 'maximum_cpu_usage', ac, n, {ratio.format(a="ac")} FROM c
UNION ALL SELECT 'maximum_disk_io_time', ad, n, {ratio.format(a="ad")} FROM c
"""


EVICTION_RESOURCE_PEAKS_SQL = _peaks_sql(True, "CASE WHEN n > 0 THEN {a} // n END")

EVICTION_RESOURCE_PEAKS_CORRECTED_SQL = _peaks_sql(False, "CASE WHEN n > 0 THEN {a} / n END")

_LATEST_REQ_SQL = """(
  SELECT job_id, task_index, {v} FROM (
    SELECT job_id, task_index, {v}, row_number() OVER (PARTITION BY job_id, task_index
      ORDER BY timestamp DESC NULLS LAST, event_type DESC NULLS LAST, {v} DESC) AS r
    FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND {v} IS NOT NULL)
  WHERE r = 1)"""

REQUEST_USAGE_PER_TASK_SQL = f"""
WITH rc AS {_LATEST_REQ_SQL.format(v="resource_request_cpu_cores")},
     rr AS {_LATEST_REQ_SQL.format(v="resource_request_ram")},
     rd AS {_LATEST_REQ_SQL.format(v="resource_request_local_disk_space")},
     u AS (SELECT job_id, task_index, avg(mean_cpu_usage_rate) AS use_cpu,
                  max(maximum_memory_usage) AS use_ram, avg(mean_local_disk_space_used) AS use_disk
           FROM task_usage GROUP BY job_id, task_index)
SELECT job_id, task_index, rc.resource_request_cpu_cores AS req_cpu, rr.resource_request_ram AS req_ram,
       rd.resource_request_local_disk_space AS req_disk, u.use_cpu, u.use_ram, u.use_disk
FROM rc JOIN rr USING (job_id, task_index) JOIN rd USING (job_id, task_index)
        JOIN u USING (job_id, task_index)
"""


def _corr_sql(name: str, x: str, y: str) -> str:
    return f"""SELECT '{name}' AS resource,
       CASE WHEN count({y}) >= 2 AND min(CASE WHEN {y} IS NOT NULL THEN {x} END)
                 < max(CASE WHEN {y} IS NOT NULL THEN {x} END) AND min({y}) < max({y})
            THEN corr({y}, {x}) END AS correlation, count({y}) AS task_count FROM t"""


REQUEST_USAGE_CORRELATION_CORRECTED_SQL = f"""
WITH t AS ({REQUEST_USAGE_PER_TASK_SQL})
{_corr_sql("cpu", "req_cpu", "use_cpu")}
UNION ALL {_corr_sql("ram", "req_ram", "use_ram")}
UNION ALL {_corr_sql("disk", "req_disk", "use_disk")}
"""

USAGE_BY_PRIORITY_CORRECTED_SQL = f"""
WITH tp AS {_LATEST_REQ_SQL.format(v="priority")},
u AS (SELECT job_id, task_index, avg(assigned_memory_usage) AS a, avg(mean_cpu_usage_rate) AS c,
             avg(mean_local_disk_space_used) AS d FROM task_usage GROUP BY job_id, task_index)
SELECT tp.priority, count(*) AS task_count, avg(a) AS assigned_memory_usage, avg(c) AS mean_cpu_usage_rate,
       avg(d) AS mean_local_disk_space_used
FROM tp JOIN u USING (job_id, task_index) GROUP BY tp.priority
"""
