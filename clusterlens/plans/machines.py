"""Machine analyses: CPU capacity distribution and compute power lost to downtime.

Each question has two forms. The *as-coded* form gives the numbers of the
classic nine trace reports (``clusterlens.plans.report``), quirks included:
it counts events rather than machines, pairs events regardless of their type
and divides by a 29-day constant that wrapped around in 32-bit arithmetic.
The *corrected* form answers the question as asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions import floor_decimals, latest, safe_ratio
from clusterlens.operators.sequences import machine_outages, total_gap_per_key
from clusterlens.schemas import TRACE_WINDOW_MICROS, WRAPPED_WINDOW_MICROS


def cpu_distribution(machine_events: DataFrame) -> DataFrame:
    """Machine event rows per CPU capacity (every event counts; rows with a null cpu are dropped).

    Columns: cpu, event_count (rows with a non-null machine_id).
    """
    return (
        machine_events.where(F.col("cpu").isNotNull())
        .groupBy("cpu")
        .agg(F.count("machine_id").alias("event_count"))
    )


def lost_compute_power(machine_events: DataFrame, divisor: int = WRAPPED_WINDOW_MICROS) -> DataFrame:
    """Mean scaled downtime score over machines, floored to two decimals.

    Per machine, the first event is dropped, the rest are paired two by two
    in time order, and the summed gaps are integer-divided by ``divisor``;
    the score is the mean of those integers over all machines, machines
    without a pair included. The value is not multiplied by 100.
    """
    per_machine = total_gap_per_key(machine_events, divisor)
    mean = per_machine.agg(F.avg("scaled_gap").alias("_mean"))
    return mean.select(floor_decimals("_mean", 2).alias("lost_time_score"))


def latest_machine_cpu(machine_events: DataFrame) -> DataFrame:
    """Each non-null machine with its latest non-null cpu (null when it has none)."""
    return (
        machine_events.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(latest("cpu", "timestamp", "event_type").alias("cpu"))
    )


def cpu_distribution_corrected(machine_events: DataFrame) -> DataFrame:
    """Number of machines per CPU capacity, each machine once under its latest capacity."""
    return (
        latest_machine_cpu(machine_events)
        .where(F.col("cpu").isNotNull())
        .groupBy("cpu")
        .agg(F.count(F.lit(1)).alias("machine_count"))
    )


def lost_compute_power_corrected(machine_events: DataFrame, window: int = TRACE_WINDOW_MICROS) -> DataFrame:
    """Percentage of machine time, and of CPU-weighted machine time, lost to outages.

    An outage is a REMOVE directly followed by an ADD (UPDATE events
    ignored), with both times clamped into the trace window.
    ``lost_time_pct = 100 * downtime / (machines * window)`` over all
    machines; ``cpu_weighted_pct`` weights each machine's downtime and
    window by its latest cpu, over the machines that have one.
    """
    machines = latest_machine_cpu(machine_events)
    downtime = machine_outages(machine_events, window).groupBy("machine_id").agg(
        F.sum("downtime").alias("downtime")
    )
    joined = machines.join(downtime, "machine_id", "left")
    d = F.coalesce(F.col("downtime"), F.lit(0)).cast("double")
    c = F.col("cpu")
    totals = joined.agg(
        F.count(F.lit(1)).alias("machines"),
        F.sum(d).alias("downtime"),
        F.sum(F.when(c.isNotNull(), d * c)).alias("weighted_downtime"),
        F.sum(c).alias("cpu_total"),
    )
    w = float(window)
    return totals.select(
        safe_ratio(F.lit(100.0) * F.col("downtime"), F.col("machines") * F.lit(w)).alias("lost_time_pct"),
        safe_ratio(F.lit(100.0) * F.col("weighted_downtime"), F.col("cpu_total") * F.lit(w)).alias(
            "cpu_weighted_pct"
        ),
    )


CPU_DISTRIBUTION_SQL = """
SELECT cpu, count(machine_id) AS event_count FROM machine_events WHERE cpu IS NOT NULL GROUP BY cpu
"""

LOST_COMPUTE_POWER_SQL = """
WITH numbered AS (
  SELECT machine_id, timestamp,
         row_number() OVER w AS rn, lead(timestamp) OVER w AS next_timestamp
  FROM machine_events WHERE timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp ASC NULLS FIRST, event_type ASC NULLS FIRST)
), per_machine AS (
  SELECT machine_id,
         coalesce(sum(CASE WHEN rn % 2 = 0 THEN next_timestamp - timestamp END), 0) // 1634066432 AS s
  FROM numbered GROUP BY machine_id
)
SELECT floor(avg(s) * 100) / 100 AS lost_time_score FROM per_machine
"""

_LATEST_CPU_SQL = """
latest_cpu AS (
  SELECT machine_id, cpu FROM (
    SELECT machine_id, cpu, row_number() OVER (PARTITION BY machine_id
      ORDER BY timestamp DESC NULLS LAST, event_type DESC NULLS LAST, cpu DESC) AS r
    FROM machine_events WHERE machine_id IS NOT NULL AND cpu IS NOT NULL) WHERE r = 1
)"""

CPU_DISTRIBUTION_CORRECTED_SQL = f"""
WITH {_LATEST_CPU_SQL}
SELECT cpu, count(*) AS machine_count FROM latest_cpu GROUP BY cpu
"""

LOST_COMPUTE_POWER_CORRECTED_SQL = f"""
WITH {_LATEST_CPU_SQL},
seq AS (
  SELECT machine_id, timestamp, event_type,
         lead(event_type) OVER w AS next_type, lead(timestamp) OVER w AS next_timestamp
  FROM machine_events
  WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL AND event_type IS DISTINCT FROM 2
  WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp ASC NULLS FIRST, event_type ASC NULLS FIRST)
), outages AS (
  SELECT DISTINCT machine_id,
         least(greatest(timestamp, 0), 2505600000000) AS r,
         least(greatest(next_timestamp, 0), 2505600000000) AS a
  FROM seq WHERE event_type = 1 AND next_type = 0
), down AS (
  SELECT machine_id, sum(a - r) AS d FROM outages GROUP BY machine_id
), machines AS (
  SELECT DISTINCT machine_id FROM machine_events WHERE machine_id IS NOT NULL
), joined AS (
  SELECT m.machine_id, coalesce(d.d, 0)::DOUBLE AS d, c.cpu
  FROM machines m LEFT JOIN down d USING (machine_id) LEFT JOIN latest_cpu c USING (machine_id)
)
SELECT CASE WHEN count(*) > 0 THEN 100.0 * sum(d) / (count(*) * 2505600000000.0) END AS lost_time_pct,
       CASE WHEN sum(cpu) <> 0 THEN 100.0 * sum(CASE WHEN cpu IS NOT NULL THEN d * cpu END)
            / (sum(cpu) * 2505600000000.0) END AS cpu_weighted_pct
FROM joined
"""


def machine_downtime_by_platform(machine_events: DataFrame, window: int = TRACE_WINDOW_MICROS) -> DataFrame:
    """Per latest machine platform: machines, outages, downtime and the share of machine time lost.

    Outages are as in ``lost_compute_power_corrected`` (a REMOVE directly
    followed by an ADD, times clamped into the trace window); machines
    without a known platform form the null group.
    """
    machines = (
        machine_events.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(latest("platform", "timestamp", "event_type").alias("platform"))
    )
    outages = machine_outages(machine_events, window).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("outages"), F.sum("downtime").alias("downtime")
    )
    joined = machines.join(outages, "machine_id", "left")
    per_platform = joined.groupBy("platform").agg(
        F.count(F.lit(1)).alias("machine_count"),
        F.coalesce(F.sum("outages"), F.lit(0)).cast("bigint").alias("outage_count"),
        F.coalesce(F.sum("downtime"), F.lit(0)).cast("bigint").alias("downtime"),
    )
    return per_platform.withColumn(
        "lost_time_pct",
        safe_ratio(F.lit(100.0) * F.col("downtime"), F.col("machine_count") * F.lit(float(window))),
    )


MACHINE_DOWNTIME_BY_PLATFORM_SQL = """
WITH lp AS (
  SELECT machine_id, platform FROM (
    SELECT machine_id, platform, row_number() OVER (PARTITION BY machine_id
      ORDER BY timestamp DESC NULLS LAST, event_type DESC NULLS LAST, platform DESC) AS r
    FROM machine_events WHERE machine_id IS NOT NULL AND platform IS NOT NULL) WHERE r = 1
), seq AS (
  SELECT machine_id, timestamp, event_type,
         lead(event_type) OVER w AS next_type, lead(timestamp) OVER w AS next_timestamp
  FROM machine_events
  WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL AND event_type IS DISTINCT FROM 2
  WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp ASC NULLS FIRST, event_type ASC NULLS FIRST)
), outages AS (
  SELECT DISTINCT machine_id,
         least(greatest(timestamp, 0), 2505600000000) AS r,
         least(greatest(next_timestamp, 0), 2505600000000) AS a
  FROM seq WHERE event_type = 1 AND next_type = 0
), down AS (
  SELECT machine_id, count(*) AS n, sum(a - r) AS d FROM outages GROUP BY machine_id
), machines AS (
  SELECT DISTINCT machine_id FROM machine_events WHERE machine_id IS NOT NULL
)
SELECT lp.platform, count(*) AS machine_count, coalesce(sum(down.n), 0) AS outage_count,
       coalesce(sum(down.d), 0) AS downtime,
       100.0 * coalesce(sum(down.d), 0) / (count(*) * 2505600000000.0) AS lost_time_pct
FROM machines m LEFT JOIN lp USING (machine_id) LEFT JOIN down USING (machine_id)
GROUP BY lp.platform
"""
