"""Per-machine event sequences: numbering, pairing and outages.

A machine's events are ordered by ``(timestamp, event_type)``. Numbering them
with one window partitioned by machine would sort every event of a machine
inside one task, so a machine holding a large share of the rows would stall
the job. Instead the order is computed in two levels:

1. events are cut into time buckets (one hour by default) and numbered,
   with their successor, inside a window partitioned by (machine, bucket);
2. a small table of per-(machine, bucket) counts and first events, at most
   one row per machine and hour of trace, gives each bucket its offset
   (the events in earlier buckets) and the first event of the next bucket,
   which is the successor of a bucket's last event.

A machine's events thus spread over as many tasks as it has busy hours, and
the global numbering is exact. Ties on ``(timestamp, event_type)`` fall in one
bucket and are ordered by the remaining columns, so rows that still tie are
identical and the numbering is deterministic.

Two pairings are offered:

* the *as-coded* pairing drops each machine's first event and pairs the rest
  two by two, whatever their types: rows (2, 3), (4, 5), ...;
* the *outage* pairing drops UPDATE events and pairs each REMOVE with an ADD
  that directly follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.functions import integer_ratio
from clusterlens.operators.filters import exclude_event_type
from clusterlens.schemas import MACHINE_ADD, MACHINE_REMOVE, TRACE_WINDOW_MICROS, WRAPPED_WINDOW_MICROS

_ORDER = ("timestamp", "event_type")

# Width of the time buckets that spread one machine's events over tasks: one hour.
SEQUENCE_BUCKET_MICROS = 3_600_000_000


def sequenced(
    events: DataFrame, key: str = "machine_id", bucket_width: int = SEQUENCE_BUCKET_MICROS
) -> DataFrame:
    """Events with their place in their key's ``(timestamp, event_type)`` order.

    Adds ``rn`` (1..n), ``n`` (events of the key), ``next_timestamp`` and
    ``next_event_type`` (of the following event, null for the last). Rows
    with a null timestamp are dropped; a null key is one key of its own.
    """
    cols = events.columns
    timed = events.where(F.col("timestamp").isNotNull()).select(
        *cols,
        F.col(key).isNull().alias("_kn"),
        F.coalesce(F.col(key), F.lit(0).cast(events.schema[key].dataType)).alias("_kv"),
        F.call_function("div", F.col("timestamp"), F.lit(bucket_width)).alias("_b"),
    )
    # Ties on (timestamp, event_type) are broken by the remaining columns, so
    # the numbering is deterministic; rows still tied are identical.
    rest = [c for c in cols if c not in _ORDER and c != key]
    order = [F.col(c).asc_nulls_first() for c in (*_ORDER, *rest)]
    local_w = Window.partitionBy("_kn", "_kv", "_b").orderBy(*order)
    local = timed.select(
        *cols,
        "_kn",
        "_kv",
        "_b",
        F.row_number().over(local_w).alias("_lr"),
        F.lead("timestamp").over(local_w).alias("_lt"),
        F.lead("event_type").over(local_w).alias("_le"),
    )
    first = F.struct(F.col("timestamp").alias("t"), F.col("event_type").alias("e"))
    buckets = timed.groupBy("_kn", "_kv", "_b").agg(F.count(F.lit(1)).alias("_c"), F.min(first).alias("_f"))
    bucket_w = Window.partitionBy("_kn", "_kv").orderBy("_b")
    offsets = buckets.select(
        "_kn",
        "_kv",
        "_b",
        "_c",
        F.coalesce(
            F.sum("_c").over(bucket_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("bigint")
        ).alias("_off"),
        F.sum("_c").over(Window.partitionBy("_kn", "_kv")).alias("n"),
        F.lead("_f").over(bucket_w).alias("_nf"),
    )
    joined = local.join(offsets, ["_kn", "_kv", "_b"], "inner")
    last = F.col("_lr") == F.col("_c")
    return joined.select(
        *cols,
        (F.col("_off") + F.col("_lr")).alias("rn"),
        "n",
        F.when(last, F.col("_nf.t")).otherwise(F.col("_lt")).alias("next_timestamp"),
        F.when(last, F.col("_nf.e")).otherwise(F.col("_le")).alias("next_event_type"),
    )


def numbered_events(machine_events: DataFrame, key: str = "machine_id") -> DataFrame:
    """Machine events with ``rn`` (1..n in time order), ``n`` and the next row's timestamp.

    Rows with a null timestamp are dropped first; a null ``machine_id`` is one
    machine. Repeated rows are separate rows.
    """
    return sequenced(machine_events, key).drop("next_event_type")


def skip_first_event(machine_events: DataFrame) -> DataFrame:
    """Every machine event except each machine's first."""
    numbered = numbered_events(machine_events)
    return numbered.where(F.col("rn") > 1).select(*machine_events.columns)


def trim_unpaired_event(machine_events: DataFrame) -> DataFrame:
    """Rows 2..n of each machine, minus row n when n is even: an even number remains."""
    numbered = numbered_events(machine_events)
    keep = (F.col("rn") > 1) & ~((F.col("rn") == F.col("n")) & (F.col("n") % 2 == 0))
    return numbered.where(keep).select(*machine_events.columns)


def pair_event_gaps(machine_events: DataFrame) -> DataFrame:
    """Per machine, the gaps of the non-overlapping pairs (2, 3), (4, 5), ... of its events."""
    numbered = numbered_events(machine_events)
    paired = numbered.where((F.col("rn") % 2 == 0) & F.col("next_timestamp").isNotNull())
    return paired.select(
        "machine_id",
        (F.col("rn") / 2).cast("int").alias("pair_number"),
        F.col("timestamp").alias("first_timestamp"),
        F.col("next_timestamp").alias("second_timestamp"),
        (F.col("next_timestamp") - F.col("timestamp")).alias("gap"),
    )


def total_gap_per_key(
    machine_events: DataFrame, divisor: int = WRAPPED_WINDOW_MICROS, bucket_width: int = SEQUENCE_BUCKET_MICROS
) -> DataFrame:
    """Per machine: its events, the sum of its pair gaps (0 without a pair) and that sum ``div divisor``.

    Gaps are non-negative and the pairs do not overlap, so the sum never
    exceeds the machine's time span and cannot overflow a BIGINT.

    Whether an event opens a pair depends on the number of events before its
    time bucket. So each bucket sums its gaps after odd and after even places,
    and the machine's few bucket rows settle which of the two sums counts.
    """
    bucket_w = Window.partitionBy("machine_id", "_b").orderBy("timestamp")
    timed = machine_events.where(F.col("timestamp").isNotNull()).select(
        "machine_id", "timestamp", F.call_function("div", F.col("timestamp"), F.lit(bucket_width)).alias("_b")
    )
    local = timed.select(
        "machine_id",
        "_b",
        "timestamp",
        (F.row_number().over(bucket_w) % 2 == 0).alias("_even"),
        (F.lead("timestamp").over(bucket_w) - F.col("timestamp")).alias("_gap"),
    )
    buckets = local.groupBy("machine_id", "_b").agg(
        F.count(F.lit(1)).alias("_c"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.sum(F.when(F.col("_even"), F.col("_gap"))).alias("_after_even"),
        F.sum(F.when(~F.col("_even"), F.col("_gap"))).alias("_after_odd"),
    )
    machine_w = Window.partitionBy("machine_id").orderBy("_b")
    placed = buckets.select(
        "*", F.sum("_c").over(machine_w).alias("_upto"), F.lead("_first").over(machine_w).alias("_next")
    )
    inside = F.when((F.col("_upto") - F.col("_c")) % 2 == 0, F.col("_after_even")).otherwise(F.col("_after_odd"))
    across = F.when(F.col("_upto") % 2 == 0, F.col("_next") - F.col("_last"))
    zero = F.lit(0).cast("bigint")
    per_machine = placed.groupBy("machine_id").agg(
        F.sum("_c").alias("event_count"),
        F.sum(F.coalesce(inside, zero) + F.coalesce(across, zero)).alias("total_gap"),
    )
    return per_machine.withColumn("scaled_gap", integer_ratio("total_gap", F.lit(divisor)))


def _clamp(c, low: int, high: int):
    return F.least(F.greatest(c, F.lit(low)), F.lit(high))


def machine_outages(machine_events: DataFrame, window: int = TRACE_WINDOW_MICROS) -> DataFrame:
    """Every outage: a REMOVE directly followed by an ADD in the machine's event order.

    UPDATE events and null timestamps are dropped first; null event types
    stay and break a pair. Both times are clamped into ``[0, window]`` so that
    the markers for "before" and "after" the trace do not swamp durations.
    A REMOVE never followed by an ADD yields no row.
    """
    events = exclude_event_type(machine_events).where(
        F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull()
    )
    seq = sequenced(events.select("machine_id", "timestamp", "event_type")).select(
        "machine_id",
        "timestamp",
        "event_type",
        F.col("next_event_type").alias("next_type"),
        "next_timestamp",
    )
    outages = seq.where((F.col("event_type") == MACHINE_REMOVE) & (F.col("next_type") == MACHINE_ADD))
    remove = _clamp(F.col("timestamp"), 0, window)
    add = _clamp(F.col("next_timestamp"), 0, window)
    return outages.select(
        "machine_id",
        remove.alias("remove_time"),
        add.alias("add_time"),
        (add - remove).alias("downtime"),
    ).distinct()


_NUMBERED_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER w AS rn, lead(timestamp) OVER w AS next_timestamp,
         count(*) OVER (PARTITION BY machine_id) AS n
  FROM machine_events WHERE timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp ASC NULLS FIRST, event_type ASC NULLS FIRST,
               platform ASC NULLS FIRST, cpu ASC NULLS FIRST, memory ASC NULLS FIRST)
)
"""

SKIP_FIRST_EVENT_SQL = (
    _NUMBERED_SQL
    + "SELECT timestamp, machine_id, event_type, platform, cpu, memory FROM numbered WHERE rn > 1"
)

TRIM_UNPAIRED_EVENT_SQL = (
    _NUMBERED_SQL
    + """SELECT timestamp, machine_id, event_type, platform, cpu, memory FROM numbered
WHERE rn > 1 AND NOT (rn = n AND n % 2 = 0)"""
)

PAIR_EVENT_GAPS_SQL = (
    _NUMBERED_SQL
    + """SELECT machine_id, CAST(rn // 2 AS INTEGER) AS pair_number, timestamp AS first_timestamp,
       next_timestamp AS second_timestamp, next_timestamp - timestamp AS gap
FROM numbered WHERE rn % 2 = 0 AND next_timestamp IS NOT NULL"""
)

TOTAL_GAP_PER_KEY_SQL = (
    _NUMBERED_SQL
    + """SELECT machine_id, count(*) AS event_count,
       coalesce(sum(CASE WHEN rn % 2 = 0 THEN next_timestamp - timestamp END), 0) AS total_gap,
       coalesce(sum(CASE WHEN rn % 2 = 0 THEN next_timestamp - timestamp END), 0) // 1634066432
         AS scaled_gap
FROM numbered GROUP BY machine_id"""
)

MACHINE_OUTAGES_SQL = """
WITH seq AS (
  SELECT machine_id, timestamp, event_type,
         lead(event_type) OVER w AS next_type, lead(timestamp) OVER w AS next_timestamp
  FROM machine_events
  WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL AND event_type IS DISTINCT FROM 2
  WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp ASC NULLS FIRST, event_type ASC NULLS FIRST)
)
SELECT DISTINCT machine_id,
       least(greatest(timestamp, 0), 2505600000000) AS remove_time,
       least(greatest(next_timestamp, 0), 2505600000000) AS add_time,
       least(greatest(next_timestamp, 0), 2505600000000)
         - least(greatest(timestamp, 0), 2505600000000) AS downtime
FROM seq WHERE event_type = 1 AND next_type = 0
"""
