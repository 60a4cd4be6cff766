"""Joins between the trace tables.

The relations are many-to-many: a job has several job events and many task
events, and a task has several events and many usage windows. These
operators return the full pairing, which is what the pairing itself is asked
for. The analyses that only aggregate over such pairings do not call them;
they reduce each side per key first (see ``clusterlens.operators.pairs``), so
no pair is ever materialized.

Each side is projected before the join so that shared column names
(``timestamp``, ``event_type``, ``machine_id``) stay unambiguous and only
the needed columns are scanned and shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.operators.filters import PEAK_COLUMNS, REQUEST_COLUMNS, filter_event_type


# A job with more task events than this is joined in parts of about this size.
PART_ROWS = 1_000_000


def join_job_tasks(job_events: DataFrame, task_events: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Every job event paired with every task event of the same non-null job.

    The task events of a large job are dealt into parts by task, and only such
    a job's own events are repeated for each part. The list of large jobs has
    at most one row per ``part_rows`` task events, so it is broadcast.
    """
    jobs = job_events.select(
        "job_id",
        F.col("timestamp").alias("job_timestamp"),
        F.col("event_type").alias("job_event_type"),
        "job_scheduling_class",
    )
    tasks = task_events.select(
        "job_id",
        "task_index",
        F.col("timestamp").alias("task_timestamp"),
        F.col("event_type").alias("task_event_type"),
        "priority",
    )
    parts = F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("_parts")
    large = F.broadcast(task_events.groupBy("job_id").agg(parts).where("_parts > 1 and job_id is not null"))
    jobs, tasks = jobs.join(large, "job_id", "left"), tasks.join(large, "job_id", "left")
    every = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    own = F.coalesce(F.pmod(F.xxhash64("task_index", "task_timestamp"), F.col("_parts")).cast("int"), F.lit(0))
    joined = jobs.withColumn("_part", F.explode(every)).join(tasks.withColumn("_part", own), ["job_id", "_part"], "inner")
    return joined.select(
        "job_id",
        "job_timestamp",
        "job_event_type",
        "job_scheduling_class",
        "task_index",
        "task_timestamp",
        "task_event_type",
        "priority",
    )


def join_task_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Every task event paired with every usage window of the same task, ignoring time."""
    events = task_events.select(
        "job_id", "task_index", F.col("timestamp").alias("task_timestamp"), "priority", *REQUEST_COLUMNS
    )
    usage = task_usage.select(
        "job_id",
        "task_index",
        "start_time",
        "end_time",
        "mean_cpu_usage_rate",
        "assigned_memory_usage",
        "maximum_memory_usage",
        "mean_local_disk_space_used",
    )
    return events.join(usage, ["job_id", "task_index"], "inner")


# Leading digits of a decimal time that make its text-order bucket: for
# microsecond times of 12 and 13 digits, buckets of 100 and 1,000 seconds.
TEXT_BUCKET_CHARS = 4

# Buckets a text-ordered window may span before it is matched by key alone:
# five-minute windows of 12-digit times span up to four.
TEXT_MAX_SPAN = 4


def text_order_bucket(chars: int = TEXT_BUCKET_CHARS) -> Callable[[Column], Column]:
    """Bucket integers so that bucket order agrees with the order of their decimal text.

    The bucket of a non-negative integer is its first ``chars`` digits,
    padded on the right with zeros to that many digits, read as a number.
    Text order compares character by character and a string sorts before
    its extensions; padding with the smallest digit and cutting to a fixed
    length keep that order (equal texts may share a bucket), and digit
    strings of one length compare as numbers, so ``s <= t <= e`` as text
    implies ``bucket(s) <= bucket(t) <= bucket(e)``. Negative integers,
    whose text starts with a minus sign, have no bucket.

    The digit count is the length of the text; the power of ten that cuts
    or pads comes from a literal table of the nineteen BIGINT powers.
    """
    # 10**0 .. 10**18, the powers of ten that fit a BIGINT.
    powers = F.array(*[F.lit(10**i).cast("bigint") for i in range(19)])

    def bucket(c: Column) -> Column:
        v = c.cast("bigint")
        digits = F.length(v.cast("string"))
        cut = F.call_function("div", v, F.element_at(powers, digits - F.lit(chars) + 1))
        padded = v * F.element_at(powers, F.lit(chars) - digits + 1)
        return F.when(v >= 0, F.when(digits >= chars, cut).otherwise(padded))

    return bucket


# Width of the time buckets that bound the interval join: one hour.
INTERVAL_BUCKET_MICROS = 3_600_000_000

# Windows spanning more buckets than this are matched by the task key alone.
MAX_BUCKETS_PER_WINDOW = 2

# Bucket under which the long windows are listed; no time falls in it.
_LONG = -(2**63)


def interval_join(
    points: DataFrame,
    windows: DataFrame,
    key: list[str],
    point: str = "timestamp",
    start: str = "start_time",
    end: str = "end_time",
    bucket_width: int = INTERVAL_BUCKET_MICROS,
    max_span: int | None = None,
    as_text: bool = False,
    text_chars: int = TEXT_BUCKET_CHARS,
) -> DataFrame:
    """Pairs of a point row and a window row with equal ``key`` and ``start <= point <= end``.

    Times compare as numbers. An equi-join on the key alone would compare
    every point of a key with every window of that key, so a long-running
    task with many evictions would multiply. Instead the join is keyed by
    ``(key, bucket)``: each window is listed once, under the time bucket of
    its start, and each point under its own bucket and the ``max_span - 1``
    buckets before it, which is where every window that contains it and
    spans at most ``max_span`` buckets starts. The windows are the large
    side, so only the small side is repeated. Windows that span more
    buckets are rare; they are listed under one extra bucket that every
    point also joins, so they meet all points of their key. Each pair is
    found exactly once, and both tables are scanned once. The two inputs
    must share no column names other than ``key``.

    With ``as_text`` the three times, integers, compare as their decimal
    text, character by character (``'900' > '1200'``), and are bucketed by
    ``text_order_bucket(text_chars)`` instead of by ``bucket_width``.
    ``max_span`` defaults to ``MAX_BUCKETS_PER_WINDOW`` for numbers and
    ``TEXT_MAX_SPAN`` for text.
    """
    if max_span is None:
        max_span = TEXT_MAX_SPAN if as_text else MAX_BUCKETS_PER_WINDOW
    if as_text:
        bucket = text_order_bucket(text_chars)

        def order(name: str) -> Column:
            return F.col(name).cast("string")
    else:
        width = F.lit(bucket_width)

        def bucket(c: Column) -> Column:
            return F.call_function("div", c, width)

        order = F.col

    long_bucket = F.lit(_LONG).cast("bigint")
    p = points.withColumn("_pb", bucket(F.col(point)).cast("bigint"))
    p = p.withColumn("_b", F.explode(F.array(*[F.col("_pb") - F.lit(i) for i in range(max_span)], long_bucket)))
    p = p.drop("_pb")
    w = windows.where(order(start) <= order(end))
    w = w.withColumn("_sb", bucket(F.col(start)).cast("bigint")).withColumn("_eb", bucket(F.col(end)).cast("bigint"))
    # Never null, so no not-null filter repeats the bucket expression in the scan.
    listed = F.coalesce(F.when(F.col("_eb") - F.col("_sb") < F.lit(max_span), F.col("_sb")), long_bucket)
    w = w.withColumn("_b", listed).drop("_sb", "_eb")
    inside = (order(start) <= order(point)) & (order(point) <= order(end))
    cols = [*key, *[c for c in points.columns if c not in key], *[c for c in windows.columns if c not in key]]
    return p.join(w, [*key, "_b"], "inner").where(inside).select(*cols)


# Bits of the filter in ``with_likely_keys``: 4 MB, whatever the tables' size.
FILTER_BITS = 2**25


def with_likely_keys(large: DataFrame, small: DataFrame, key: list[str]) -> DataFrame:
    """The rows of ``large`` whose ``key`` probably occurs in ``small``; none whose key does is lost.

    Put before a join on ``key``, it spares the shuffle of rows without a
    partner. The keys of ``small`` are hashed into a bitmap of fixed size,
    which is broadcast, so a few others pass too. Keys are integers or text.
    """
    # As text, a key has one hash whether its column is an INT or a BIGINT.
    place = F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in key]), F.lit(FILTER_BITS))
    bits = small.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")
    )
    placed = large.withColumn("_place", place).withColumn("_bucket", F.bitmap_bucket_number("_place"))
    at = F.bitmap_bit_position("_place")
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = placed.join(F.broadcast(bits), "_bucket").where(F.getbit(byte, (at % 8).cast("int")) == 1)
    return found.select(*large.columns)


def join_event_interval(
    events: DataFrame,
    usage: DataFrame,
    time_as_text: bool = False,
) -> DataFrame:
    """Match each event to the same task's usage windows that contain its time.

    The condition is ``start_time <= timestamp <= end_time``, closed at both
    ends, so an event on an edge shared by two windows matches both. Numeric
    times go through the bucketed ``interval_join``. With ``time_as_text``
    the three times compare as their decimal text, character by character,
    as an untyped reading of the raw files compares them; the same bucketed
    join then runs with buckets that follow text order.
    """
    ev = events.select("job_id", "task_index", "timestamp")
    us = usage.select("job_id", "task_index", "start_time", "end_time", *PEAK_COLUMNS)
    us = with_likely_keys(us, ev, ["job_id", "task_index"])
    return interval_join(ev, us, ["job_id", "task_index"], as_text=time_as_text)


def eviction_windows(task_events: DataFrame, task_usage: DataFrame, time_as_text: bool = False) -> DataFrame:
    """Each eviction matched to the usage windows of its task that contain its time."""
    return join_event_interval(filter_event_type(task_events), task_usage, time_as_text)


JOIN_JOB_TASKS_SQL = """
SELECT j.job_id, j.timestamp AS job_timestamp, j.event_type AS job_event_type,
       j.job_scheduling_class, t.task_index, t.timestamp AS task_timestamp,
       t.event_type AS task_event_type, t.priority
FROM job_events j JOIN task_events t ON j.job_id = t.job_id
"""

JOIN_TASK_USAGE_SQL = """
SELECT e.job_id, e.task_index, e.timestamp AS task_timestamp, e.priority,
       e.resource_request_cpu_cores, e.resource_request_ram, e.resource_request_local_disk_space,
       u.start_time, u.end_time, u.mean_cpu_usage_rate, u.assigned_memory_usage,
       u.maximum_memory_usage, u.mean_local_disk_space_used
FROM task_events e JOIN task_usage u ON e.job_id = u.job_id AND e.task_index = u.task_index
"""

JOIN_EVENT_INTERVAL_SQL = """
SELECT e.job_id, e.task_index, e.timestamp, u.start_time, u.end_time,
       u.maximum_memory_usage, u.maximum_cpu_usage, u.maximum_disk_io_time
FROM task_events e JOIN task_usage u
  ON e.job_id = u.job_id AND e.task_index = u.task_index
 AND u.start_time <= e.timestamp AND e.timestamp <= u.end_time
WHERE e.event_type = 2
"""
