"""Running aggregates over the rows of a key, in an order, without sorting a whole key in one task.

A window partitioned by key alone sorts all rows of that key together, so a
key with a third of all rows would stall the job. Here the order is cut into
buckets, by default hours of trace time:

1. inside every (key, bucket) a window aggregates from the bucket's edge up to
   each row;
2. a small table with one aggregate per (key, bucket) gives what all buckets
   before it add up to.

The aggregates are associative, so combining the two is exact. A running
maximum of ``(time, value)`` is the last known value of a key at any time; a
running sum of changes is the level of a step function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the default buckets: one hour of trace time.
RUNNING_BUCKET_MICROS = 3_600_000_000

_HOW = {
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "product": (F.product, lambda a, b: F.coalesce(a * b, a, b)),
}


def running(
    df: DataFrame,
    key: list[str],
    order: str,
    how: str,
    values: dict[str, Column],
    bucket: Column | None = None,
    descending: bool = False,
    own: bool = True,
) -> DataFrame:
    """Append one running aggregate per entry of ``values``, from the key's first row up to each row.

    ``how`` is ``max``, ``min``, ``sum`` or ``product``; null values are passed
    over, and the aggregate is null until there is one. Rows with equal
    ``order`` all count for each other. With ``own`` unset a row sees only
    rows before it; ``order`` must then be distinct within a key.
    ``descending`` starts from the key's last row.

    ``bucket`` must grow with ``order``. Rows with a null key or null bucket
    are left out.
    """
    aggregate, combine = _HOW[how]
    if bucket is None:
        bucket = F.call_function("div", F.col(order), F.lit(RUNNING_BUCKET_MICROS))

    def sort(c: str) -> Column:
        return F.col(c).desc() if descending else F.col(c).asc()

    names = list(values)
    rows = df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()], bucket.alias("_b"))
    inside = Window.partitionBy(*key, "_b").orderBy(sort(order))
    inside = (
        inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        if own
        else inside.rowsBetween(Window.unboundedPreceding, -1)
    )
    before = Window.partitionBy(*key).orderBy(sort("_b")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*key, "_b").agg(*[aggregate(f"_v_{n}").alias(f"_t_{n}") for n in names])
    offsets = buckets.select(*key, "_b", *[aggregate(f"_t_{n}").over(before).alias(f"_o_{n}") for n in names])
    local = rows.select(*df.columns, "_b", *[aggregate(f"_v_{n}").over(inside).alias(f"_l_{n}") for n in names])
    joined = local.join(offsets, [*key, "_b"], "inner")
    return joined.select(*df.columns, *[combine(F.col(f"_l_{n}"), F.col(f"_o_{n}")).alias(n) for n in names])


def known(
    df: DataFrame, key: list[str], time: str, values: dict[str, Column], following: bool = False, own: bool = True
) -> DataFrame:
    """Append, per entry of ``values``, the key's last non-null value at or before each row's time.

    With ``following`` it is the next value at or after that time instead. Of
    values at one time the greatest counts (with ``following``, the smallest).
    ``own`` is that of :func:`running`.
    """
    timed = {n: F.when(v.isNotNull(), F.struct(F.col(time).alias("t"), v.alias("v"))) for n, v in values.items()}
    found = running(df, key, time, "min" if following else "max", timed, descending=following, own=own)
    return found.select(*df.columns, *[F.col(f"{n}.v").alias(n) for n in values])
