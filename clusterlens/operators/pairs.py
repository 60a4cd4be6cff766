"""Aggregates over many-to-many pairings, computed without building the pairs.

Several questions average or correlate over every pair of a task event and a
usage window of the same task (or of a job event and a task event of the same
job). A task with ``e`` events and ``u`` windows gives ``e * u`` pairs, so a
long-running, often-restarted task multiplies rows, and a hot key turns into
one enormous join partition.

Every pair statistic used here factors over the key:

* a mean over pairs is ``sum_k w_k * S_k / sum_k w_k * C_k``, where one side
  contributes a row count ``w_k`` and the other its per-key sum ``S_k`` and
  count ``C_k``;
* Pearson's correlation needs pair counts, means and centred co-moments, and
  within one key every left row meets every right row, so around any centre
  ``sum (x - mx)(y - my) = e_k (x̄_k - mx) * u_k (ȳ_k - my)``, and the squared
  terms follow from each side's per-key mean and sum of squared deviations.

Each side is therefore reduced to one row per key with partial aggregation,
and only those rows are joined: the join is one-to-one per key, the shuffle
carries one row per key and partition, and a hot key costs nothing extra.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from clusterlens.functions import pearson_from_sums

# The per-partition merge below runs in Python workers. Shipping this module's
# functions by value means executors need numpy and pandas but no copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def paired_means(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    group: list[str],
    columns: list[str],
) -> DataFrame:
    """Per ``group`` (columns of ``left``): the mean of each right column over all pairs.

    A pair is a left row and a right row with equal non-null ``key``. Each
    mean skips null right values and is null when the group has none; a
    group appears when it has at least one pair.
    """
    weights = left.groupBy(*key, *group).agg(F.count(F.lit(1)).alias("_w"))
    sums = right.groupBy(*key).agg(
        *[F.sum(c).alias(f"_s_{c}") for c in columns],
        *[F.count(c).alias(f"_c_{c}") for c in columns],
    )
    joined = weights.join(sums, key, "inner")
    w = F.col("_w")
    return joined.groupBy(*group).agg(
        *[
            F.try_divide(F.sum(w * F.col(f"_s_{c}")), F.sum(w * F.col(f"_c_{c}")).cast("double")).alias(c)
            for c in columns
        ]
    )


@dataclass(frozen=True)
class PairSeries:
    """One correlated series: a left column against a right column."""

    name: str
    left: str
    right: str


_STATS = ("n", "m", "q", "lo", "hi")


def _moments(df: DataFrame, key: list[str], cols: dict[str, str], prefix: str) -> DataFrame:
    """Per key and series: count, mean, sum of squared deviations, min and max of the values."""
    aggs = []
    for tag, c in cols.items():
        aggs += [
            F.count(c).alias(f"{prefix}n_{tag}"),
            F.avg(c).alias(f"{prefix}m_{tag}"),
            (F.var_pop(c) * F.count(c)).alias(f"{prefix}q_{tag}"),
            F.min(c).alias(f"{prefix}lo_{tag}"),
            F.max(c).alias(f"{prefix}hi_{tag}"),
        ]
    return df.groupBy(*key).agg(*aggs)


_MERGED = ("N", "MX", "MY", "CXX", "CYY", "CXY", "XLO", "XHI", "YLO", "YHI")


def _merged_schema(names: list[str]) -> StructType:
    fields = []
    for t in names:
        fields.append(StructField(f"N_{t}", LongType()))
        fields += [StructField(f"{m}_{t}", DoubleType()) for m in _MERGED[1:]]
    return StructType(fields)


def _merge(acc: dict, t: str, n, mx, my, cxx, cyy, cxy, xlo, xhi, ylo, yhi) -> None:
    """Merge one group's pair moments into ``acc`` (Chan et al.'s parallel update)."""
    if n == 0:
        return
    a = acc[t]
    if a["N"] == 0:
        a.update(N=n, MX=mx, MY=my, CXX=cxx, CYY=cyy, CXY=cxy, XLO=xlo, XHI=xhi, YLO=ylo, YHI=yhi)
        return
    total = a["N"] + n
    dx, dy = mx - a["MX"], my - a["MY"]
    f = a["N"] * n / total
    a["CXX"] += cxx + dx * dx * f
    a["CYY"] += cyy + dy * dy * f
    a["CXY"] += cxy + dx * dy * f
    a["MX"] += dx * n / total
    a["MY"] += dy * n / total
    a["N"] = total
    a["XLO"], a["XHI"] = min(a["XLO"], xlo), max(a["XHI"], xhi)
    a["YLO"], a["YHI"] = min(a["YLO"], ylo), max(a["YHI"], yhi)


def _empty(names: list[str]) -> dict:
    return {t: dict(N=0, MX=0.0, MY=0.0, CXX=0.0, CYY=0.0, CXY=0.0, XLO=None, XHI=None, YLO=None, YHI=None) for t in names}


def _row(acc: dict, names: list[str]) -> pd.DataFrame:
    row = {}
    for t in names:
        a = acc[t]
        for m in _MERGED:
            v = a[m]
            row[f"{m}_{t}"] = [v if (m == "N" or a["N"] > 0) else None]
    return pd.DataFrame(row)


def _partition_moments(names: list[str]):
    """Per partition of the per-key table: the pooled pair moments of its keys.

    Within a batch the moments are computed in two vectorised passes around
    the batch's own means; batches and partitions are then merged with the
    parallel update, which keeps the result exact up to rounding without a
    second pass over the data.
    """

    def run(batches):
        acc = _empty(names)
        for pdf in batches:
            for t in names:
                rn = pdf[f"rn_{t}"].to_numpy(dtype=np.int64)
                keep = rn > 0
                if not keep.any():
                    continue
                rn = rn[keep]
                ln = pdf[f"ln_{t}"].to_numpy(dtype=np.int64)[keep]
                lm = pdf[f"lm_{t}"].to_numpy(dtype=np.float64)[keep]
                lq = pdf[f"lq_{t}"].to_numpy(dtype=np.float64)[keep]
                rm = pdf[f"rm_{t}"].to_numpy(dtype=np.float64)[keep]
                rq = pdf[f"rq_{t}"].to_numpy(dtype=np.float64)[keep]
                w = ln * rn
                n = int(w.sum())
                mx = float((w * lm).sum() / n)
                my = float((w * rm).sum() / n)
                dx, dy = lm - mx, rm - my
                cxx = float((rn * (lq + ln * dx * dx)).sum())
                cyy = float((ln * (rq + rn * dy * dy)).sum())
                cxy = float((w * dx * dy).sum())
                xlo = float(pdf[f"llo_{t}"].to_numpy(dtype=np.float64)[keep].min())
                xhi = float(pdf[f"lhi_{t}"].to_numpy(dtype=np.float64)[keep].max())
                ylo = float(pdf[f"rlo_{t}"].to_numpy(dtype=np.float64)[keep].min())
                yhi = float(pdf[f"rhi_{t}"].to_numpy(dtype=np.float64)[keep].max())
                _merge(acc, t, n, mx, my, cxx, cyy, cxy, xlo, xhi, ylo, yhi)
        yield _row(acc, names)

    return run


def _final_moments(names: list[str]):
    """Merge the per-partition moments, at most one row per partition, into one row."""

    def run(batches):
        acc = _empty(names)
        for pdf in batches:
            for _, r in pdf.iterrows():
                for t in names:
                    n = int(r[f"N_{t}"])
                    if n > 0:
                        _merge(acc, t, n, *[float(r[f"{m}_{t}"]) for m in _MERGED[1:]])
        yield _row(acc, names)

    return run


def paired_correlations(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    series: list[PairSeries],
    name_col: str = "resource",
    count_col: str = "pair_count",
) -> DataFrame:
    """Pearson correlation of left and right values over all pairs with equal non-null ``key``.

    One row per series: its name, the correlation and the number of pairs in
    which both values are non-null. Null for fewer than two pairs or when a
    side is constant over the pairs (checked exactly with min and max).

    The left rows are used as given: filter them first when the pairing
    should only see some of them. Within a series the left value is expected
    to be non-null on every left row (the callers filter on it).

    Plan: one partial aggregation per side keyed by ``key``, one join of the
    per-key rows, then a single pass that merges pair moments per partition
    (pandas over Arrow batches) and a final merge of at most one row per
    partition. No pair is built and no table is scanned twice.
    """
    names = [s.name for s in series]
    lm = _moments(left, key, {s.name: s.left for s in series}, "l")
    rm = _moments(right, key, {s.name: s.right for s in series}, "r")
    keyed = lm.join(rm, key, "inner").drop(*key)
    schema = _merged_schema(names)
    partial = keyed.mapInPandas(_partition_moments(names), schema)
    merged = partial.repartition(1).mapInPandas(_final_moments(names), schema)

    rows = []
    for t in names:
        n = F.coalesce(F.col(f"N_{t}"), F.lit(0).cast("bigint"))
        varying = (F.col(f"XLO_{t}") < F.col(f"XHI_{t}")) & (F.col(f"YLO_{t}") < F.col(f"YHI_{t}"))
        r = pearson_from_sums(F.col(f"CXY_{t}"), F.col(f"CXX_{t}"), F.col(f"CYY_{t}"), n, varying)
        rows.append(F.struct(F.lit(t).alias(name_col), r.alias("correlation"), n.alias(count_col)))
    return merged.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
