"""Pearson correlation as aggregate expressions.

Spark's ``corr`` raises a division by zero under ANSI mode when one side is
constant. These forms return null instead: for fewer than two pairs, or when
either side takes a single value over the pairs (checked exactly with min and
max, not with a floating-point variance).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clamp(r: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def pearson_pairs(x, y) -> Column:
    """Aggregate: Pearson correlation of ``x`` and ``y`` over rows where both are non-null.

    Uses Spark's numerically stable co-moment aggregates, which merge partial
    buffers across partitions.
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    varying = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys)) & (F.count(xs) >= 2)
    r = F.try_divide(F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs)))
    return F.when(varying, _clamp(r))


def pearson_from_sums(cxy: Column, cxx: Column, cyy: Column, n: Column, varying: Column) -> Column:
    """Pearson correlation from centred co-moment sums.

    ``cxy``, ``cxx`` and ``cyy`` are sums of (x - mean_x)(y - mean_y),
    (x - mean_x)**2 and (y - mean_y)**2 over all pairs; ``n`` is the pair
    count and ``varying`` says that neither side is constant.
    """
    r = F.try_divide(cxy, F.sqrt(cxx * cyy))
    return F.when(varying & (n >= 2) & (cxx > 0) & (cyy > 0), _clamp(r))
