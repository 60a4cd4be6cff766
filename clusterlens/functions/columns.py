"""Scalar and aggregate column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_long(c, strict: bool = False) -> Column:
    """Text or number to BIGINT; unparsable text is null, or an error when strict."""
    return parse_number(c, "bigint", strict)


def cast_double(c, strict: bool = False) -> Column:
    """Text or number to DOUBLE; unparsable text is null, or an error when strict."""
    return parse_number(c, "double", strict)


def parse_number(c, kind: str, strict: bool = False, name: str = "value") -> Column:
    """Text or number to the numeric type ``kind``; when strict, the error on bad text mentions ``name``."""
    value = _col(c)
    typed = value.try_cast(kind)
    if not strict:
        return typed
    bad = value.isNotNull() & typed.isNull()
    message = F.concat(F.lit(f"unparsable {name}, not a {kind}: "), value.cast("string"))
    return F.when(bad, F.raise_error(message).cast(kind)).otherwise(typed)


# Beyond this magnitude a double holds no fraction, so flooring changes nothing
# and the product would not fit the BIGINT that Spark's floor returns.
_EXACT_INTEGERS = 2.0**52


def floor_decimals(c, places: int = 2) -> Column:
    """Floor a double to ``places`` decimals in double arithmetic.

    Computes ``floor(x * 10**p) / 10**p`` on the rounded double product, so
    0.29 floors to 0.28 (0.29 * 100 is 28.999999999999996) and -1.234 to -1.24.
    Null stays null; NaN and infinities pass through the same arithmetic
    unchanged instead of going through Spark's BIGINT floor.
    """
    x = _col(c).cast("double")
    scale = float(10**places)
    scaled = x * F.lit(scale)
    floored = F.floor(scaled).cast("double")
    passthrough = F.isnan(scaled) | (F.abs(scaled) >= F.lit(_EXACT_INTEGERS))
    return F.when(passthrough, scaled / F.lit(scale)).otherwise(floored / F.lit(scale))


def integer_ratio(numerator, denominator) -> Column:
    """Integer division truncating toward zero, as JVM ``long / long``; null when dividing by 0."""
    n = _col(numerator).cast("bigint")
    d = _col(denominator).cast("bigint")
    return F.when(d != 0, F.call_function("div", n, d))


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def latest_struct(value, *order) -> Column:
    """Aggregate: struct ``(k0, k1, ..., v)`` of the greatest row whose value is non-null.

    Structs compare field by field, so the row with the greatest ordering key
    wins and the value itself breaks ties; null fields sort lowest. ``max`` is
    an ordinary partial aggregate, so a key with many rows is reduced on the
    map side before the shuffle.
    """
    v = _col(value)
    fields = [_col(o).alias(f"k{i}") for i, o in enumerate(order)] + [v.alias("v")]
    return F.max(F.when(v.isNotNull(), F.struct(*fields)))


def latest(value, *order) -> Column:
    """Aggregate: the non-null value of the row with the greatest (order..., value).

    The trace's rule for the current value of an entity: for events ordered by
    (timestamp, event_type), take the last one that carries a value.
    """
    return latest_struct(value, *order)["v"]


def format_row(*cols, open_: str = "[", close: str = "]") -> Column:
    """Render values as ``[a,b,...]``; null prints as ``null``, doubles keep a decimal point."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit(open_), F.concat_ws(",", *parts), F.lit(close))


def format_summary(label: str, value) -> Column:
    """Render ``<label><value>``, with null printed as ``null``."""
    return F.concat(F.lit(label), F.coalesce(_col(value).cast("string"), F.lit("null")))
