"""Order-insensitive comparison of result tables with a numeric tolerance."""

from __future__ import annotations

import math

REL = 1e-9
ABS = 1e-12


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return (3, 0.0)
        return (2, f)
    return (4, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=REL, abs_tol=ABS)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    g = sorted(got, key=lambda r: tuple(_norm(v) for v in r))
    w = sorted(want, key=lambda r: tuple(_norm(v) for v in r))
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"{label}: row width {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _same(x, y), f"{label}: row {i} column {j}: {a} vs {b}"
