"""Machine-wide peaks against evictions, checked against a brute-force count over hand-made rows."""

from __future__ import annotations

import math
from collections import defaultdict

from clusterlens.plans.resources import MACHINE_LOAD_METRICS, SLOT_MICROS, machine_peak_eviction_correlation

S = SLOT_MICROS

# Made-up usage windows: (machine_id, start, end, mean_cpu_usage_rate, assigned_memory_usage).
# On machine 1 a task is restarted within slot 3: two windows that cover half of
# it each, with the same rate. Machine 2 has one slot, machine 3 a slot with only
# null values, and one window has no machine.
USAGE = [
    (1, 0, S, 1.0, 0.5),
    (1, S, 2 * S, 1.0, 0.5),
    (1, 2 * S, 3 * S, 8.0, 4.0),
    (1, 3 * S, 3 * S + S // 2, 2.0, 1.0),
    (1, 3 * S + S // 2, 4 * S, 2.0, 1.0),
    (1, 4 * S + S // 4, 5 * S + S // 4, 4.0, None),
    (2, 0, S, 2.0, 1.0),
    (3, 0, S, None, None),
    (3, S, 2 * S, 1.0, 2.0),
    (3, 2 * S, 3 * S, 1.0, 2.0),
    (3, 3 * S, 4 * S, 3.0, 0.25),
    (None, 3 * S, 4 * S, 9.0, 9.0),
]
# Mean load of every slot, by hand: machine and slot -> CPU rate, memory.
LOADS = {
    (1, 0): (1.0, 0.5),
    (1, 1): (1.0, 0.5),
    (1, 2): (8.0, 4.0),
    (1, 3): (2.0, 1.0),
    (1, 4): (3.0, None),
    (1, 5): (1.0, None),
    (1, 8): (0.0, 0.0),
    (2, 0): (2.0, 1.0),
    (3, 0): (None, None),
    (3, 1): (1.0, 2.0),
    (3, 2): (1.0, 2.0),
    (3, 3): (3.0, 0.25),
}

# Made-up task events: (machine_id, timestamp, event_type); type 2 is an eviction.
EVENTS = [
    (1, 3 * S + 10, 2),
    (1, 3 * S + 11, 2),
    (1, S + 1, 2),
    (1, S + 1, 1),
    (1, 9 * S, 2),
    (2, 5, 2),
    (2, S + 5, 2),
    (2, 2**63 - 1, 2),
    (3, S + 3, 2),
    (3, 4 * S + 4, 2),
    (None, 3 * S, 2),
    (3, None, 2),
]


def _pearson(xs, ys):
    n = len(xs)
    if n < 2 or min(xs) == max(xs) or min(ys) == max(ys):
        return None
    mx, my = sum(xs) / n, sum(ys) / n
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    return sxy / math.sqrt(sxx * syy)


def _brute():
    evictions = defaultdict(int)
    for m, t, e in EVENTS:
        if m is not None and t is not None and e == 2 and S <= t < 2**63 - 1:
            evictions[(m, t // S - 1)] += 1
    out = {}
    for i, (name, _) in enumerate(MACHINE_LOAD_METRICS):
        slot_load = {key: own[i] for key, own in LOADS.items()}
        by_machine = defaultdict(list)
        for (m, _), v in slot_load.items():
            if v is not None:
                by_machine[m].append(v)
        peaks = pe = oe = 0
        xs, ys = [], []
        for (m, s), v in slot_load.items():
            if v is None:
                continue
            vals = by_machine[m]
            mean = sum(vals) / len(vals)
            std = math.sqrt(sum((x - mean) ** 2 for x in vals) / len(vals))
            threshold = mean + std
            # The rows are chosen so that no load sits on its threshold except
            # a machine's only slot, where load and threshold are equal exactly.
            assert len(vals) == 1 or abs(v - threshold) > 1e-6
            ev = evictions.get((m, s), 0)
            if v > threshold:
                peaks += 1
                pe += ev
            else:
                oe += ev
            xs.append(v)
            ys.append(float(ev))
        slots = len(xs)
        out[name] = (
            slots,
            peaks,
            pe,
            oe,
            pe / peaks if peaks else None,
            oe / (slots - peaks) if slots - peaks else None,
            _pearson(xs, ys),
        )
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_machine_peaks_match_brute_force(spark):
    usage = spark.createDataFrame(
        USAGE, "machine_id bigint, start_time bigint, end_time bigint, mean_cpu_usage_rate double, assigned_memory_usage double"
    )
    events = spark.createDataFrame(EVENTS, "machine_id bigint, timestamp bigint, event_type int")
    got = {r["metric"]: r for r in machine_peak_eviction_correlation(events, usage).collect()}
    want = _brute()
    assert sorted(got) == sorted(want)
    for name, row in want.items():
        g = got[name]
        assert (g["machine_slots"], g["peak_slots"], g["peak_evictions"], g["off_peak_evictions"]) == row[:4], name
        assert _close(g["peak_eviction_rate"], row[4]), name
        assert _close(g["off_peak_eviction_rate"], row[5]), name
        assert _close(g["load_eviction_correlation"], row[6]), name
    # The busy slot of machine 1 is a CPU peak, and two evictions follow it.
    assert got["cpu"]["peak_slots"] >= 1 and got["cpu"]["peak_evictions"] >= 2
