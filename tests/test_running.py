"""Running aggregates, task runs and peaks against brute force, with a key that holds a third of all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from clusterlens.operators.running import known, running
from clusterlens.plans.runs import lost_work_by_priority, machine_peak_tasks, task_runs
from clusterlens.schemas import AFTER_WINDOW, SCHEMAS

HOUR = 3_600_000_000


def _rows(seed: int, distinct: bool) -> list[tuple]:
    # Made-up rows: key 0 holds a third of them; times tie, values are often null.
    rnd = random.Random(seed)
    rows = [(0 if i % 3 == 0 else rnd.randrange(1, 40), rnd.randrange(0, 30) * HOUR // 3 + rnd.randrange(3)) for i in range(900)]
    rows = sorted(set(rows)) if distinct else rows + rows[:30]
    return [(k, t, rnd.choice([None, None, rnd.randrange(1, 5)])) for k, t in rows]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("own", [False, True])
@pytest.mark.parametrize("how", ["max", "min", "sum", "product"])
def test_running_equals_brute_force(spark, how, own, descending):
    rows = _rows(3, distinct=not own)
    fold = {"max": max, "min": min, "sum": sum, "product": math.prod}[how]
    df = spark.createDataFrame(rows, "k int, t long, v double" if how == "product" else "k int, t long, v long") if how != "product" else (
        spark.createDataFrame(rows, "k int, t long, v long").withColumn("v", F.col("v").cast("double"))
    )
    found = running(df.repartition(5), ["k"], "t", how, {"out": F.col("v")}, descending=descending, own=own).collect()
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))

    def expected(k, t):
        sign = -1 if descending else 1
        values = [v for u, v in by_key[k] if v is not None and (sign * u < sign * t or (own and u == t))]
        return fold(values) if values else None

    assert len(found) == len(rows)
    for r in found:
        want = expected(r.k, r.t)
        assert r.out is None if want is None else math.isclose(r.out, want)


def test_known_value_before_and_after(spark):
    df = spark.createDataFrame([(1, 0, None), (1, 5, 7), (1, 5, 9), (1, 3 * HOUR, None), (2, 1, 4), (None, 1, 1)], "k int, t long, v int")
    before = {(r.k, r.t): r.last for r in known(df, ["k"], "t", {"last": F.col("v")}).collect()}
    after = {(r.k, r.t): r.next for r in known(df, ["k"], "t", {"next": F.col("v")}, following=True).collect()}
    assert before == {(1, 0): None, (1, 5): 9, (1, 3 * HOUR): 9, (2, 1): 4}
    assert after == {(1, 0): 7, (1, 5): 7, (1, 3 * HOUR): None, (2, 1): 4}


def _task_events(spark, events):
    """``events``: (timestamp, task_index, machine_id, event_type, priority) of made-up job 1."""
    schema = SCHEMAS["task_events"]
    blank = dict.fromkeys(schema.names)
    names = ("timestamp", "task_index", "machine_id", "event_type", "priority")
    return spark.createDataFrame([tuple((blank | {"job_id": 1} | dict(zip(names, e))).values()) for e in events], schema)


def _hot_task(seed: int) -> list[tuple]:
    # Made-up events: task 0 holds a third, over 50 hours, with repeats, ties and both time markers.
    rnd = random.Random(seed)
    events = [(0, 0, 3, 1, 0), (AFTER_WINDOW, 0, None, 4, 0)]
    for i in range(1200):
        task = 0 if i % 3 == 0 else rnd.randrange(1, 60)
        time = rnd.randrange(0, 50 * 60) * 60_000_000
        events.append((time, task, rnd.choice([None, 1, 2, 3]), rnd.choice([0, 1, 1, 2, 3, 4, 5, 6, 7, 8]), task % 3))
    return events + events[:40]


def _runs(events):
    out = {}
    for task in {e[1] for e in events}:
        own = sorted({(t, kind) for t, k, _, kind, _ in events if k == task and 1 <= kind <= 6})
        start = None
        for t, kind in own:
            if kind == 1:
                start = t
                machines = [m for u, k, m, e, _ in events if (u, k, e) == (t, task, 1) and m is not None]
                out[task, start] = [max(machines, default=None), None, None]
            elif start is not None and out[task, start][1] is None:
                out[task, start][1:] = [t, kind]
    return out


def test_runs_of_a_hot_task(spark):
    events = _hot_task(5)
    found = {(r.task_index, r.run_start): [r.machine_id, r.run_end, r.end_type] for r in task_runs(_task_events(spark, events)).collect()}
    assert found == _runs(events)


def test_peak_tasks_of_a_hot_machine(spark):
    events = _hot_task(8)
    runs = _runs(events)
    stops = {}
    for task, start in runs:
        later = [s for t, s in runs if t == task and s > start]
        end = runs[task, start][1]
        stops[task, start] = end if end is not None else min(later, default=math.inf)
    want = {}
    for machine in (1, 2, 3):
        spans = [(s, stops[t, s]) for (t, s), r in runs.items() if r[0] == machine and s < stops[t, s] and s < AFTER_WINDOW]
        levels = [(sum(a <= s < b for a, b in spans), -s) for s, _ in spans]
        want[machine] = (max(levels)[0], -max(levels)[1], len(spans))
    found = machine_peak_tasks(_task_events(spark, events)).collect()
    assert {r.machine_id: (r.peak_tasks, r.peak_start, r.run_count) for r in found} == want


def test_lost_work_of_a_hot_task_adds_up(spark):
    events = _hot_task(9)
    schema = SCHEMAS["task_usage"]
    blank = dict.fromkeys(schema.names)
    usage = [blank | {"start_time": i * HOUR // 12, "end_time": (i + 1) * HOUR // 12, "job_id": 1, "task_index": i % 2, "mean_cpu_usage_rate": 0.5} for i in range(600)]
    usage = spark.createDataFrame([tuple(u.values()) for u in usage + usage[:9]], schema)
    found = lost_work_by_priority(_task_events(spark, events), usage).collect()
    want = {}
    for i in range(600):
        ends = [(t, kind) for t, k, _, kind, _ in events if k == i % 2 and 2 <= kind <= 6 and t >= (i + 1) * HOUR // 12]
        key = (i % 2, min(ends)[1] if ends else None)
        want[key] = want.get(key, 0) + 0.5 / 12
    assert {(r.priority, r.end_type): round(r.cpu_hours, 9) for r in found} == {k: round(v, 9) for k, v in want.items()}
    for p in (0, 1):
        assert math.isclose(sum(r.cpu_share for r in found if r.priority == p), 1)


def test_empty_tables(spark):
    events, usage = (spark.createDataFrame([], SCHEMAS[n]) for n in ("task_events", "task_usage"))
    assert task_runs(events).collect() == machine_peak_tasks(events).collect() == lost_work_by_priority(events, usage).collect() == []
