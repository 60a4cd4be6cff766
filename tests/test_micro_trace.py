"""Golden answers on the hand-made micro trace, as coded and as asked."""

from __future__ import annotations

import math

import pytest

from clusterlens import plans
from tests.micro import frames

TOL = 1e-6


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=TOL, abs_tol=TOL)
    return a == b


def check(df, expected):
    got = _rows(df)
    want = sorted(expected, key=lambda r: tuple((v is None, v) for v in r))
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (got, want)


def test_cpu_distribution(t):
    check(plans.cpu_distribution(t["machine_events"]), [(0.25, 3), (0.5, 4), (1.0, 2)])
    check(plans.cpu_distribution_corrected(t["machine_events"]), [(0.25, 1), (0.5, 1), (1.0, 1)])


def test_lost_compute_power(t):
    check(plans.lost_compute_power(t["machine_events"]), [(1.75,)])
    check(plans.lost_compute_power_corrected(t["machine_events"]), [(0.059866, 0.062717)])


def test_avg_tasks_per_job(t):
    check(plans.avg_tasks_per_job(t["task_events"]), [(2.0,)])
    check(plans.avg_tasks_per_job_corrected(t["task_events"]), [(4 / 3,)])


def test_priority_by_scheduling_class(t):
    check(plans.priority_by_scheduling_class(t["job_events"], t["task_events"]), [(0, 2.25), (2, 4.0)])
    check(
        plans.priority_by_scheduling_class_corrected(t["job_events"], t["task_events"]),
        [(0, 0, 2, 4.5), (0, 1, 1, 0.0), (2, 2, 1, 4.0)],
    )


def test_evictions_by_priority(t):
    check(plans.evictions_by_priority(t["task_events"]), [(0, 1), (9, 1)])
    check(plans.evictions_by_priority_corrected(t["task_events"]), [(0, 2, 1, 0.5), (4, 1, 0, 0.0), (9, 1, 1, 1.0)])


def test_task_machine_distribution(t):
    check(plans.task_machine_distribution(t["task_events"]), [(1 / 3,)])
    check(plans.task_machine_distribution_corrected(t["task_events"]), [(2, 0.5)])


def test_request_usage_correlation(t):
    # As coded, every (event, window) pair of a task counts: 7 pairs.
    got = {r["resource"]: (r["correlation"], r["pair_count"]) for r in
           plans.request_usage_correlation(t["task_events"], t["task_usage"]).collect()}
    assert {k: v[1] for k, v in got.items()} == {"cpu": 7, "ram": 7, "disk": 7}
    for name, want in (("cpu", 0.752549), ("ram", -0.225630), ("disk", 0.905822)):
        assert math.isclose(got[name][0], want, abs_tol=TOL)
    got_c = {r["resource"]: (r["correlation"], r["task_count"]) for r in
             plans.request_usage_correlation_corrected(t["task_events"], t["task_usage"]).collect()}
    assert all(v[1] == 3 for v in got_c.values())
    for name, want in (("cpu", 0.981981), ("ram", 0.433555), ("disk", 0.987829)):
        assert math.isclose(got_c[name][0], want, abs_tol=TOL)


def test_usage_by_priority(t):
    check(
        plans.usage_by_priority(t["task_events"], t["task_usage"]),
        [(0, 5 / 24, 1 / 6, 0.25), (9, 0.625, 0.375, 0.1875)],
    )
    check(
        plans.usage_by_priority_corrected(t["task_events"], t["task_usage"]),
        [(0, 2, 0.1875, 0.1875, 0.3125), (9, 1, 0.625, 0.375, 0.1875)],
    )


def test_eviction_resource_peaks(t):
    check(
        plans.eviction_resource_peaks(t["task_events"], t["task_usage"]),
        [("maximum_memory_usage", 1, 2, 0), ("maximum_cpu_usage", 2, 2, 1), ("maximum_disk_io_time", 1, 2, 0)],
    )
    check(
        plans.eviction_resource_peaks_corrected(t["task_events"], t["task_usage"]),
        [
            ("maximum_memory_usage", 2, 3, 2 / 3),
            ("maximum_cpu_usage", 2, 3, 2 / 3),
            ("maximum_disk_io_time", 1, 3, 1 / 3),
        ],
    )
