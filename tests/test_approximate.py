"""Approximate answers against exact ones: distinct counts within 5%, quantiles within 1% rank error."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

from pyspark.sql import functions as F

from clusterlens import analyses as A
from clusterlens.plans.jobs import SCHEDULING_DELAYS_SQL, approx_distinct_tasks_per_job
from tests.conftest import duck_for


def _rank_ok(values: list[float], answer: float, q: float) -> bool:
    n = len(values)
    at_or_below = bisect.bisect_right(values, answer)
    below = bisect.bisect_left(values, answer)
    # With ties, any rank between the first and last copy of the answer is its rank.
    target = q * n
    return below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_approx_distinct_tasks_within_five_percent(spark, sf001):
    got = dict(A.approx_distinct_tasks_per_job(spark, sf001).collect())
    exact = dict(duck_for(sf001).execute(
        "SELECT job_id, count(DISTINCT task_index) FROM task_events WHERE job_id IS NOT NULL GROUP BY job_id"
    ).fetchall())
    assert got.keys() == exact.keys()
    for job, n in exact.items():
        assert (got[job] == 0) == (n == 0)
        assert abs(got[job] - n) <= 0.05 * n, (job, got[job], n)


def test_distinct_tasks_of_many_small_jobs_one_large_and_one_without_tasks(spark):
    small = spark.range(300_000).selectExpr("id % 30000 as job_id", "cast(id div 30000 as int) as task_index")
    large = spark.range(200_000).selectExpr("50000L as job_id", "cast(id as int) as task_index")
    none = spark.range(3).selectExpr("60000L as job_id", "cast(null as int) as task_index")
    found = approx_distinct_tasks_per_job(small.unionByName(large).unionByName(none))
    exact = F.expr("case when job_id = 50000 then 200000 when job_id = 60000 then 0 else 10 end")
    assert found.count() == 30_002
    assert found.where(F.abs(F.col("approx_task_count") - exact) > 0.05 * exact).collect() == []


def test_usage_quantiles_rank_error(spark, sf001):
    con = duck_for(sf001)
    rows = con.execute("""
        WITH tp AS (
          SELECT job_id, task_index, priority FROM (
            SELECT job_id, task_index, priority, row_number() OVER (PARTITION BY job_id, task_index
              ORDER BY timestamp DESC, event_type DESC, priority DESC) AS r
            FROM task_events WHERE priority IS NOT NULL) WHERE r = 1)
        SELECT tp.priority, u.mean_cpu_usage_rate FROM tp JOIN task_usage u USING (job_id, task_index)
        WHERE u.mean_cpu_usage_rate IS NOT NULL""").fetchall()
    groups = defaultdict(list)
    for p, v in rows:
        groups[p].append(v)
    got = {r["priority"]: r for r in A.usage_quantiles_by_priority(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for p, values in groups.items():
        values.sort()
        assert got[p]["window_count"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, got[p][col], q), (p, col)


def test_scheduling_delay_by_class(spark, sf001):
    delays = duck_for(sf001).execute(f"SELECT task_scheduling_class, delay FROM ({SCHEDULING_DELAYS_SQL})").fetchall()
    groups = defaultdict(list)
    for c, d in delays:
        if c is not None:
            groups[c].append(d / 1e6)
    got = {r["task_scheduling_class"]: r for r in A.scheduling_delay_by_class(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for c, values in groups.items():
        values.sort()
        assert got[c]["task_count"] == len(values)
        assert math.isclose(got[c]["mean_delay_s"], sum(values) / len(values), rel_tol=1e-9)
        for q, col in ((0.5, "p50_delay_s"), (0.9, "p90_delay_s"), (0.99, "p99_delay_s")):
            assert _rank_ok(values, got[c][col], q), (c, col)
