"""Accounts that balance, recommendations within their error, and the quality of the eviction forecast."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clusterlens import analyses as A
from clusterlens import plans
from clusterlens.plans.forecast import LEARNING_MICROS
from clusterlens.schemas import SCHEMAS
from clusterlens.sources import load_trace
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_user_accounts_add_up_to_the_whole_trace(spark, folder_name, request):
    folder = request.getfixturevalue(folder_name)
    found = A.user_resource_accounts(spark, folder).agg(
        *[F.sum(c) for c in ("job_count", "task_count", "cpu_hours_used", "memory_hours_used")]
    ).first()
    want = duck_for(folder).execute("""
        SELECT (SELECT count(*) FROM (SELECT job_id FROM job_events UNION SELECT job_id FROM task_events UNION SELECT job_id FROM task_usage)),
               (SELECT count(*) FROM (SELECT job_id, task_index FROM task_events UNION SELECT job_id, task_index FROM task_usage)),
               sum(mean_cpu_usage_rate * (end_time - start_time)) / 3.6e9, sum(assigned_memory_usage * (end_time - start_time)) / 3.6e9
        FROM (SELECT DISTINCT * FROM task_usage) WHERE end_time > start_time""").fetchone()
    assert tuple(found) == pytest.approx(want)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_recommended_requests_cover_99_percent(spark, folder_name, request):
    folder = request.getfixturevalue(folder_name)
    values = duck_for(folder).execute("""
        WITH j AS (SELECT job_id, arg_max(logical_job_name, (timestamp, event_type, logical_job_name)) AS name
                   FROM job_events WHERE logical_job_name IS NOT NULL GROUP BY job_id)
        SELECT name, list(maximum_cpu_usage), list(maximum_memory_usage), count(DISTINCT (job_id, task_index))
        FROM (SELECT DISTINCT * FROM task_usage) JOIN j USING (job_id) GROUP BY name""").fetchall()
    found = {r.logical_job_name: r for r in A.request_recommendations(spark, folder).collect()}
    assert len(found) == len(values)
    for name, cpu, memory, tasks in values:
        row = found[name]
        assert row.task_count == tasks
        for got, all_values in ((row.needed_cpu, cpu), (row.needed_memory, memory)):
            v = np.array([x for x in all_values if x is not None])
            assert got is None if not len(v) else got in v and (v <= got).mean() >= 0.985 and (v < got).mean() < 0.995


def test_daily_sketches_merge_after_being_stored(spark, sf001, tmp_path):
    t = load_trace(spark, sf001)
    plans.daily_usage_sketches(t["job_events"], t["task_usage"]).write.parquet(str(tmp_path / "sketches"))
    stored = spark.read.parquet(str(tmp_path / "sketches"))
    assert stored.select("day").distinct().count() > 20
    whole = plans.merged_sketches(stored, "cpu_sketch", "memory_sketch").select(
        "windows", F.kll_sketch_get_quantile_double("cpu_sketch", F.lit(0.5)).alias("median")
    ).first()
    named = t["job_events"].where("logical_job_name is not null").select("job_id").distinct()
    peaks = np.array([r[0] for r in t["task_usage"].distinct().join(named, "job_id").select("maximum_cpu_usage").collect()], dtype=float)
    assert whole["windows"] == len(peaks)
    peaks = peaks[~np.isnan(peaks)]
    assert abs((peaks <= whole["median"]).mean() - 0.5) < 0.01


def _ranking_quality(evicted, score) -> float:
    """The chance that an evicted task scores higher than another one, ties counting half."""
    evicted, score = np.array(evicted, dtype=bool), np.array(score)
    _, place, count = np.unique(score, return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - (count - 1) / 2)[place]
    n = evicted.sum()
    return (rank[evicted].sum() - n * (n + 1) / 2) / n / (len(evicted) - n)


def test_eviction_forecast_ranks_as_well_as_priorities_do(spark):
    folder = os.path.join(data_root(), "sf0.1")
    found = A.eviction_forecast(spark, folder).collect()
    baseline = duckdb.connect().execute(f"""
        WITH s AS (SELECT job_id, task_index, min(timestamp) AS t, min_by(priority, (timestamp, -priority)) AS p
                   FROM '{folder}/task_events.parquet' WHERE event_type = 0 GROUP BY job_id, task_index),
        e AS (SELECT job_id, task_index, max(CAST(timestamp < {LEARNING_MICROS} AS INT)) AS early
              FROM '{folder}/task_events.parquet' WHERE event_type = 2 GROUP BY job_id, task_index),
        b AS (SELECT p, avg(coalesce(early, 0)) AS share FROM s LEFT JOIN e USING (job_id, task_index) WHERE t < {LEARNING_MICROS} GROUP BY p)
        SELECT job_id, task_index, coalesce(share, 0), early IS NOT NULL FROM s LEFT JOIN e USING (job_id, task_index) LEFT JOIN b USING (p)
        WHERE t >= {LEARNING_MICROS} AND t < 9223372036854775807""").fetchall()
    assert {(r.job_id, r.task_index, bool(r.evicted)) for r in found} == {(j, i, e) for j, i, _, e in baseline}
    assert all(0 <= r.eviction_probability <= 1 for r in found)
    ours = _ranking_quality([r.evicted for r in found], [r.eviction_probability for r in found])
    assert ours >= _ranking_quality([r[3] for r in baseline], [r[2] for r in baseline]) - 0.03


def test_forecast_in_a_session_that_has_observed_metrics(spark, sf001):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    assert A.eviction_forecast(spark, sf001).count() > 0 and A.eviction_forecast(spark, sf001).collect()


def test_forecast_without_evictions_or_rows(spark, sf001):
    events = load_trace(spark, sf001)["task_events"]
    calm = plans.eviction_forecast(events.where("event_type != 2")).collect()
    assert calm and {r.eviction_probability for r in calm} == {0.0}
    assert plans.eviction_forecast(spark.createDataFrame([], SCHEMAS["task_events"])).collect() == []
