"""Plan shape: no Python row UDFs, no Cartesian products, one scan per table, pushed filters."""

from __future__ import annotations

import os

import pytest

from clusterlens import analyses as A


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


@pytest.mark.parametrize(
    "name",
    [
        "priority_by_scheduling_class",
        "usage_by_priority",
        "request_usage_correlation",
        "eviction_resource_peaks",
        "lost_compute_power",
        "lost_compute_power_corrected",
        "request_usage_correlation_corrected",
    ],
)
def test_no_row_udfs_or_cartesian_products(spark, folder, name):
    plan = _plan(getattr(A, name)(spark, folder))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_pair_correlation_scans_each_table_once(spark, folder):
    plan = _plan(A.request_usage_correlation(spark, folder))
    assert plan.count("task_usage.parquet") == 1
    assert plan.count("task_events.parquet") == 1


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = _plan(A.evictions_by_priority(spark, folder))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,2)]" in plan
    assert "ReadSchema: struct<event_type:int,priority:int>" in plan


def test_pair_means_join_one_row_per_key(spark, folder):
    # The join inputs are aggregates, not raw event and usage rows.
    plan = A.usage_by_priority(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert plan.count("Aggregate", join_at) >= 2


def test_machine_slots_are_not_joined_with_each_other(spark, folder):
    # Only the thresholds, one row per machine, are joined to the slots.
    plan = A.machine_peak_eviction_correlation(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
