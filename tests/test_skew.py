"""A key holding a third of all rows: exact results, and its work spread over several partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clusterlens.operators.joins import interval_join, join_job_tasks, with_likely_keys
from clusterlens.operators.sequences import machine_outages, sequenced, total_gap_per_key

HOUR = 3_600_000_000
MACHINE_SCHEMA = "timestamp bigint, machine_id bigint, event_type int, platform string, cpu double, memory double"


def _machine_events(seed: int = 7):
    # Made-up events: machine 0 holds a third of them, spread over 60 hours,
    # with repeated rows; 200 other machines share the rest.
    rnd = random.Random(seed)
    rows = []
    for _ in range(1200):
        rows.append((rnd.randrange(0, 60 * HOUR), 0, rnd.randrange(0, 3), "p", 0.5, 0.25))
    rows += rows[:50]
    for _ in range(2500):
        rows.append((rnd.randrange(0, 60 * HOUR), rnd.randrange(1, 201), rnd.randrange(0, 3), None, None, None))
    return rows


def test_hot_machine_gap_sum_is_exact(spark):
    rows = _machine_events()
    df = spark.createDataFrame(rows, MACHINE_SCHEMA).repartition(8)
    got = {r["machine_id"]: (r["event_count"], r["total_gap"]) for r in total_gap_per_key(df).collect()}
    for m in (0, 1, 2):
        ts = sorted((t, e, p or "", c or 0.0, mem or 0.0) for t, mm, e, p, c, mem in rows if mm == m)
        total = sum(ts[i + 1][0] - ts[i][0] for i in range(1, len(ts) - 1, 2))
        assert got[m] == (len(ts), total)


def test_hot_machine_is_numbered_in_several_partitions(spark):
    df = spark.createDataFrame(_machine_events(), MACHINE_SCHEMA).repartition(8)
    # Small test data would otherwise be coalesced into one partition.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        numbered = sequenced(df).where(F.col("machine_id") == 0)
        parts = [r["p"] for r in numbered.select(F.spark_partition_id().alias("p")).collect()]
        ranks = sorted(r["rn"] for r in numbered.select("rn").collect())
    finally:
        spark.conf.set(key, before)
    assert len(set(parts)) > 1
    assert ranks == list(range(1, len(ranks) + 1))


def test_hot_task_interval_join_is_exact(spark):
    # Made-up windows and points: task 0 holds a third of both, five-minute
    # windows every five minutes over 40 hours, repeated points included.
    rnd = random.Random(11)
    five = 300_000_000
    windows = [(0, i * five, (i + 1) * five, i) for i in range(480)]
    windows += [(k, rnd.randrange(0, 40 * HOUR), 0, k) for k in range(1, 961)]
    windows = [(k, s, e if e else s + five, tag) for k, s, e, tag in windows]
    points = [(0, rnd.randrange(0, 40 * HOUR)) for _ in range(300)]
    points += points[:20] + [(rnd.randrange(1, 961), rnd.randrange(0, 40 * HOUR)) for _ in range(600)]
    pf = spark.createDataFrame(points, "k int, timestamp bigint").repartition(8)
    wf = spark.createDataFrame(windows, "k int, start_time bigint, end_time bigint, tag int").repartition(8)
    got = sorted(tuple(r) for r in interval_join(pf, wf, ["k"]).collect())
    by_key = {}
    for k, s, e, tag in windows:
        by_key.setdefault(k, []).append((s, e, tag))
    want = sorted((k, t, s, e, tag) for k, t in points for s, e, tag in by_key.get(k, []) if s <= t <= e)
    assert got == want


def test_hot_task_text_order_join_is_exact(spark):
    # Made-up windows and points around the 11/12/13-digit boundaries of
    # microsecond times; task 0 holds a third of both.
    rnd = random.Random(5)
    five = 300_000_000
    starts = [99_000_000_000 + i * five for i in range(40)] + [999_000_000_000 + i * five for i in range(40)]
    starts += [2_000_000_000_000 + i * five for i in range(80)]
    windows = [(0, s, s + five, i) for i, s in enumerate(starts)]
    windows += [(k, rnd.choice(starts), 0, k) for k in range(1, 321)]
    windows = [(k, s, e if e else s + five, tag) for k, s, e, tag in windows]
    points = [(0, rnd.choice(starts) + rnd.randrange(0, five)) for _ in range(100)] + [(0, 1_000_000_000_000)]
    points += points[:10] + [(rnd.randrange(1, 321), rnd.choice(starts) + 7) for _ in range(200)]
    pf = spark.createDataFrame(points, "k int, timestamp bigint").repartition(8)
    wf = spark.createDataFrame(windows, "k int, start_time bigint, end_time bigint, tag int").repartition(8)
    got = sorted(tuple(r) for r in interval_join(pf, wf, ["k"], as_text=True).collect())
    by_key = {}
    for k, s, e, tag in windows:
        by_key.setdefault(k, []).append((s, e, tag))
    want = sorted(
        (k, t, s, e, tag) for k, t in points for s, e, tag in by_key.get(k, []) if str(s) <= str(t) <= str(e)
    )
    assert got == want


def test_hot_job_is_joined_in_parts(spark):
    # Made-up events: job 0 holds a third of all task events.
    jobs = spark.range(200).selectExpr("id % 100 as job_id", "id as timestamp", "0 as event_type", "1 as job_scheduling_class")
    tasks = spark.range(3000).selectExpr(
        "if(id < 1000, 0L, id % 100) as job_id", "cast(id as int) as task_index", "id as timestamp", "1 as event_type", "2 as priority"
    )
    keys = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = [spark.conf.get(k) for k in keys]
    for key, value in zip(keys, ("false", "-1")):
        spark.conf.set(key, value)
    try:
        split, whole = join_job_tasks(jobs, tasks, part_rows=200), join_job_tasks(jobs, tasks)
        assert split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty() and split.count() == 6000
        hot = split.where("job_id = 0").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for key, value in zip(keys, before):
            spark.conf.set(key, value)
    assert hot > 1


def test_outages_can_be_compared_with_other_tables(spark):
    outages = machine_outages(spark.createDataFrame(_machine_events(), MACHINE_SCHEMA))
    assert outages.exceptAll(outages).isEmpty()


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    large = spark.range(20_000).selectExpr("id % 5000 as job_id", "cast(id % 2 as int) as task_index", "id as v")
    odd = large.unionByName(spark.sql("select cast(null as bigint) job_id, 0 task_index, 1L v"))
    small = spark.range(0, 5000, 50).selectExpr("cast(id as int) as job_id", "0L as task_index")
    key = ["job_id", "task_index"]
    kept = with_likely_keys(odd, small.unionByName(small), key)
    assert kept.columns == odd.columns
    assert sorted(kept.join(small, key).select("v").collect()) == sorted(odd.join(small, key).select("v").collect())
    assert 400 <= kept.count() < 450
    assert with_likely_keys(odd, small.limit(0), key).count() == 0
