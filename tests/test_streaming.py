"""Streaming jobs: late rows, upserts, and restarts from saved progress."""

from __future__ import annotations

import os
import re
import tempfile

from clusterlens import operators as ops
from clusterlens import plans
from clusterlens import streaming as S
from clusterlens.schemas import SCHEMAS


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


class Landing:
    """Files landing in a folder, one increment at a time."""

    def __init__(self, spark, table):
        self.spark = spark
        self.table = table
        self.root = tempfile.mkdtemp(prefix="clusterlens-stream-")
        self.source = f"{self.root}/source"
        self.count = 0
        self.rows = []

    def land(self, rows):
        df = self.spark.createDataFrame(rows, SCHEMAS[self.table]).coalesce(1)
        df.write.parquet(f"{self.source}/increment={self.count:04d}")
        self.count += 1
        self.rows += rows

    def stream(self):
        return S.read_stream(self.spark, self.table, self.source, max_files_per_trigger=1)

    def all(self):
        return self.spark.createDataFrame(self.rows, SCHEMAS[self.table])


def _me(t, m, e):
    return (t, m, e, "p", 0.5, 0.5)


def test_late_rows_correct_earlier_outages(spark):
    feed = Landing(spark, "machine_events")
    out, ckpt = f"{feed.root}/out", f"{feed.root}/ckpt"
    feed.land([_me(0, 1, 0), _me(100, 1, 1), _me(500, 1, 0), _me(0, 2, 0), _me(50, 2, 1)])
    S.start_machine_outages(feed.stream(), out, ckpt).awaitTermination()
    assert _sorted(S.read_machine_outages(spark, out)) == [(1, 100, 500, 400)]
    # A late REMOVE and ADD land between machine 1's events; machine 2 comes back.
    feed.land([_me(300, 1, 1), _me(200, 1, 0), _me(80, 2, 0), _me(90, 2, 2)])
    S.start_machine_outages(feed.stream(), out, ckpt).awaitTermination()
    got = _sorted(S.read_machine_outages(spark, out))
    assert got == [(1, 100, 200, 100), (1, 300, 500, 200), (2, 50, 80, 30)]
    assert got == _sorted(ops.machine_outages(feed.all()))


def test_withdrawn_outage_leaves_no_row(spark):
    feed = Landing(spark, "machine_events")
    out, ckpt = f"{feed.root}/out", f"{feed.root}/ckpt"
    feed.land([_me(100, 7, 1), _me(500, 7, 0)])
    S.start_machine_outages(feed.stream(), out, ckpt).awaitTermination()
    feed.land([_me(300, 7, 5)])  # a made-up unknown event type breaks the pair
    S.start_machine_outages(feed.stream(), out, ckpt).awaitTermination()
    assert _sorted(S.read_machine_outages(spark, out)) == []


def _te(t, job, task, machine, event, priority, cpu=0.1):
    return (t, None, job, task, machine, event, "u", 0, priority, cpu, 0.2, 0.3, 0)


def test_late_task_row_does_not_overwrite_newer_state(spark):
    feed = Landing(spark, "task_events")
    out, ckpt = f"{feed.root}/out", f"{feed.root}/ckpt"
    feed.land([_te(100, 1, 0, 5, 0, 3), _te(900, 1, 0, 6, 2, 7, cpu=0.4)])
    S.start_task_latest_state(feed.stream(), out, ckpt).awaitTermination()
    feed.land([_te(500, 1, 0, 9, 1, 1, cpu=0.9), _te(50, 1, 1, None, 0, 2)])
    S.start_task_latest_state(feed.stream(), out, ckpt).awaitTermination()
    got = {(r["job_id"], r["task_index"]): r for r in S.read_task_latest_state(spark, out).collect()}
    assert got[(1, 0)]["priority"] == 7 and got[(1, 0)]["machine_id"] == 6
    assert got[(1, 0)]["resource_request_cpu_cores"] == 0.4
    assert got[(1, 0)]["event_count"] == 3 and got[(1, 0)]["eviction_count"] == 1
    assert _sorted(S.read_task_latest_state(spark, out)) == _sorted(ops.task_latest_state(feed.all()))


def test_late_rows_correct_runs_already_reported(spark):
    feed = Landing(spark, "task_events")
    out, ckpt = f"{feed.root}/out", f"{feed.root}/ckpt"
    feed.land([_te(t, 1, 0, 5, 1, 0) for t in (100, 900)] + [_te(100, 1, 1, 6, 1, 0)])
    S.start_task_runs(feed.stream(), out, ckpt).awaitTermination()
    # Open runs are reported at once.
    assert _sorted(S.read_task_runs(spark, out)) == [
        (1, 0, 100, 5, None, None, None), (1, 0, 900, 5, None, None, None), (1, 1, 100, 6, None, None, None)
    ]
    feed.land([_te(800, 1, 0, 5, 4, 0), _te(950, 1, 1, 6, 2, 0)])
    S.start_task_runs(feed.stream(), out, ckpt).awaitTermination()
    # Late rows split task 0's first run and end it earlier; a repeat changes nothing.
    feed.land([_te(500, 1, 0, 7, 1, 0), _te(300, 1, 0, 5, 3, 0), _te(300, 1, 0, 5, 3, 0), _te(100, 1, 1, 9, 1, 0)])
    S.start_task_runs(feed.stream(), out, ckpt).awaitTermination()
    got = _sorted(S.read_task_runs(spark, out))
    assert got == [
        (1, 0, 100, 5, 300, 3, 200), (1, 0, 500, 7, 800, 4, 300), (1, 0, 900, 5, None, None, None), (1, 1, 100, 9, 950, 2, 850)
    ]
    assert got == _sorted(plans.task_runs(feed.all()))


def test_restart_counts_every_row_once(spark):
    feed = Landing(spark, "task_events")
    out, ckpt = f"{feed.root}/out", f"{feed.root}/ckpt"
    feed.land([_te(10, 1, 0, 1, 2, 0), _te(20, 1, 1, 1, 2, 0), _te(30, 2, 0, 1, 2, 5)])
    feed.land([_te(40, 2, 1, 1, 2, 5), _te(40, 2, 1, 1, 2, 5)])  # an exact repeat counts twice
    S.start_evictions_by_priority(feed.stream(), out, ckpt).awaitTermination()
    S.start_evictions_by_priority(feed.stream(), out, ckpt).awaitTermination()  # nothing new
    feed.land([_te(5, 3, 0, 1, 2, None)])
    S.start_evictions_by_priority(feed.stream(), out, ckpt).awaitTermination()
    got = _sorted(S.read_evictions_by_priority(spark, out))
    assert got == _sorted(plans.evictions_by_priority(feed.all()))
    assert sorted(got, key=repr) == sorted([(0, 2), (5, 3), (None, 1)], key=repr)


def test_hourly_counts_include_rows_days_late(spark):
    feed = Landing(spark, "task_events")
    out, ckpt = f"{feed.root}/out", f"{feed.root}/ckpt"
    hour = 3_600_000_000
    feed.land([_te(0, 1, 0, 1, 0, 0), _te(50 * hour + 5, 1, 0, 1, 1, 0), _te(2**63 - 1, 1, 0, 1, 4, 0)])
    S.start_task_events_per_hour(feed.stream(), out, ckpt).awaitTermination()
    feed.land([_te(30 * hour + 1, 1, 1, 1, 0, 0), _te(0, 1, 2, 1, 0, 0)])  # 20 and 50 hours late
    S.start_task_events_per_hour(feed.stream(), out, ckpt).awaitTermination()
    got = _sorted(S.read_task_events_per_hour(spark, out))
    assert got == sorted([(0, 0, 2), (30 * hour, 0, 1), (50 * hour, 1, 1)], key=repr)


def test_hourly_counts_do_not_depend_on_how_the_stream_is_cut(spark):
    hour = 3_600_000_000
    rows = [_te(t * hour + 9, 1, i, 1, i % 2, 0) for i, t in enumerate((690, 3, 3, 400, 0, 690, 3, 120))]
    expected = sorted([(690, 0, 1), (690, 1, 1), (3, 1, 1), (3, 0, 2), (400, 1, 1), (0, 0, 1), (120, 1, 1)])
    for cuts in ((1, 2), (4, 7)):
        feed = Landing(spark, "task_events")
        out, ckpt = f"{feed.root}/out", f"{feed.root}/ckpt"
        for a, b in zip((0, *cuts), (*cuts, len(rows))):
            feed.land(rows[a:b])
            S.start_task_events_per_hour(feed.stream(), out, ckpt).awaitTermination()
        got = sorted(tuple(r) for r in S.read_task_events_per_hour(spark, out).collect())
        assert got == sorted((h * hour, e, n) for h, e, n in expected)


def test_usage_pairs_complete_in_either_order(spark):
    events = Landing(spark, "task_events")
    usage = Landing(spark, "task_usage")
    out, ckpt = f"{events.root}/out", f"{events.root}/ckpt"

    def u(job, task, a, c, d):
        row = [None] * 20
        row[0], row[1], row[2], row[3], row[4] = 0, 300, job, task, 1
        row[5], row[7], row[12] = c, a, d
        return tuple(row)

    events.land([_te(1, 1, 0, 1, 0, 4)])
    usage.land([u(2, 0, 0.5, 0.25, 0.125)])
    S.start_usage_by_priority(events.stream(), usage.stream(), out, ckpt).awaitTermination()
    events.land([_te(2, 2, 0, 1, 0, 9), _te(3, 1, 0, 1, 1, 4)])
    usage.land([u(1, 0, 0.25, None, 0.5)])
    S.start_usage_by_priority(events.stream(), usage.stream(), out, ckpt).awaitTermination()
    got = _sorted(S.read_usage_by_priority(spark, out))
    assert got == _sorted(plans.usage_by_priority(events.all(), usage.all()))
    assert got == sorted([(4, 0.25, None, 0.5), (9, 0.5, 0.25, 0.125)], key=repr)


def test_usage_statistics_add_up_over_bases_without_stream_state(spark):
    events, usage = Landing(spark, "task_events"), Landing(spark, "task_usage")
    out, ckpt = f"{events.root}/out", f"{events.root}/ckpt"
    for i in range(3):
        events.land([_te(i, 1, 0, 1, 0, i % 2)])
        usage.land([(0, 300, 1, 0, 1, 0.25 * i, None, 0.5, *[None] * 12)])
        S.start_usage_by_priority(events.stream(), usage.stream(), out, ckpt, compact_every=2).awaitTermination()
    assert _sorted(S.read_usage_by_priority(spark, out)) == _sorted(plans.usage_by_priority(events.all(), usage.all()))
    assert not os.path.exists(f"{ckpt}/state")


def test_compacted_state_reads_only_the_newest_base_and_later_batches(spark):
    feed = Landing(spark, "task_events")
    out, ckpt = f"{feed.root}/out", f"{feed.root}/ckpt"
    feed.land([_te(100, 1, 0, 5, 0, 3), _te(100, 1, 1, 5, 0, 3)])
    feed.land([_te(900, 1, 0, 6, 2, 7, cpu=0.4)])
    feed.land([_te(50, 1, 1, None, 0, 2)])  # late: must not overwrite the newer state
    feed.land([_te(300, 2, 0, 8, 1, 1)])
    feed.land([_te(950, 1, 0, 6, 4, 7)])
    S.start_task_latest_state(feed.stream(), out, ckpt, compact_every=2).awaitTermination()
    current = S.read_task_latest_state(spark, out)
    assert _sorted(current) == _sorted(ops.task_latest_state(feed.all()))
    files = current.inputFiles()
    assert any("base_id=3" in f for f in files)
    assert not any(f"batch_id={i}/" in f for f in files for i in range(4))


def test_compacted_outage_logs_give_the_batch_outages(spark):
    feed = Landing(spark, "machine_events")
    out, ckpt = f"{feed.root}/out", f"{feed.root}/ckpt"
    feed.land([_me(10, 1, 0), _me(20, 1, 1)])
    feed.land([_me(40, 1, 0), _me(15, 2, 1)])
    feed.land([_me(30, 1, 1), _me(25, 2, 0)])  # late rows that make new adjacencies
    feed.land([_me(35, 1, 1)])  # a later remove splits the outage found before
    feed.land([_me(60, 2, 1), _me(70, 2, 0)])
    S.start_machine_outages(feed.stream(), out, ckpt, compact_every=2).awaitTermination()
    got = S.read_machine_outages(spark, out)
    assert _sorted(got) == _sorted(ops.machine_outages(feed.all()))
    files = got.inputFiles()
    assert any("base_id=3" in f for f in files)
    assert not any(f"batch_id={i}/" in f for f in files for i in range(4))


def test_stream_of_gzip_csv_parts(spark):
    root = tempfile.mkdtemp(prefix="clusterlens-csv-stream-")
    source, out, ckpt = f"{root}/source", f"{root}/out", f"{root}/ckpt"
    first = [_me(10, 1, 0), (20, 2, 0, "q", 0.25, None)]
    second = [_me(30, 3, 0), (40, 4, 0, None, None, 0.5)]
    for i, rows in enumerate((first, second)):
        df = spark.createDataFrame(rows, SCHEMAS["machine_events"]).coalesce(1)
        df.write.option("header", "false").option("compression", "gzip").csv(f"{source}/part={i}")
        stream = S.read_stream(spark, "machine_events", f"{source}/part=*", fmt="csv")
        S.start_cpu_distribution(stream, out, ckpt).awaitTermination()
    got = _sorted(S.read_cpu_distribution(spark, out))
    assert got == _sorted(plans.cpu_distribution(spark.createDataFrame(first + second, SCHEMAS["machine_events"])))
    assert got == sorted([(0.25, 1), (0.5, 2)], key=repr)


def test_replayed_compaction_rewrites_the_same_base(spark):
    from pyspark.sql.types import LongType, StructField, StructType

    from clusterlens.streaming.sinks import compact_upserts, read_upserts, write_batch

    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    table = f"{tempfile.mkdtemp(prefix='clusterlens-upserts-')}/t"
    batches = [[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 22)]]
    for i, rows in enumerate(batches[:3]):
        write_batch(spark.createDataFrame(rows, schema), table, i)
    compact_upserts(spark, table, ["k"], schema, 2)
    compact_upserts(spark, table, ["k"], schema, 2)  # a replay of the same batch
    write_batch(spark.createDataFrame(batches[3], schema), table, 3)
    got = sorted(tuple(r) for r in read_upserts(spark, table, ["k"], schema).collect())
    assert got == [(1, 11), (2, 22), (3, 30)]


def test_a_batch_reads_only_the_touched_part_of_the_event_log(spark, capsys):
    from clusterlens.streaming.jobs import touched_history

    feed = Landing(spark, "machine_events")
    out, ckpt = f"{feed.root}/out", f"{feed.root}/ckpt"
    feed.land([_me(10 * m + e, m, e) for m in range(1, 40) for e in (0, 1)])
    feed.land([(5, 3, 2, "p", 0.5, 0.5)])  # an update alone touches no machine
    feed.land([_me(900, 7, 0)])
    S.start_machine_outages(feed.stream(), out, ckpt).awaitTermination()
    assert _sorted(S.read_machine_outages(spark, out)) == [(7, 71, 900, 829)]
    machines, history = touched_history(spark, f"{out}/events", 2)
    assert _sorted(machines) == [(7,)]
    assert _sorted(history) == [(70, 7, 0), (71, 7, 1), (900, 7, 0)]
    history.explain()
    assert re.search(r"PartitionFilters: \[[^\]]*machine_part#\d+ = \d+", capsys.readouterr().out)
    assert _sorted(touched_history(spark, f"{out}/events", 1)[1]) == []
