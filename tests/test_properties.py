"""Properties: pre-aggregated pair statistics equal the brute-force join, whatever the row order."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clusterlens.operators.pairs import PairSeries, paired_correlations, paired_means
from clusterlens.operators.sequences import total_gap_per_key

KEYS = st.integers(min_value=0, max_value=4)
VALUES = st.one_of(st.none(), st.sampled_from([0.0, 0.125, 0.25, 0.5, 0.75, 1.0, 3.0]))
LEFT = st.lists(st.tuples(KEYS, st.integers(0, 2), st.sampled_from([0.25, 0.5, 1.0, 2.0])), min_size=0, max_size=25)
RIGHT = st.lists(st.tuples(KEYS, VALUES), min_size=0, max_size=25)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@SETTINGS
@given(left=LEFT, right=RIGHT)
def test_paired_means_equal_the_join(spark, left, right):
    lf = spark.createDataFrame(left, "k int, g int, x double")
    rf = spark.createDataFrame(right, "k int, y double")
    got = {r["g"]: r["y"] for r in paired_means(lf, rf, ["k"], ["g"], ["y"]).collect()}
    brute = {r["g"]: r["y"] for r in lf.join(rf, "k").groupBy("g").agg(F.avg("y").alias("y")).collect()}
    assert got.keys() == brute.keys()
    assert all(_close(got[g], brute[g]) for g in got)


@SETTINGS
@given(left=LEFT, right=RIGHT)
def test_paired_correlation_equals_the_join(spark, left, right):
    lf = spark.createDataFrame(left, "k int, g int, x double").repartition(3)
    rf = spark.createDataFrame(right, "k int, y double").repartition(2)
    got = paired_correlations(lf, rf, ["k"], [PairSeries("s", "x", "y")]).collect()[0]
    pairs = [(x, y) for (k1, _, x) in left for (k2, y) in right if k1 == k2 and y is not None]
    assert got["pair_count"] == len(pairs)
    xs, ys = [p[0] for p in pairs], [p[1] for p in pairs]
    if len(pairs) < 2 or len(set(xs)) < 2 or len(set(ys)) < 2:
        assert got["correlation"] is None
        return
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    cxy = sum((a - mx) * (b - my) for a, b in pairs)
    r = cxy / math.sqrt(sum((a - mx) ** 2 for a in xs) * sum((b - my) ** 2 for b in ys))
    assert math.isclose(got["correlation"], r, rel_tol=1e-9, abs_tol=1e-12)


EVENTS = st.lists(
    st.tuples(st.integers(0, 10**12), st.integers(0, 3), st.integers(0, 2)), min_size=0, max_size=30
)


@SETTINGS
@given(events=EVENTS, seed=st.integers(0, 1000))
def test_downtime_pairing_ignores_row_order(spark, events, seed):
    schema = "timestamp bigint, machine_id bigint, event_type int, platform string, cpu double, memory double"
    rows = [(t, m, e, None, None, None) for t, m, e in events]
    df = spark.createDataFrame(rows, schema)
    shuffled = df.orderBy(F.rand(seed)).repartition(4)
    a = sorted(tuple(r) for r in total_gap_per_key(df, 1000).collect())
    b = sorted(tuple(r) for r in total_gap_per_key(shuffled, 1000).collect())
    assert a == b
    for m in {m for _, m, _ in events}:
        ts = sorted((t, e) for t, mm, e in events if mm == m)
        total = sum(ts[i + 1][0] - ts[i][0] for i in range(1, len(ts) - 1, 2))
        assert (m, len(ts), total, total // 1000) in a


POINTS = st.lists(st.tuples(st.integers(0, 2), st.integers(-10, 400)), min_size=0, max_size=20)
WINDOWS = st.lists(
    st.tuples(st.integers(0, 2), st.integers(-10, 400), st.integers(0, 300), st.integers(0, 9)), min_size=0, max_size=20
)


@SETTINGS
@given(points=POINTS, windows=WINDOWS)
def test_bucketed_interval_join_finds_every_pair_once(spark, points, windows):
    from clusterlens.operators.joins import interval_join

    pf = spark.createDataFrame(points, "k int, timestamp bigint")
    rows = [(k, s, s + length, tag) for k, s, length, tag in windows]
    wf = spark.createDataFrame(rows, "k int, start_time bigint, end_time bigint, tag int")
    got = sorted(tuple(r) for r in interval_join(pf, wf, ["k"], bucket_width=16, max_span=4).collect())
    want = sorted(
        (k, t, s, e, tag) for k, t in points for k2, s, e, tag in rows if k == k2 and s <= t <= e
    )
    assert got == want


TEXT_POINTS = st.lists(st.tuples(st.integers(0, 2), st.integers(-30, 3000)), min_size=0, max_size=20)
TEXT_WINDOWS = st.lists(
    st.tuples(st.integers(0, 2), st.integers(-30, 3000), st.integers(-200, 2500), st.integers(0, 9)),
    min_size=0,
    max_size=20,
)


@SETTINGS
@given(points=TEXT_POINTS, windows=TEXT_WINDOWS)
def test_text_order_interval_join_finds_every_pair_once(spark, points, windows):
    from clusterlens.operators.joins import interval_join

    # Times of different lengths and signs, compared as text: '900' sorts after '1200'.
    pf = spark.createDataFrame(points, "k int, t bigint")
    rows = [(k, s, s + d, tag) for k, s, d, tag in windows]
    wf = spark.createDataFrame(rows, "k int, s bigint, e bigint, tag int")
    joined = interval_join(pf, wf, ["k"], point="t", start="s", end="e", max_span=3, as_text=True, text_chars=2)
    got = sorted(tuple(r) for r in joined.select("k", "t", "s", "e", "tag").collect())
    want = sorted(
        (k, t, s, e, tag)
        for k, t in points
        for k2, s, e, tag in rows
        if k == k2 and str(s) <= str(t) <= str(e)
    )
    assert got == want


@SETTINGS
@given(values=st.lists(st.integers(-(10**18), 2**63 - 1), min_size=1, max_size=30), chars=st.integers(1, 4))
def test_text_order_bucket_follows_text_order(spark, values, chars):
    from clusterlens.operators.joins import text_order_bucket

    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r["v"]: r["b"] for r in df.select("v", text_order_bucket(chars)(F.col("v")).alias("b")).collect()}
    for v in values:
        want = None if v < 0 else int(str(v)[:chars].ljust(chars, "0"))
        assert got[v] == want
    ordered = sorted((v for v in values if v >= 0), key=str)
    assert [got[v] for v in ordered] == sorted(got[v] for v in ordered)


UPSERT_BATCHES = st.lists(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 9), st.booleans()), max_size=6),
    min_size=1,
    max_size=5,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches=UPSERT_BATCHES, compact_at=st.sets(st.integers(0, 4), max_size=3))
def test_upsert_log_with_compaction_equals_a_dictionary(spark, batches, compact_at):
    import tempfile

    from pyspark.sql.types import BooleanType, LongType, StructField, StructType

    from clusterlens.streaming.sinks import DELETED, compact_upserts, read_upserts, write_batch

    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    logged = StructType([*schema.fields, StructField(DELETED, BooleanType())])
    table = f"{tempfile.mkdtemp(prefix='clusterlens-upsert-prop-')}/t"
    model = {}
    for i, rows in enumerate(batches):
        last = {}
        for k, v, deleted in rows:
            last[k] = (v, deleted)  # one row per key and batch, as a keyed aggregation emits
        write_batch(spark.createDataFrame([(k, v, d) for k, (v, d) in last.items()], logged), table, i)
        for k, (v, deleted) in last.items():
            if deleted:
                model.pop(k, None)
            else:
                model[k] = v
        if i in compact_at:
            compact_upserts(spark, table, ["k"], schema, i)
    got = {r["k"]: r["v"] for r in read_upserts(spark, table, ["k"], schema).collect()}
    assert got == model
