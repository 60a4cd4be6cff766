"""Column expressions: flooring, integer division, latest values, safe correlation."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from clusterlens.functions import floor_decimals, integer_ratio, latest, pearson_pairs


def test_floor_decimals_matches_double_arithmetic(spark):
    values = [0.29, -1.234, 0.0, 2.5, 1e300, -1e300, float("nan"), float("inf"), float("-inf"), None, 123.456]
    df = spark.createDataFrame([(v,) for v in values], StructType([StructField("x", DoubleType())]))
    got = [r[0] for r in df.select(floor_decimals("x", 2)).collect()]
    for v, g in zip(values, got):
        if v is None:
            assert g is None
        elif math.isnan(v):
            assert math.isnan(g)
        elif math.isinf(v) or abs(v) > 1e15:
            assert g == (v * 100) / 100
        else:
            assert g == math.floor(v * 100) / 100, (v, g)
    assert got[0] == 0.28 and got[1] == -1.24


def test_integer_ratio_truncates_and_guards_zero(spark):
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])
    df = spark.createDataFrame([(7, 2), (-7, 2), (1, 3), (5, 0), (None, 1)], schema)
    assert [r[0] for r in df.select(integer_ratio("a", "b")).collect()] == [3, -3, 0, None, None]


def test_latest_breaks_ties_by_value_and_skips_nulls(spark):
    schema = StructType(
        [StructField("k", IntegerType()), StructField("timestamp", LongType()),
         StructField("event_type", IntegerType()), StructField("v", DoubleType())]
    )
    rows = [(1, 5, 1, 0.2), (1, 5, 1, 0.7), (1, 9, 0, None), (1, 5, 0, 0.9), (2, 1, 0, None)]
    df = spark.createDataFrame(rows, schema)
    got = dict(df.groupBy("k").agg(latest("v", "timestamp", "event_type").alias("v")).collect())
    assert got == {1: 0.7, 2: None}


def test_pearson_is_null_for_constant_or_single_pair(spark):
    schema = StructType([StructField("g", IntegerType()), StructField("x", DoubleType()), StructField("y", DoubleType())])
    rows = [(1, 0.1, 1.0), (1, 0.1, 2.0), (1, 0.1, 3.0), (2, 1.0, 5.0), (3, 1.0, 1.0), (3, 2.0, 3.0), (3, 3.0, None)]
    df = spark.createDataFrame(rows, schema)
    got = dict(df.groupBy("g").agg(pearson_pairs("x", "y")).collect())
    assert got[1] is None and got[2] is None
    assert math.isclose(got[3], 1.0)
    assert df.where(F.col("g") == 1).count() == 3
