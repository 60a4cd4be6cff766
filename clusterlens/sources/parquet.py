"""Parquet copies of the trace tables, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterlens.schemas import SCHEMAS


def read_trace_parquet(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read one trace table stored as Parquet at ``path``, projected to its schema.

    The select keeps the column order of the schema and lets Catalyst prune
    unused columns at the scan.
    """
    schema = SCHEMAS[table]
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_trace(spark: SparkSession, folder: str, tables=None) -> dict[str, DataFrame]:
    """Open the trace tables stored as ``<folder>/<table>.parquet``."""
    names = tables or tuple(SCHEMAS)
    return {name: read_trace_parquet(spark, name, f"{folder}/{name}.parquet") for name in names}
