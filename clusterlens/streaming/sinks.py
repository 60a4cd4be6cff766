"""Result tables written by streaming queries, and how to read their current state.

Every micro-batch is written under ``<table>/batch_id=<n>``. A replayed batch
(after a failure, Spark re-runs the same batch id with the same input)
overwrites its own folder, so together with the query's checkpoint every
input row is counted exactly once.

Two layouts are used:

* *snapshot* tables hold the complete result in every batch folder (for
  results with few rows, such as one row per priority); the current table
  is the newest folder;
* *upsert log* tables hold, per batch, the rows whose key changed, with
  their full new values; the current table keeps, for every key, its row
  from the newest batch that wrote it. A key whose value was withdrawn is
  written as a tombstone row flagged ``_deleted``.

A log grows by one folder per batch, so it is compacted now and then: the
current table as of batch ``n`` (for an append-only log, all its rows) is
written under ``base_id=<n>``, and readers take the newest complete base
plus the batches after it. Nothing is deleted; older folders are simply no
longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
BASE = "base_id"
DELETED = "_deleted"


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH}={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt.

    With ``partition_by``, rows lie in one subfolder per value of that column,
    so that readers that filter on it open only those.
    """
    _write(df, batch_folder(table, batch_id), partition_by)


def _write(df: DataFrame, folder: str, partition_by: str | None) -> None:
    if partition_by is None:
        df.write.mode("overwrite").parquet(folder)
    else:
        df.hint("rebalance", F.col(partition_by)).write.mode("overwrite").partitionBy(partition_by).parquet(folder)


def _complete_ids(spark: SparkSession, table: str, prefix: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches completely written to ``table`` (folders holding a success marker)."""
    return _complete_ids(spark, table, BATCH)


def base_ids(spark: SparkSession, table: str) -> list[int]:
    """Batch ids at which complete compacted bases of ``table`` were written."""
    return _complete_ids(spark, table, BASE)


def _reader(spark: SparkSession, schema):
    return spark.read if schema is None else spark.read.schema(schema)


def read_batches(spark: SparkSession, table: str, ids: list[int], schema=None) -> DataFrame:
    """The rows of the listed batch folders, with their ``batch_id``.

    Only folders known to be complete are named, so a batch that is still
    being written is never half read. A partitioned table needs its ``schema``,
    since an empty batch of it holds no file to take it from.
    """
    return _reader(spark, schema).option("basePath", table).parquet(*[batch_folder(table, i) for i in ids])


def read_snapshot(spark: SparkSession, table: str, schema) -> DataFrame:
    """The newest complete snapshot written to ``table``; empty when there is none."""
    ids = batch_ids(spark, table)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(table, ids[-1]))


def read_log(
    spark: SparkSession, table: str, upto: int | None = None, base_below: int | None = None, schema=None
) -> DataFrame | None:
    """The rows of the newest complete base of ``table`` and of the batches after it.

    Base rows carry the base's batch id in ``batch_id``. With ``upto``,
    batches after it are left out; with ``base_below``, only bases written
    before that batch are used (so a base being rewritten is not read).
    None when nothing has been written.
    """
    bases = [
        b
        for b in base_ids(spark, table)
        if (upto is None or b <= upto) and (base_below is None or b < base_below)
    ]
    since = bases[-1] if bases else -1
    ids = [i for i in batch_ids(spark, table) if i > since and (upto is None or i <= upto)]
    parts = []
    if bases:
        base = _reader(spark, schema).parquet(f"{table.rstrip('/')}/{BASE}={since}")
        parts.append(base.withColumn(BATCH, F.lit(since)))
    if ids:
        parts.append(read_batches(spark, table, ids, schema))
    if not parts:
        return None
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p, allowMissingColumns=True)
    return log


def write_base(df: DataFrame, table: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write ``df`` as the base of ``table`` as of ``batch_id``; a replay rewrites it."""
    _write(df, f"{table.rstrip('/')}/{BASE}={int(batch_id)}", partition_by)


def read_upserts(
    spark: SparkSession, table: str, key: list[str], schema, base_below: int | None = None
) -> DataFrame:
    """The current rows of an upsert log: per key, the row of the newest batch that wrote it.

    Reads the newest compacted base, if any, and the batches written after
    it. ``max_by`` over the batch id is a partial aggregate, so each
    partition ships one row per key however many batches touched it.
    """
    log = read_log(spark, table, base_below=base_below)
    if log is None:
        return spark.createDataFrame([], schema)
    values = [c for c in schema.fieldNames() if c not in key]
    carried = values + ([DELETED] if DELETED in log.columns else [])
    latest = log.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(BATCH)).alias("_row")
    )
    if DELETED in log.columns:
        latest = latest.where(~F.coalesce(F.col(f"_row.{DELETED}"), F.lit(False)))
    return latest.select(*[F.col(k) for k in key], *[F.col(f"_row.{c}").alias(c) for c in values]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


def compact_upserts(spark: SparkSession, table: str, key: list[str], schema, batch_id: int) -> None:
    """Write the current rows of an upsert log, as of ``batch_id``, as its newest base.

    Call it after batch ``batch_id`` is written and before the next one; a
    replayed call rewrites the same base.
    """
    write_base(read_upserts(spark, table, key, schema, base_below=batch_id), table, batch_id)
