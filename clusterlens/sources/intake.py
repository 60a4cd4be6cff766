"""Loading raw trace files of unknown health: good records become tables, damaged ones a quarantine.

``read_trace_csv`` stops at the first line of the wrong width. For files that
may be damaged, ``import_trace`` checks every record of every file, writes the
good ones as typed Parquet tables that all analyses can read, and sets the
others aside with their text and the reason, so that nothing is lost and
nothing fails half way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clusterlens.schemas import SCHEMAS

WRONG_WIDTH, BAD_NUMBER = "wrong_width", "bad_number"
QUARANTINE = "quarantine.parquet"

COUNTS = "table_name string, record_count long, loaded_count long, wrong_width_count long, bad_number_count long"
QUARANTINED = "table_name string, record string, reason string"


def _fields(schema: StructType) -> Column:
    """The ``record`` text as a struct of typed fields; ``_damaged`` holds the text if it doesn't fit the schema."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"}
    with_text = StructType([*schema.fields, StructField("_damaged", StringType())])
    return F.from_csv("record", F.lit(with_text.toDDL()), options)


def checked_records(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Every record of headerless CSV files: its ``record`` text, ``reason`` (null if good) and the table's columns.

    A record is good if it has the table's number of fields and every numeric
    field is empty or a number of its column's type. Empty lines are no
    records. Only damaged records are parsed a second time, as plain text, to
    tell a wrong width from an unreadable number.
    """
    schema = SCHEMAS[table]
    untyped = StructType([StructField(f.name, StringType()) for f in schema.fields])
    lines = spark.read.text(path).where(F.trim("value") != "").withColumnRenamed("value", "record")
    parsed = lines.select("record", _fields(schema).alias("_f"))
    reason = F.when(_fields(untyped)["_damaged"].isNotNull(), WRONG_WIDTH).otherwise(BAD_NUMBER)
    return parsed.select(
        "record", F.when(F.col("_f._damaged").isNotNull(), reason).alias("reason"), *[f"_f.{f.name}" for f in schema.fields]
    )


def import_trace(spark: SparkSession, paths: dict[str, str], out: str) -> DataFrame:
    """Load the tables of ``paths`` (table name to file, folder or glob) into ``<out>/<table>.parquet``.

    Damaged records go to ``<out>/quarantine.parquet`` (see
    :func:`read_quarantine`). Returns one row per table: the records read,
    loaded, and set aside for a wrong number of fields or an unreadable
    number; the last three add up to the first. Existing output is an error.

    The counts are taken while the good records are written, so a table
    without damage is read once. A damaged one is read again for its
    quarantine, as one write can't fill two tables.
    """
    counts = []
    for table, path in paths.items():
        records = checked_records(spark, table, path)
        seen = Observation()
        reason = F.coalesce("reason", F.lit(""))
        counted = records.observe(
            seen, F.count(F.lit(1)).alias("all"), *[F.count_if(reason == r).alias(r) for r in (WRONG_WIDTH, BAD_NUMBER)]
        )
        counted.where("reason is null").drop("record", "reason").write.parquet(f"{out}/{table}.parquet")
        found = seen.get
        damaged = found[WRONG_WIDTH] + found[BAD_NUMBER]
        if damaged:
            # The counts keep the filter from being merged into the parsing, which would then run twice.
            aside = counted.where("reason is not null").select(F.lit(table).alias("table_name"), "record", "reason")
            aside.write.mode("append").parquet(f"{out}/{QUARANTINE}")
        counts.append((table, found["all"], found["all"] - damaged, found[WRONG_WIDTH], found[BAD_NUMBER]))
    # An empty part makes the quarantine readable where nothing was damaged.
    spark.createDataFrame([], QUARANTINED).write.mode("append").parquet(f"{out}/{QUARANTINE}")
    return spark.createDataFrame(counts, COUNTS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The damaged records that ``import_trace`` set aside: ``table_name``, ``record`` and ``reason``."""
    return spark.read.schema(StructType.fromDDL(QUARANTINED)).parquet(f"{out}/{QUARANTINE}")
