"""Raw trace files: headerless comma-separated text, gzip-compressed or plain.

The published trace ships every table as many ``part-*.csv.gz`` files behind
one glob. Fields have no header and are bound to names by position; an empty
field is null. Spark picks the codec from each file's extension, so gzip and
plain parts can sit behind the same glob. A gzip file is not splittable, so
scan parallelism is one task per part; the published layout has hundreds of
parts per table, which is what keeps the scan wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clusterlens.functions import parse_number
from clusterlens.schemas import SCHEMAS

_CORRUPT = "_corrupt_record"


class TableWidthError(ValueError):
    """Raised when the files of a table do not have the table's number of fields."""


def _text_schema(width: int, corrupt: bool = False) -> StructType:
    fields = [StructField(f"_c{i}", StringType(), True) for i in range(width)]
    if corrupt:
        fields.append(StructField(_CORRUPT, StringType(), True))
    return StructType(fields)


def scan_csv(spark: SparkSession, path: str, width: int | None = None) -> DataFrame:
    """Read headerless CSV files as untyped text columns ``_c0`` .. ``_c{n-1}``.

    No header, no type inference, no trimming: each field keeps the exact text
    that was written, and an empty field is null. With ``width`` unset, the
    number of columns is taken from the first line, as Spark does for a
    schemaless read; with ``width`` given, no inference pass runs.
    """
    reader = spark.read.option("header", "false").option("inferSchema", "false")
    if width is None:
        return reader.csv(path)
    return reader.schema(_text_schema(width)).csv(path)


def _parse(text: Column, field: StructField, strict: bool) -> Column:
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    return parse_number(text, field.dataType.simpleString(), strict, field.name).alias(field.name)


def read_trace_csv(
    spark: SparkSession,
    table: str,
    path: str,
    strict: bool = False,
    check_width: bool = True,
    check_lines: bool = False,
) -> DataFrame:
    """Read a trace table from headerless CSV files, binding fields by position.

    ``table`` names the schema (``machine_events``, ``job_events``,
    ``task_events`` or ``task_usage``); ``path`` is a file, folder or glob.

    Width is checked twice. When the table is opened, the first line must
    have the schema's number of fields (one small read). When rows are read,
    any line with another number of fields fails the job: the scan requests
    Spark's corrupt-record column with CSV column pruning turned off for this
    scan, so every line is tokenized in full and a short or long line is
    caught whichever columns the query uses. Tokenizing dominates the cost
    of a CSV scan anyway, so this costs little. With ``check_lines`` one pass
    over all files checks every line before this function returns, for jobs
    that must not start on a table that they cannot finish.

    A numeric field whose text does not parse becomes null, or fails the job
    when ``strict`` is set. Text fields keep their exact characters.
    """
    schema = SCHEMAS[table]
    width = len(schema.fields)
    if check_width:
        found = len(scan_csv(spark, path).columns)
        if found != width:
            raise TableWidthError(f"{table} at {path}: expected {width} fields per line, found {found}")
    raw = (
        spark.read.option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("columnPruning", "false")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .schema(_text_schema(width, corrupt=True))
        .csv(path)
    )
    # The message also names the line's first field, so that even a bare
    # count() scans a data column next to the corrupt-record column, which
    # Spark requires of such scans.
    message = F.concat_ws(
        "",
        F.lit(f"{table}: line with other than {width} fields (first field "),
        F.coalesce(raw["_c0"], F.lit("")),
        F.lit("): "),
        raw[_CORRUPT],
    )
    if check_lines:
        wrong = raw.agg(F.any_value(F.when(raw[_CORRUPT].isNotNull(), message), F.lit(True))).first()[0]
        if wrong is not None:
            raise TableWidthError(wrong)
    guarded = raw.where(F.when(raw[_CORRUPT].isNotNull(), F.raise_error(message)).isNull())
    return guarded.select(
        *[_parse(guarded[f"_c{i}"], field, strict) for i, field in enumerate(schema.fields)]
    )
