"""The batch job: read the four raw trace tables, run the nine analyses, write text reports.

Reports ``q1`` .. ``q9`` hold, in order, the as-coded CPU distribution,
downtime score, tasks per job, priority per scheduling class, evictions per
priority, single-event job share, request/usage correlations, usage per
priority and eviction peak ratios. Grouped reports have one line per group,
sorted by key, rendered as ``[a,b,...]``; summaries are labelled sentences.

Each report is a small DataFrame of ``(line_number, line)``; the analyses
stay distributed and only their few result lines are written, one text file
per report directory.

Run as ``python -m clusterlens.plans.report MACHINE_EVENTS JOB_EVENTS
TASK_EVENTS TASK_USAGE OUT [--overwrite] [--strict] [--staging=DIR]``; the
first four are paths or globs of headerless CSV files (gzip or plain), and
``DIR`` holds the temporary Parquet copies when the session names no
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterlens.functions import format_row, format_summary
from clusterlens.plans import jobs, machines, resources
from clusterlens.sources.csv import read_trace_csv
from clusterlens.storage import checkpoint_root

REPORTS = ("q1", "q2", "q3", "q4", "q5", "q6", "q7", "q8", "q9")

# Labels of the summary reports and of the three correlation lines.
DOWNTIME_LABEL = "Average percentage of lost computational time: "
TASKS_PER_JOB_LABEL = "Average number of tasks per job: "
SAME_MACHINE_LABEL = "Percentage of tasks of the same job running in the same machine: "
CORRELATION_LABELS = (
    ("cpu", "Correlation(CPU, Mean CPU Usage Rate) : "),
    ("ram", "Correlation(RAM, Maximum Memory Usage) : "),
    ("disk", "Correlation(Local Disk Space, Mean Local DIsk Space Used) : "),
)
PEAK_METRICS = ("maximum_memory_usage", "maximum_cpu_usage", "maximum_disk_io_time")


class ReportExistsError(FileExistsError):
    """Raised when a report directory already exists and overwriting was not asked for."""


def _numbered(df: DataFrame, line: F.Column, order: list) -> DataFrame:
    # One row per result group; the groups are few, so a global order is cheap.
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).alias("line_number"), line.alias("line"))


def _grouped(df: DataFrame, key: str, *values: str) -> DataFrame:
    return _numbered(df, format_row(key, *values), [F.col(key).asc_nulls_first()])


def _lines(df: DataFrame, *lines) -> DataFrame:
    rows = [F.struct(F.lit(i + 1).alias("line_number"), ln.alias("line")) for i, ln in enumerate(lines)]
    return df.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def report_lines(
    machine_events: DataFrame, job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame
) -> dict[str, DataFrame]:
    """The nine reports as DataFrames of ``(line_number, line)``."""
    q2 = machines.lost_compute_power(machine_events)
    q3 = jobs.avg_tasks_per_job(task_events)
    q6 = jobs.task_machine_distribution(task_events)
    q7 = resources.request_usage_correlation(task_events, task_usage)
    q9 = resources.eviction_resource_peaks(task_events, task_usage)
    corr_order = F.array_position(F.array(*[F.lit(r) for r, _ in CORRELATION_LABELS]), F.col("resource"))
    label = F.element_at(F.array(*[F.lit(t) for _, t in CORRELATION_LABELS]), corr_order.cast("int"))
    metric_order = F.array_position(F.array(*[F.lit(m) for m in PEAK_METRICS]), F.col("metric"))
    return {
        "q1": _grouped(machines.cpu_distribution(machine_events), "cpu", "event_count"),
        "q2": _lines(q2, F.lit(""), F.concat(format_summary(DOWNTIME_LABEL, "lost_time_score"), F.lit(" %"))),
        "q3": _lines(q3, format_summary(TASKS_PER_JOB_LABEL, "avg_events_per_job")),
        "q4": _grouped(jobs.priority_by_scheduling_class(job_events, task_events), "job_scheduling_class", "avg_priority"),
        "q5": _grouped(jobs.evictions_by_priority(task_events), "priority", "eviction_count"),
        "q6": _lines(q6, format_summary(SAME_MACHINE_LABEL, "single_event_job_share")),
        "q7": _numbered(
            q7, F.concat(label, F.coalesce(F.col("correlation").cast("string"), F.lit("null"))), [corr_order]
        ),
        "q8": _grouped(
            resources.usage_by_priority(task_events, task_usage),
            "priority",
            *resources.USAGE_BY_PRIORITY_COLUMNS,
        ),
        "q9": _numbered(q9, format_row("metric", "ratio", open_="(", close=")"), [metric_order]),
    }


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_text_report(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write report lines in line order as one text file in directory ``path``.

    Fails if ``path`` exists, unless ``overwrite`` is set; an overwrite
    replaces the directory, so rerunning after a failure gives the same report.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    lines.orderBy("line_number").select("line").coalesce(1).write.mode(mode).text(path)


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def trace_report(
    spark: SparkSession,
    machine_events: str,
    job_events: str,
    task_events: str,
    task_usage: str,
    out: str,
    overwrite: bool = False,
    strict: bool = False,
    staging_root: str | None = None,
) -> list[str]:
    """Read the raw tables, run the analyses and write ``out/q1`` .. ``out/q9``.

    All nine report directories are checked before anything is written, so a
    refused run leaves no partial output. Returns the written directories.

    The nine reports read the task tables many times over. Parsing gzip CSV
    is the expensive part (a gzip file cannot be split), so each table is
    parsed once and written as Parquet into a fresh folder under
    ``staging_root`` (by default the session's ``spark.checkpoint.dir``), and
    the reports scan those columnar copies with column pruning. That fresh
    folder, and only it, is removed at the end. With no staging root the
    reports read the CSV files directly, after a pass that checks every line's
    width. Either way a line of the wrong width stops the job before the first
    report is written.
    """
    targets = [f"{out.rstrip('/')}/{q}" for q in REPORTS]
    if not overwrite:
        existing = [t for t in targets if _exists(spark, t)]
        if existing:
            raise ReportExistsError(f"report directories exist: {', '.join(existing)}")
    sources = (
        ("machine_events", machine_events),
        ("job_events", job_events),
        ("task_events", task_events),
        ("task_usage", task_usage),
    )
    root = staging_root.rstrip("/") if staging_root else checkpoint_root(spark)
    staging = f"{root}/clusterlens-report-{uuid.uuid4().hex}" if root else None
    try:
        tables = []
        for name, path in sources:
            table = read_trace_csv(spark, name, path, strict=strict, check_lines=staging is None)
            if staging is not None:
                table.write.mode("errorifexists").parquet(f"{staging}/{name}")
                table = spark.read.schema(table.schema).parquet(f"{staging}/{name}")
            tables.append(table)
        reports = report_lines(*tables)
        for q, target in zip(REPORTS, targets):
            write_text_report(reports[q], target, overwrite)
    finally:
        if staging is not None:
            _remove(spark, staging)
    return targets


def read_text_reports(spark: SparkSession, out: str) -> DataFrame:
    """Read written reports back as ``(report, line_number, line)``.

    Each report directory holds one text file, read as a single split, so
    the order of rows in the scan is the line order.
    """
    parts = []
    for q in REPORTS:
        text = spark.read.text(f"{out.rstrip('/')}/{q}", wholetext=True).where(F.col("value") != "")
        lines = text.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "line"))
        parts.append(lines.select(F.lit(q).alias("report"), (F.col("pos") + 1).cast("int").alias("line_number"), "line"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


USAGE = (
    "usage: report MACHINE_EVENTS JOB_EVENTS TASK_EVENTS TASK_USAGE OUT"
    " [--overwrite] [--strict] [--staging=DIR]"
)


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    overwrite = "--overwrite" in args
    strict = "--strict" in args
    staging = [a.split("=", 1)[1] for a in args if a.startswith("--staging=")]
    paths = [a for a in args if not a.startswith("--")]
    flags = ("--overwrite", "--strict")
    unknown = [a for a in args if a.startswith("--") and a not in flags and not a.startswith("--staging=")]
    if len(paths) != 5 or unknown or len(staging) > 1 or any(not d for d in staging):
        print(USAGE, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("clusterlens-trace-report").getOrCreate()
    trace_report(
        spark, *paths, overwrite=overwrite, strict=strict, staging_root=staging[0] if staging else None
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
