"""Run one analysis over a folder of Parquet trace tables and write its result.

    python -m clusterlens NAME FOLDER OUT [--overwrite]
    spark-submit --py-files clusterlens.zip clusterlens/__main__.py NAME FOLDER OUT

``NAME`` is any analysis or operator of ``clusterlens.analyses`` (for example
``evictions_by_priority_corrected``); ``FOLDER`` holds ``<table>.parquet``
for the tables it reads; the result is written as Parquet to ``OUT``, which
must not exist unless ``--overwrite`` is given. ``python -m clusterlens
--list`` prints the names.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from clusterlens import analyses

USAGE = "usage: clusterlens NAME FOLDER OUT [--overwrite] | clusterlens --list"


def analysis_names() -> list[str]:
    """Public functions of ``clusterlens.analyses`` that take (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(analyses, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != analyses.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if args == ["--list"]:
        print("\n".join(analysis_names()))
        return 0
    overwrite = "--overwrite" in args
    rest = [a for a in args if a != "--overwrite"]
    if len(rest) != 3 or any(a.startswith("--") for a in rest) or rest[0] not in analysis_names():
        print(USAGE, file=sys.stderr)
        return 2
    name, folder, out = rest
    spark = SparkSession.builder.appName(f"clusterlens-{name}").getOrCreate()
    result = getattr(analyses, name)(spark, folder)
    result.write.mode("overwrite" if overwrite else "errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
