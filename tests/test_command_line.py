"""Running an analysis by name from the command line."""

from __future__ import annotations

import tempfile

import pytest

from clusterlens import analyses as A
from clusterlens.__main__ import analysis_names, main
from tests.compare import assert_same_rows, spark_rows


def test_every_analysis_is_listed():
    names = analysis_names()
    assert "evictions_by_priority" in names and "task_endings_by_priority" in names
    assert all(not n.startswith("_") for n in names)


def test_runs_an_analysis_and_refuses_to_overwrite(spark, sf001):
    out = f"{tempfile.mkdtemp(prefix='clusterlens-cli-')}/result"
    assert main(["evictions_by_priority_corrected", sf001, out]) == 0
    got = spark_rows(spark.read.parquet(out))
    assert_same_rows(got, spark_rows(A.evictions_by_priority_corrected(spark, sf001)))
    with pytest.raises(Exception):
        main(["evictions_by_priority_corrected", sf001, out])
    assert main(["evictions_by_priority_corrected", sf001, out, "--overwrite"]) == 0


def test_bad_arguments_are_refused():
    assert main(["no_such_analysis", "a", "b"]) == 2
    assert main(["evictions_by_priority", "a"]) == 2
