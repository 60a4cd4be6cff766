"""The batch report job over raw CSV files of the micro trace."""

from __future__ import annotations

import tempfile

import pytest

from clusterlens.plans.report import ReportExistsError, main, read_text_reports, trace_report
from tests.micro import TEXT
from tests.test_csv_sources import write_parts

EXPECTED = {
    "q1": ["[0.25,3]", "[0.5,4]", "[1.0,2]"],
    "q2": ["", "Average percentage of lost computational time: 1.75 %"],
    "q3": ["Average number of tasks per job: 2.0"],
    "q4": ["[0,2.25]", "[2,4.0]"],
    "q5": ["[0,1]", "[9,1]"],
    "q6": ["Percentage of tasks of the same job running in the same machine: 0.3333333333333333"],
    "q9": ["(maximum_memory_usage,0)", "(maximum_cpu_usage,1)", "(maximum_disk_io_time,0)"],
}


@pytest.fixture(scope="module")
def inputs():
    root = tempfile.mkdtemp(prefix="clusterlens-report-")
    paths = []
    for name in ("machine_events", "job_events", "task_events", "task_usage"):
        write_parts(f"{root}/{name}", TEXT[name].strip().splitlines(), parts=2)
        paths.append(f"{root}/{name}/part-*")
    return root, paths


def _lines(spark, out):
    got = {}
    for r in read_text_reports(spark, out).collect():
        got.setdefault(r["report"], []).append((r["line_number"], r["line"]))
    return {k: [line for _, line in sorted(v)] for k, v in got.items()}


def test_nine_reports(spark, inputs):
    root, paths = inputs
    out = f"{root}/out-a"
    written = trace_report(spark, *paths, out)
    assert [w.rsplit("/", 1)[1] for w in written] == [f"q{i}" for i in range(1, 10)]
    got = _lines(spark, out)
    for q, lines in EXPECTED.items():
        assert got[q] == lines, q
    assert got["q7"][0].startswith("Correlation(CPU, Mean CPU Usage Rate) : 0.75254")
    assert got["q7"][2].startswith("Correlation(Local Disk Space, Mean Local DIsk Space Used) : 0.9058")
    assert got["q8"] == ["[0,0.20833333333333334,0.16666666666666666,0.25]", "[9,0.625,0.375,0.1875]"]


def test_existing_reports_need_overwrite(spark, inputs):
    root, paths = inputs
    out = f"{root}/out-b"
    trace_report(spark, *paths, out)
    with pytest.raises(ReportExistsError):
        trace_report(spark, *paths, out)
    trace_report(spark, *paths, out, overwrite=True)
    assert _lines(spark, out)["q5"] == EXPECTED["q5"]


def test_argument_count_is_checked():
    assert main(["a", "b", "c", "d"]) == 2
    assert main(["a", "b", "c", "d", "e", "f"]) == 2


def test_staged_copies_are_removed_and_nothing_else(spark, inputs):
    import os

    root, paths = inputs
    staging_root = tempfile.mkdtemp(prefix="clusterlens-staging-")
    keep = os.path.join(staging_root, "keep.txt")
    with open(keep, "w") as f:
        f.write("kept\n")
    out = f"{root}/out-c"
    trace_report(spark, *paths, out, staging_root=staging_root)
    assert os.listdir(staging_root) == ["keep.txt"]
    assert _lines(spark, out)["q5"] == EXPECTED["q5"]


def test_command_line_writes_the_reports(spark, inputs):
    import os

    root, paths = inputs
    staging_root = tempfile.mkdtemp(prefix="clusterlens-staging-")
    out = f"{root}/out-d"
    assert main([*paths, out, f"--staging={staging_root}"]) == 0
    assert _lines(spark, out)["q1"] == EXPECTED["q1"]
    assert os.listdir(staging_root) == []
    assert main([*paths, out, "--staging="]) == 2
    assert main([*paths, out, "--unknown"]) == 2


def test_a_table_of_the_wrong_width_writes_no_report(spark, inputs):
    import os

    from clusterlens.sources.csv import TableWidthError

    root, paths = inputs
    # Made-up machine events with five fields per line instead of six.
    narrow = f"{root}/narrow-machine-events"
    write_parts(narrow, ["0,1,0,p,0.5", "10,2,0,p,0.25"], parts=1)
    staging_root = tempfile.mkdtemp(prefix="clusterlens-staging-")
    out = f"{root}/out-e"
    with pytest.raises(TableWidthError):
        trace_report(spark, f"{narrow}/part-*", *paths[1:], out, staging_root=staging_root)
    assert not os.path.exists(out)
    assert os.listdir(staging_root) == []


def test_without_staging_a_bad_second_file_writes_no_report(spark, inputs, monkeypatch):
    import os

    from clusterlens.plans import report
    from clusterlens.sources.csv import TableWidthError

    root, paths = inputs
    # Made-up machine events: one good file and one with five fields per line.
    write_parts(f"{root}/mixed/a", ["0,1,0,p,0.5,0.5"], parts=1)
    write_parts(f"{root}/mixed/b", ["10,2,0,p,0.25"], parts=1)
    monkeypatch.setattr(report, "checkpoint_root", lambda spark: None)
    out = f"{root}/out-f"
    with pytest.raises(TableWidthError):
        trace_report(spark, f"{root}/mixed/*/part-*", *paths[1:], out)
    assert not os.path.exists(out)
