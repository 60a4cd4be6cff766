"""Raw CSV readers: globs over gzip and plain parts, width checks, strict parsing, exact text."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from clusterlens.schemas import SCHEMAS
from clusterlens.sources.csv import TableWidthError, read_trace_csv, scan_csv
from tests.micro import TEXT, rows


def write_parts(folder: str, lines: list[str], parts: int = 3, plain: int = 0) -> None:
    """Write ``lines`` split over gzip parts (and ``plain`` uncompressed parts)."""
    os.makedirs(folder, exist_ok=True)
    chunks = [lines[i::parts + plain] for i in range(parts + plain)]
    for i, chunk in enumerate(chunks):
        body = "".join(line + "\n" for line in chunk).encode()
        if i < parts:
            with gzip.open(os.path.join(folder, f"part-{i:05d}.csv.gz"), "wb") as f:
                f.write(body)
        else:
            with open(os.path.join(folder, f"part-{i:05d}.csv"), "wb") as f:
                f.write(body)


def _lines(name: str) -> list[str]:
    return TEXT[name].strip().splitlines()


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_round_trip_of_every_table(spark, name):
    folder = tempfile.mkdtemp(prefix="clusterlens-csv-")
    write_parts(folder, _lines(name), parts=2, plain=1)
    df = read_trace_csv(spark, name, f"{folder}/part-*")
    assert df.schema == SCHEMAS[name]
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == sorted(rows(name), key=repr)


def test_untyped_scan_keeps_exact_text(spark):
    folder = tempfile.mkdtemp(prefix="clusterlens-csv-")
    # Made-up rows for the test: odd spacing, case and number spellings must survive as text.
    lines = ["0,1,0, pA ,0.50,1e0", "5,2,2,PA,,", "7,3,1,pa,1,0.25"]
    write_parts(folder, lines, parts=2, plain=1)
    df = scan_csv(spark, f"{folder}/part-*")
    assert df.columns == [f"_c{i}" for i in range(6)]
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted(
        [("0", "1", "0", " pA ", "0.50", "1e0"), ("5", "2", "2", "PA", None, None), ("7", "3", "1", "pa", "1", "0.25")]
    )


def test_wrong_width_is_rejected_when_opened(spark):
    folder = tempfile.mkdtemp(prefix="clusterlens-csv-")
    write_parts(folder, ["0,1,0,pA,0.5"], parts=1)
    with pytest.raises(TableWidthError):
        read_trace_csv(spark, "machine_events", f"{folder}/part-*")


def test_wrong_width_in_a_later_line_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="clusterlens-csv-")
    write_parts(folder, ["0,1,0,pA,0.5,0.5", "1,1,1,pA,0.5,0.5,extra"], parts=1)
    df = read_trace_csv(spark, "machine_events", f"{folder}/part-*")
    with pytest.raises(Exception, match="fields"):
        df.select("machine_id").collect()


def test_unparsable_numbers_are_null_or_fail_in_strict_mode(spark):
    folder = tempfile.mkdtemp(prefix="clusterlens-csv-")
    write_parts(folder, ["0,1,0,pA,half,0.5", "x,2,0,pB,0.25,0.5"], parts=1)
    df = read_trace_csv(spark, "machine_events", f"{folder}/part-*")
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == sorted([(0, 1, 0, "pA", None, 0.5), (None, 2, 0, "pB", 0.25, 0.5)], key=repr)
    strict = read_trace_csv(spark, "machine_events", f"{folder}/part-*", strict=True)
    with pytest.raises(Exception, match="unparsable"):
        strict.collect()


def test_every_line_can_be_checked_before_the_table_is_used(spark):
    folder = tempfile.mkdtemp(prefix="clusterlens-csv-")
    write_parts(f"{folder}/a", ["0,1,0,pA,0.5,0.5"], parts=1)
    # Made-up second file, one field short.
    write_parts(f"{folder}/b", ["1,1,1,pA,0.5"], parts=1)
    assert read_trace_csv(spark, "machine_events", f"{folder}/a/part-*", check_lines=True).count() == 1
    with pytest.raises(TableWidthError):
        read_trace_csv(spark, "machine_events", f"{folder}/*/part-*", check_lines=True)
