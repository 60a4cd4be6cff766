"""Loading damaged CSV files: good records become tables, the others a quarantine, and the counts add up."""

from __future__ import annotations

import gzip

from clusterlens.sources import import_trace, load_trace, read_quarantine
from tests.micro import TEXT, rows

# Made-up damage: a missing field, an extra one, text and a fraction where a whole number belongs.
DAMAGED = {
    "0,1,0,pA,0.5": "wrong_width",
    "0,1,0,pA,0.5,0.5,": "wrong_width",
    "x0,1,0,pA,0.5,0.5": "bad_number",
    "0,1,1.5,pA,0.5,0.5": "bad_number",
    "0,1,0,pA,half,0.5": "bad_number",
}


def test_damaged_records_are_set_aside(spark, tmp_path):
    good = TEXT["machine_events"].strip().splitlines()
    (tmp_path / "raw").mkdir()
    with gzip.open(tmp_path / "raw" / "part-0.csv.gz", "wt") as f:
        f.write("\n".join([*list(DAMAGED)[:3], "", *good, good[0]]) + "\n")
    (tmp_path / "raw" / "part-1.csv").write_text("\n".join(list(DAMAGED)[3:]) + "\n")
    (tmp_path / "jobs.csv").write_text(TEXT["job_events"].strip())
    out = str(tmp_path / "trace")
    paths = {"machine_events": str(tmp_path / "raw" / "part-*"), "job_events": str(tmp_path / "jobs.csv")}
    counts = {r.table_name: tuple(r)[1:] for r in import_trace(spark, paths, out).collect()}
    assert counts == {"machine_events": (len(good) + 6, len(good) + 1, 2, 3), "job_events": (5, 5, 0, 0)}
    loaded = load_trace(spark, out, ["machine_events", "job_events"])
    assert sorted(map(tuple, loaded["machine_events"].collect()), key=repr) == sorted([*rows("machine_events"), rows("machine_events")[0]], key=repr)
    assert sorted(map(tuple, loaded["job_events"].collect()), key=repr) == sorted(rows("job_events"), key=repr)
    assert {r.record: r.reason for r in read_quarantine(spark, out).collect()} == DAMAGED


def test_text_keeps_its_characters(spark, tmp_path):
    (tmp_path / "m.csv").write_text('1,2,0, a b ,,\n1,2,0,"a,\\"b\\"",,\n1,2,0,"",,\n')
    import_trace(spark, {"machine_events": str(tmp_path / "m.csv")}, str(tmp_path / "t"))
    found = load_trace(spark, str(tmp_path / "t"), ["machine_events"])["machine_events"]
    assert {r.platform for r in found.collect()} == {" a b ", 'a,"b"', None}
    assert read_quarantine(spark, str(tmp_path / "t")).isEmpty()
