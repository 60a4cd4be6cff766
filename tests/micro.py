"""A hand-made 25-row trace whose as-coded and corrected answers differ for every analysis.

Machine 1 has one clean outage, 2 an UPDATE before its outage, 3 never comes
back and 4 has no known capacity. Job 10 has two job events; job 40 has no
tasks. The eviction at time 900 lies inside [600, 1200] as a number but not as
text, and the one at 600 is on the edge shared by two usage windows. Job 30 is
never placed and has null requests.
"""

from __future__ import annotations

from clusterlens.schemas import SCHEMAS

MACHINE_EVENTS = """
0,1,0,pA,0.5,0.5
0,2,0,pA,0.5,0.25
0,3,0,pB,1,1
0,4,0,pB,,
1000000000,1,1,pA,0.5,0.5
2000000000,2,2,pA,0.25,0.25
6000000000,1,0,pA,0.5,0.5
9000000000,2,1,pA,0.25,0.25
10000000000,2,0,pA,0.25,0.25
11000000000,3,1,pB,1,1
"""

JOB_EVENTS = """
0,,10,0,u1,0,j10,l10
100,,10,1,u1,0,j10,l10
0,,20,0,u2,0,j20,l20
0,,30,0,u3,2,j30,l30
0,,40,0,u4,3,j40,l40
"""

TASK_EVENTS = """
100,,10,0,1,1,u1,0,0,0.125,0.25,0.125,0
900,,10,0,1,2,u1,0,0,0.125,0.25,0.125,0
100,,10,1,2,1,u1,1,0,0.25,0.125,0.25,0
100,,20,0,3,1,u2,0,9,0.5,0.5,0.125,0
600,,20,0,3,2,u2,0,9,0.5,0.5,0.125,0
0,,30,0,,0,u3,2,4,,,,
"""

TASK_USAGE = """
600,1200,10,0,1,0.125,,0.25,,,0.75,,0.125,0.25,0.5,,,,,
300,600,10,1,2,0.25,,0.125,,,0.125,,0.5,0.25,0.25,,,,,
300,600,20,0,3,0.5,,0.5,,,0.5,,0.25,0.75,,,,,,
600,900,20,0,3,0.25,,0.75,,,0.125,,0.125,1,0.75,,,,,
"""

TEXT = {
    "machine_events": MACHINE_EVENTS,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
}


def _value(text: str, kind: str):
    if text == "":
        return None
    if kind in ("LongType()", "IntegerType()"):
        return int(text)
    if kind == "DoubleType()":
        return float(text)
    return text


def rows(name: str) -> list[tuple]:
    schema = SCHEMAS[name]
    out = []
    for line in TEXT[name].strip().splitlines():
        fields = line.split(",")
        assert len(fields) == len(schema.fields), (name, line)
        out.append(tuple(_value(v, repr(f.dataType)) for v, f in zip(fields, schema.fields)))
    return out


def frames(spark) -> dict:
    return {name: spark.createDataFrame(rows(name), SCHEMAS[name]) for name in TEXT}
