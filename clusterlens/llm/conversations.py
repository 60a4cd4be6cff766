"""Repair of conversations whose turns are missing, repeated, cut short or given to the wrong speaker.

A sound conversation is ``Start Pairs`` or empty: an optional system turn, then
one or more pairs of a user's and an assistant's turn. The parser is a
generalised LR parser for that grammar. Where a turn doesn't fit it may be
deleted, given to another role, or preceded by an inserted turn, each at a
price; so several parses run side by side as the tops of a graph-structured
stack. Tops in the same state have the same future and are merged into the
cheapest, of equal ones that with the smaller list of edits. At most four
tops remain, however long a conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

# What each edit costs, by the initial that stands for it in an audit.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# LR states, after reductions: nothing read, a system turn, an open pair, whole pairs.
EMPTY, SYSTEM, OPEN, PAIRS = range(4)
# Where a turn of each role leads. A system turn can only be kept, never made.
NEXT = {
    EMPTY: {"s": SYSTEM, "u": OPEN},
    SYSTEM: {"u": OPEN},
    OPEN: {"a": PAIRS},
    PAIRS: {"u": OPEN},
}
MADE = {"u": "user", "a": "assistant"}
ACCEPTING = (EMPTY, PAIRS)

# (cost, audit) of a parse; tuples compare as the parser ranks them.
Top = tuple[int, str]


def relax(tops: dict[int, Top], state: int, top: Top) -> bool:
    """Merge a parse into the tops; true if it is the new best of its state."""
    if state in tops and tops[state] <= top:
        return False
    tops[state] = top
    return True


def with_inserts(tops: dict[int, Top]) -> dict[int, Top]:
    """The tops, and those reached by inserting user and assistant turns."""
    waiting = list(tops)
    while waiting:
        state = waiting.pop()
        cost, audit = tops[state]
        for initial, after in NEXT[state].items():
            if initial in MADE and relax(tops, after, (cost + COST[INSERT], audit + INSERT)):
                waiting.append(after)
    return tops


class Parser:
    """Reads one conversation's turns and finds the cheapest edits that make it sound."""

    def __init__(self) -> None:
        self.settled: list[str] = []
        self.tops = with_inserts({EMPTY: (0, "")})

    def read(self, initial: str, must_go: bool, truncated: bool) -> None:
        """Take in a turn by its role's initial. ``must_go`` leaves deletion as the only choice."""
        after: dict[int, Top] = {}
        for state, (cost, audit) in self.tops.items():
            relax(after, state, (cost + COST[DELETE], audit + DELETE))
            if must_go:
                continue
            for role, following in NEXT[state].items():
                if role == initial:
                    relax(after, following, (cost + truncated * TRUNCATED_COST, audit + KEEP))
                elif role in MADE:
                    relax(after, following, (cost + truncated * TRUNCATED_COST + COST[REROLE], audit + REROLE))
        self.tops = with_inserts(after)
        if len(after[OPEN][1]) > 64:
            self.settle()

    def settle(self) -> None:
        """Set aside the edits that all tops share, so that long conversations cost no more per turn."""
        shared = len(commonprefix([audit for _, audit in self.tops.values()]))
        if shared:
            self.settled.append(next(iter(self.tops.values()))[1][:shared])
            self.tops = {state: (cost, audit[shared:]) for state, (cost, audit) in self.tops.items()}

    def result(self) -> tuple[int, str]:
        """Cost and audit of the cheapest sound conversation."""
        cost, audit = min(self.tops[state] for state in ACCEPTING if state in self.tops)
        return cost, "".join(self.settled) + audit


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The repaired turns. The grammar leaves an edited turn only one role that fits."""
    repaired, state, at = [], EMPTY, 0
    for edit in audit:
        if edit == INSERT:
            role, text = "", ""
        else:
            role, text = turns[at]
            at += 1
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = MADE["a" if state == OPEN else "u"]
        state = NEXT[state][role[0]]
        repaired.append({"role": role, "text": text})
    return repaired


FIELDS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " repaired array<struct<role: string, text: string>>"
)


def repair_turns(turns: list[tuple[int | None, str, str]]) -> tuple:
    """The values of ``FIELDS`` for one conversation's (turn, role, text) in order."""
    parser, seen = Parser(), set()
    blank = duplicate = truncated = illegal = 0
    before = None
    for _, role, text in turns:
        body = text.rstrip(SPACE)
        mark = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        is_blank = not body
        repeats = not is_blank and mark in seen
        is_cut = not is_blank and not repeats and not body.endswith(SENTENCE_ENDS)
        seen.add(mark)
        blank, duplicate, truncated = blank + is_blank, duplicate + repeats, truncated + is_cut
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        parser.read(before, is_blank or repeats, is_cut)
    cost, audit = parser.result()
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return gaps, blank, duplicate, truncated, illegal, cost, audit, apply_edits([t[1:] for t in turns], audit)


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Repair every conversation of ``turns`` (``key``, ``turn``, ``role``, ``text``); one row per conversation.

    Turns are taken in order of ``turn``, nulls first, ties by role and text; a
    null role or text counts as one space. Each turn's first fault counts:
    ``blank`` (nothing but white space), ``duplicate`` (role and text as in an
    earlier turn) or ``truncated`` (ends without ``.``, ``!`` or ``?``).
    ``gaps`` are the missing turn numbers, ``illegal`` the neighbours whose
    roles don't follow each other. Blank and repeated turns are always deleted.

    ``cost`` and ``audit`` tell the cheapest edits, one letter each (Keep,
    Rerole, Delete, Insert), and ``repaired`` is the result. Inserted turns
    have an empty text. Rows without a conversation form one of their own; an
    empty table gives no rows.

    A conversation is one training example and is parsed in one task, which
    holds a single conversation at a time.
    """
    names = ["key", "turn", "role", "text"]
    rows = turns.select(
        F.col(f"`{key}`").alias("key"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in names[2:]]
    )
    kind = rows.schema["key"].dataType.simpleString()
    placed = rows.repartition("key").sortWithinPartitions(*names)
    schema = StructType.fromDDL(f"key {kind}, {FIELDS}")
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []
        size = 0
        current, held = None, []

        def flush() -> pa.RecordBatch:
            columns = zip(*made, strict=True) if made else [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.types, strict=True)], types.names)

        for batch in batches:
            for name, *turn in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held and name != current:
                    made.append((current, *repair_turns(held)))
                    size += sum(len(text) for _, _, text in held)
                    held = []
                    if size > 4 << 20:
                        yield flush()
                        made, size = [], 0
                current = name
                held.append(tuple(turn))
        if held:
            made.append((current, *repair_turns(held)))
        yield flush()

    return placed.mapInArrow(run, schema).withColumnRenamed("key", key)
