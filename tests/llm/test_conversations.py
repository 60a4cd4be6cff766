"""Conversation repair against a search through all edits."""

from __future__ import annotations

import heapq
import random
import re

from clusterlens.llm.conversations import Parser, repair_conversations

SOUND = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and edits for turns of (role initial, must go, truncated), by trying whole strings of edits in order of cost."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        if (at, roles, audit) in done or len(roles) > len(turns) + 2:
            continue
        done.add((at, roles, audit))
        steps = [(2, "I", 0, r) for r in "ua"]
        if at < len(turns):
            initial, must_go, truncated = turns[at]
            steps.append((3, "D", 1, ""))
            if not must_go:
                steps += [(truncated, "K", 1, initial), *((2 + truncated, "R", 1, r) for r in "ua")]
        for price, edit, read, role in steps:
            if BEGUN.fullmatch(roles + role) and (role or edit == "D"):
                heapq.heappush(queue, (cost + price, audit + edit, at + read, roles + role))


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(3)
    for _ in range(400):
        turns = [(rng.choice("suuaax"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(6))]
        parser = Parser()
        for turn in turns:
            parser.read(*turn)
        assert parser.result() == cheapest(turns), turns


def test_faults_and_repairs(spark):
    # Made-up turns, deliberately damaged.
    turns = [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Hi?"), (1, 3, "assistant", "Hello."),
        (2, None, "user", "First."), (2, 1, "user", "Why?"), (2, 4, "assistant", "Because"), (2, 4, "assistant", "Because"),
        (3, 5, "user", " \n"), (3, 6, None, None),
        (4, 1, "assistant", "Yes! \t"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r.conv_id: r for r in repair_conversations(df.selectExpr("*", "role as audit", "text as key")).collect()}
    facts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert facts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 2, 6, "KIKKD"), 3: (0, 2, 0, 0, 1, 6, "DD"), 4: (0, 0, 0, 0, 0, 2, "IK")
    }
    assert [tuple(t) for t in found[2].repaired] == [("user", "First."), ("assistant", ""), ("user", "Why?"), ("assistant", "Because")]
    assert found[3].repaired == [] and [tuple(t) for t in found[4].repaired] == [("user", ""), ("assistant", "Yes! \t")]


def test_a_very_long_conversation_among_short_ones(spark):
    # Made-up turns: conversation 0 holds a third of them and lacks one answer in the middle.
    long = [(0, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_000) if i != 10_001]
    short = [(1 + i // 4, i % 4, "user" if i % 2 == 0 else "assistant", "x" * 10 + f"{i}.") for i in range(40_000)]
    found = repair_conversations(spark.createDataFrame(long + short, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in found.where("cost > 0").collect()}
    assert set(rows) == {0} and rows[0].gaps == 1 and rows[0].cost == 2
    assert rows[0].audit == "K" * 10_001 + "I" + "K" * 9_998
    assert found.count() == 10_001


def test_empty_table_and_rows_without_conversation(spark):
    turns = spark.createDataFrame([(None, 1, "user", "A."), (None, 2, "assistant", "B.")] * 2, "conv_id long, turn int, role string, text string")
    assert repair_conversations(turns.limit(0)).collect() == []
    (row,) = repair_conversations(turns).collect()
    assert (row.conv_id, row.duplicate, row.audit) == (None, 2, "KDKD")
