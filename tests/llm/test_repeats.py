"""Substring deduplication against a scan of every string, and the suffix sorter against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clusterlens.llm.repeats import drop_repeats, remove_repeats
from clusterlens.llm.suffixes import SuffixSorter
from tests.llm.corpus import documents, sentences


def by_scan(texts, length):
    """Per document, the bytes that stay and how many runs are cut."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        cut = [False] * len(data)
        for a in range(len(data) - length + 1):
            if data[a : a + length] in seen:
                cut[a : a + length] = [True] * length
            seen.add(data[a : a + length])
        out[i] = (bytes(b for b, c in zip(data, cut, strict=True) if not c), sum(c and not p for c, p in zip(cut, [False, *cut], strict=False)))
    return out


def corpus(seed):
    rng = random.Random(seed)
    passage = [sentences(rng, rng.randint(20, 60)) for _ in range(5)]
    texts = [None, "", "é" * 300, "ab" * 400, "short"]
    for _ in range(60):
        parts = [rng.choice(passage) if rng.random() < 0.4 else sentences(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        texts.append("".join(p[rng.randrange(9) :] for p in parts) + rng.choice(("", "ü", "漢字")))
    return [*texts, *texts[10:14]]


@pytest.mark.parametrize(("length", "crowd"), [(100, 20_000), (40, 2)])
def test_equals_a_scan_of_every_string(spark, length, crowd):
    texts = corpus(length)
    found = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in remove_repeats(documents(spark, texts), length, 5, crowd).collect()}
    assert found == by_scan(texts, length)


def test_cut_texts_hold_whole_characters(spark):
    same = "é" * 80
    docs = documents(spark, [same + " one", same + " two", same, "x" + same[:60] + "ç", None, ""])
    kept = drop_repeats(docs)
    assert kept.columns == docs.columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert found[0].endswith(" one") and found[1].endswith("two") and found[4] is None and found[5] == ""
    assert 2 not in found
    assert all("�" not in (t or "") for t in found.values())


def test_repeated_rows_and_rows_without_id_stay_whole(spark):
    docs = documents(spark, [" ".join(map(str, range(100)))])
    odd = docs.unionByName(docs).unionByName(docs.selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars"))
    assert [len(r.removed) for r in remove_repeats(odd).collect()] == [0, 0, 0]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_columns_of_the_same_name_keep_their_values(spark):
    same = sentences(random.Random(1), 60)
    docs = documents(spark, [same, f"{same} more", None]).selectExpr("*", "'k' kind", "doc_id part", "'b' body", "1 kept", "2 removed", "3 own", "4 `a.b`")
    kept = drop_repeats(docs)
    assert kept.columns == docs.columns
    found = {r.doc_id: tuple(r)[1:2] + tuple(r)[5:] for r in kept.collect()}
    assert found == {i: (t, "k", i, "b", 1, 2, 3, 4) for i, t in ((0, same), (1, " more"), (2, None))}
    assert {"kind", "part", "body"} <= {*remove_repeats(docs).columns}


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_one_id_with_two_texts_does_not_stop_the_others(spark, crowd):
    rng = random.Random(2)
    same = sentences(rng, 80)
    docs = documents(spark, [f"{sentences(rng, 9)} {same} {sentences(rng, 9)}" for _ in range(6)])
    odd = docs.unionByName(docs.limit(1).selectExpr("5L doc_id", "'short' text", "lang", "source", "n_chars"))
    found = remove_repeats(odd, 100, 3, crowd).collect()
    assert len(found) == 7
    assert all(len(r.removed) == 1 for r in found if 0 < r.doc_id < 5)


@pytest.mark.parametrize("budget", [1 << 24, 50])
def test_suffixes_are_sorted_with_their_common_prefixes(budget):
    """A tiny budget sends the queues to disk."""
    rng = random.Random(budget)
    for _ in range(20):
        pieces = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 40))) for _ in range(rng.randint(1, 6))]
        text = "\0".join([*pieces, ""])
        codes = np.array([0 if c == "\0" else ord(c) + 1 for c in text], dtype=np.int16)
        place, common = SuffixSorter(codes, 30, budget).sort()
        assert sorted(place.tolist()) == list(range(len(text)))
        own = [text[p:].split("\0")[0] for p in place]
        assert [o[:30] for o in own] == sorted(o[:30] for o in own)
        for a, b, c in zip(own, own[1:], common[1:], strict=False):
            shared = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            assert c == min(shared, 30)


def test_ranks_sorted_level_by_level_give_the_same_order():
    """Low bounds make the ranks' own string go through the same sort, with one and with two symbols a rank."""
    rng = random.Random(5)
    for size in (300, 40_000):
        word = sentences(rng, size // 12)
        text = "\0".join([word[: size // 2], word[size // 9 :], word[: size // 3], ""])
        codes = np.array([0 if c == "\0" else ord(c) + 1 for c in text], dtype=np.int16)
        in_memory, by_level = SuffixSorter(codes, 100).sort(), SuffixSorter(codes, 100, direct=8).sort()
        assert (in_memory[0] == by_level[0]).all() and (in_memory[1] == by_level[1]).all()
