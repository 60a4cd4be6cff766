"""Benchmark passages against a search for every window."""

from __future__ import annotations

import random
import re

from clusterlens.llm.decontamination import find_passages, remove_passages
from tests.llm.corpus import documents, sentences

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_windows(texts, items, window):
    out = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for name, item in items:
            phrase = words(item)
            size = min(window, len(phrase))
            wanted = {tuple(phrase[a : a + size]) for a in range(len(phrase) - size + 1)} if size else set()
            for a in range(len(own) - size + 1):
                if tuple(own[a : a + size]) in wanted:
                    hit |= {*range(a, a + size)}
                    found.add(str(name))
        out[i] = (len(own), len(hit), sorted(found))
    return out


def corpus():
    rng = random.Random(4)
    items = [(i, sentences(rng, rng.randint(12, 40), 30)) for i in range(12)]
    items += [(20, "w1 w2 w3"), (21, "lone"), (22, ""), (23, None), (24, items[0][1]), (100, "Ça va été")]
    texts = [None, "", "... --", "lone", "a LONE wolf", "ça,va;été!", "w1 w2 w3" * 2, items[0][1].upper()]
    for _ in range(80):
        part = rng.choice(items[:12])[1].split()
        a = rng.randrange(len(part))
        texts.append(" ".join([sentences(rng, rng.randint(0, 30), 30), *part[a : a + rng.randint(5, 20)], sentences(rng, 9, 30)]))
    return texts, items


def test_equals_a_search_for_every_window(spark):
    """A tiny block size searches the benchmark in several passes."""
    texts, items = corpus()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (16 << 20, 400):
        rows = find_passages(documents(spark, texts), benchmark, 10, block_bytes=block).collect()
        found = {r.doc_id: (r.n_words, sum(s.last_word - s.first_word + 1 for s in r.spans), r.items) for r in rows}
        assert found == by_windows(texts, items, 10)


def test_passages_are_cut_and_clean_documents_stay(spark):
    phrase = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(1, phrase)], "item_id long, text string")
    docs = documents(spark, [f"Before, {phrase}; after é.", phrase, "one two three", None, ""])
    found = {r.doc_id: r.text for r in remove_passages(docs, benchmark).collect()}
    assert found == {0: "Before,  ; after é.", 2: "one two three", 3: None, 4: ""}
    assert remove_passages(docs, benchmark.limit(0)).count() == 5
    assert remove_passages(docs.limit(0), benchmark).count() == 0


def test_columns_of_the_same_name_repeated_rows_and_long_texts(spark):
    phrase = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(1, phrase)], "item_id long, text string")
    docs = documents(spark, [f"a {phrase} b", "word " * 300_000 + phrase]).selectExpr("*", "'mine' items", "doc_id own", "7 `n_words`", "1.5D `a.b`")
    kept = remove_passages(docs.unionByName(docs), benchmark)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert sorted(r.doc_id for r in found) == [0, 0, 1, 1]
    assert all((r["items"], r.own, r.n_words, r["a.b"]) == ("mine", r.doc_id, 7, 1.5) for r in found)
    assert all("seven" not in r.text for r in found)
