"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clusterlens.llm.components import components
from clusterlens.llm.near_duplicates import drop_near_duplicates, family_links, group_near_duplicates, sign, spanning_links
from tests.llm.corpus import documents, edited, sentences


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_all_pairs(texts, size, similarity):
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def corpus(seed):
    """Groups of copies with edits on both sides of the threshold, exact copies, and odd texts."""
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "one", "One", "two words", "two words ", "three short words here"]
    for size in (2, 3, 60):
        for _ in range(4 if size < 60 else 1):
            base = sentences(rng, rng.randint(30, 120))
            texts += [edited(rng, base, rng.choice((0, 0.01, 0.02, 0.04, 0.08))) for _ in range(size)]
    texts += [sentences(rng, rng.randint(1, 200)) for _ in range(60)] + [sentences(rng, 20_000)] * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "similarity", "capacity"), [(3, 85, 4_000_000), (3, 85, 900), (5, 80, 900)])
def test_groups_equal_those_of_all_pairs(spark, size, similarity, capacity):
    """A small capacity deals the large group into rooms; the groups stay the same."""
    texts = corpus(size * similarity)
    found = group_near_duplicates(documents(spark, texts), size, similarity, capacity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_all_pairs(texts, size, similarity)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f"] * 3 + ["g h i j k l", None, "", None]).withColumnRenamed("source", "signature")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6]


def test_rows_without_id_and_repeated_rows(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "g h i j k l"])
    odd = docs.unionByName(docs).unionByName(docs.limit(1).selectExpr("cast(null as long) doc_id", "'only here' text", "lang", "source", "n_chars"))
    found = sorted(((r.doc_id, r.component_id) for r in group_near_duplicates(odd).collect()), key=str)
    assert found == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 2), (2, 2), (None, None)]
    assert drop_near_duplicates(odd).count() == 5


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, ["x"]).limit(0)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(10, 200)] + [(500, i) for i in range(501, 700)] + [(900, 900)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = dict.fromkeys(range(10, 201), 10) | dict.fromkeys(range(500, 700), 500)
    assert {k: v for k, v in found.items() if k != 900} == expected


@pytest.mark.parametrize("similarity", [50, 80, 85, 100])
def test_links_within_a_family_span_the_components_of_all_pairs(similarity):
    """Sets of many sizes around one template, a third of them edited copies of others."""
    rng = np.random.default_rng(similarity)
    sets = [np.array([7], np.uint64), np.array([7], np.uint64)]
    for _ in range(250):
        base = sets[rng.integers(len(sets))] if rng.random() < 0.4 else np.arange(rng.integers(1, 90))
        new = rng.integers(1000, 2**40, max(1, int(len(base) * rng.choice((0.01, 0.05, 0.2)))))
        sets.append(np.unique(np.concatenate([base[rng.random(len(base)) < 0.97], new]).astype(np.uint64)))
    texts = [" ".join(map(str, s.tolist())) for s in sets]
    expected = {i: root for i, (_, root) in by_all_pairs(texts, 1, similarity).items()}
    found = list(range(len(sets)))
    for i, root in spanning_links(sets, similarity):
        found[i] = root
    assert dict(enumerate(found)) == expected


def test_pages_of_one_template_find_their_copies(spark):
    """Thousands of pages share half of their words; each copy lies among many that are nearly as close."""
    rng = random.Random(3)
    template = sentences(rng, 60, 10**6)
    pages = [f"{template} {sentences(rng, 40, 10**6)}" for _ in range(6000)]
    copies = [edited(rng, p, 0.01) for p in pages[:100]]
    found = group_near_duplicates(documents(spark, pages + copies), 3, 85).where("component_id != doc_id").collect()
    expected = {6000 + i for i, c in enumerate(copies) if 100 * len(shingles(c, 3) & shingles(pages[i], 3)) >= 85 * len(shingles(c, 3) | shingles(pages[i], 3))}
    assert {r.doc_id: r.component_id for r in found} == {i: i - 6000 for i in expected}


def test_links_of_a_large_family_grow_with_its_members(spark):
    """Near copies of one text have new neighbours in every sorted order; about one link for each is left."""
    rng = random.Random(5)
    base = sentences(rng, 100)
    signed = sign(documents(spark, [edited(rng, base, 0.02) for _ in range(1500)]), 3).drop("same")
    links = family_links(signed, 85).checkpoint()
    members = {r.node for r in components(links).collect()}
    assert len(members) > 1000
    assert links.count() < 1.5 * len(members)


def test_neighbours_meet_across_partitions(spark):
    """With more partitions than documents every neighbour lies in another one."""
    docs = documents(spark, [text for i in range(12) for text in [sentences(random.Random(i), 30)] * 2])
    signed = sign(docs, 3).drop("same")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "100")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = {r.node: r.component for r in components(family_links(signed, 85)).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {i: i - i % 2 for i in range(24)}
