"""Exact duplicates against a dictionary of whole texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clusterlens.llm import exact_duplicates
from clusterlens.llm.exact_duplicates import drop_equal_texts, group_equal_texts, one_space
from tests.llm.corpus import documents, sentences


def corpus(seed: int) -> list[str | None]:
    """A third copies of one text, a third with one opening, texts that end where a cut does, and odd ones."""
    rng = random.Random(seed)
    common, opening = sentences(rng, 900), sentences(rng, 400)
    texts = [common] * 60 + [f"{opening} {rng.randrange(40)}" for _ in range(60)]
    texts += ["a" * n for n in (63, 64, 65, 64, 2048, 2112, 2113, 2112)] + ["a" * 64 + "é", "a" * 64 + "é"]
    texts += [None, "", " ", None, "\t\n", "ab", "ba", "a\x00", "a", sentences(rng, 60_000)] + [sentences(rng, 60_000)] * 2
    texts += [sentences(rng, rng.randint(1, 30), 5) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def groups(texts):
    found: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        found.setdefault(text or "", []).append(i)
    return sorted((i, min(ids), len(ids), i == min(ids)) for ids in found.values() for i in ids)


def test_groups_equal_those_of_a_dictionary(spark):
    texts = corpus(1)
    assert sorted(map(tuple, group_equal_texts(documents(spark, texts)).collect())) == groups(texts)


def test_a_large_group_takes_several_seats(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "SEAT_ROWS", 7)
    texts = corpus(2)
    assert sorted(map(tuple, group_equal_texts(documents(spark, texts)).collect())) == groups(texts)


def test_white_space_makes_no_difference_when_dropping(spark):
    docs = documents(spark, ["a  b", "a\n\tb", "a b", "ab", None, "", "a b"]).withColumnRenamed("source", "group").withColumn("size", F.lit(1))
    kept = drop_equal_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 6]


def test_a_million_spaces(spark):
    docs = documents(spark, ["x" + " " * 1_000_000 + "y", "x y"])
    assert {r[0] for r in docs.select(one_space(F.col("text"))).collect()} == {"x y"}


def test_repeated_rows_shared_ids_and_rows_without_id(spark):
    rows = [(1, "a", "k"), (1, "a", "k"), (2, "a", "l"), (3, "b", "m"), (3, "c", "n"), (4, "b", "o"), (4, "c", "p"), (None, "a", "q"), (None, "a", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    found = group_equal_texts(docs, carry=("id",))
    assert found.columns == ["id", "doc_id", "keep_id", "group_size", "kept"]
    expected = [
        ("k", 1, 1, 3, True), ("k", 1, 1, 3, True), ("l", 2, 1, 3, False), ("m", 3, 3, 2, True), ("n", 3, 3, 2, True),
        ("o", 4, 3, 2, False), ("p", 4, 3, 2, False), ("q", None, None, 1, True), ("r", None, None, 1, True),
    ]
    assert sorted(map(tuple, found.collect())) == expected
    assert drop_equal_texts(docs).count() == 6


def test_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert group_equal_texts(docs).collect() == drop_equal_texts(docs).collect() == []
