"""Language, quality and toxicity on made-up texts that the models have not seen, and odd input."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from clusterlens.llm import language, quality, toxicity
from clusterlens.llm.training import fold
from tests.conftest import data_root
from tests.llm.corpus import documents

# Syllables of three made-up languages.
SYLLABLES = {"aa": "tho wen rig ash".split(), "bb": "ño cue lar ía".split(), "cc": "жи ро ска мне".split()}
ODD = [None, "", "12 34 !?", "a", "x " * 50_000]


def speech(rng, lang, words=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice([*SYLLABLES]) for _ in range(600)]
    docs = documents(spark, [speech(rng, x) for x in langs] + ODD, langs + [None] * len(ODD))
    model = language.learn(docs, docs.where("doc_id % 2 = 0").select("doc_id", F.col("lang").alias("label")))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    unseen = range(1, 600, 2)
    assert sum(found[i].lang_pred == langs[i] for i in unseen) >= 0.98 * len(unseen)
    assert sum(found[i].accepted for i in unseen) >= 0.97 * len(unseen)
    assert [found[600 + i].lang_pred for i in range(3)] == ["und"] * 3
    assert not any(found[600 + i].accepted for i in range(3))
    assert all(0 <= r.score <= 1 for r in found.values())


@pytest.mark.parametrize("absent", ["de", "es"])
def test_a_language_absent_from_learning_is_rejected(spark, absent):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.1", "documents.parquet")).where("lang is not null and length(text) > 50")
    seen = docs.where(fold("doc_id", 4) != 2).where(F.col("lang") != absent).select("doc_id", F.col("lang").alias("label"))
    found = language.identify(docs.where(fold("doc_id", 4) == 2), language.learn(docs, seen), keep=["lang"])
    accepted = {r.known: r.share for r in found.groupBy((F.col("lang") != absent).alias("known")).agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert accepted[True] >= 0.97 and accepted[False] <= 0.2


def marked(spark, good, bad, words=60, seed=3):
    """Texts of which every third has some of the ``bad`` words among the others."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(bad if i % 3 == 0 and rng.random() < 0.2 else good) for _ in range(words)) for i in range(900)]
    docs = documents(spark, texts + ODD)
    labels = docs.where("doc_id < 900").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0).alias("label"))
    return docs, labels


def accuracy(scored):
    rows = [r for r in scored.collect() if r.doc_id < 900 and r.doc_id % 2]
    return sum((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows) / len(rows)


def test_quality_and_toxicity_of_unseen_texts(spark):
    words = [f"word{i}" for i in range(300)]
    docs, labels = marked(spark, words, ["bah", "ugh", "meh"])
    seen = labels.where("doc_id % 2 = 0")
    for operator, score in ((quality, quality.score_quality), (toxicity, toxicity.score_toxicity)):
        scored = score(docs, operator.learn(docs, seen))
        assert accuracy(scored) >= 0.97
        assert all(0 <= r.score <= 1 for r in scored.collect())
        assert scored.count() == docs.count()


def test_without_labels(spark):
    docs = documents(spark, ["some text", None])
    none = docs.limit(0).selectExpr("doc_id", "lang as label")
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs, none)).collect()} == {"und"}
    numbers = docs.limit(0).selectExpr("doc_id", "1 as label")
    assert {r.score for r in quality.score_quality(docs, quality.learn(docs, numbers)).collect()} == {0.0}
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.learn(docs, numbers)).collect()} == {0.5}
