"""Small made-up corpora for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], langs: list[str | None] | None = None) -> DataFrame:
    """Documents 0, 1, ... with these texts, in three partitions."""
    langs = langs or [None] * len(texts)
    rows = [(i, t, lang, "made-up", None if t is None else len(t)) for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentences(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def edited(rng: random.Random, text: str, share: float) -> str:
    """The text with about this share of its words replaced."""
    return " ".join(f"x{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split(" "))
