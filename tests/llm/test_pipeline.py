"""The whole pipeline on a small made-up corpus."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents
from tests.llm.test_classifiers import SYLLABLES, speech


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(9)
    langs = [rng.choice([*SYLLABLES]) for _ in range(120)]
    texts = [speech(rng, x, 60) for x in langs]
    leaked, passage = speech(rng, "aa", 15), speech(rng, "aa", 60)
    texts[3] = texts[2] + " end"
    texts[5], texts[7] = f"{texts[5]} {passage}", f"{passage} {texts[7]}"
    texts[9] = f"{texts[9]} {leaked}."
    docs = documents(spark, [*texts, None, "123"], [*langs, None, None])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert kept["language_id"].keys() == {*range(120)}
    assert kept["near_duplicates"].keys() == {*range(120)} - {3}
    cut = kept["repeated_passages"]
    assert passage in cut[5].text and passage not in cut[7].text and cut[7].n_chars == len(cut[7].text)
    assert leaked in cut[9].text and leaked not in kept["benchmark_passages"][9].text
    assert kept["benchmark_passages"].keys() == kept["packing"].keys() == {*range(120)} - {3}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept["packing"])
