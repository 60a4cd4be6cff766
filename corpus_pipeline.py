"""Turn a folder of raw documents into packed training sequences.

The stages run in the order of ``STAGES``. Each works on what the stage
before it kept and has written:

* documents in no known language are dropped,
* one document of every group of near duplicates stays,
* passages that an earlier document already has are cut,
* passages of the benchmark are cut,
* the rest is tokenized and packed into sequences of 2048 tokens.

``spark-submit --py-files clusterlens.zip corpus_pipeline.py FOLDER OUT`` runs
them all. ``FOLDER`` holds ``documents.parquet`` and ``benchmark.parquet``;
``TOKENIZER_DIR`` names the folder of the tokenizer's file.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm import decontamination, language, near_duplicates, packing, queries, repeats
from clusterlens.storage import shared_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learn the languages that the documents are marked with and drop documents in none of them."""
    model = language.learn(docs, docs.select("doc_id", F.col("lang").alias("label")))
    return language.identify(docs, model).where("accepted").select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every string of 100 bytes that starts earlier in the corpus too."""
    return recounted(repeats.drop_repeats(docs))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every passage of ten words that a benchmark item has."""
    return recounted(decontamination.remove_passages(docs, queries.table(spark, folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a sequence."""
    return packing.pack_documents(docs, queries.tokenizer_file())


def recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("benchmark_passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``folder`` and return the last one's result.

    Every stage is written to a fresh folder under the session's
    ``spark.checkpoint.dir`` and read back, so a lost executor costs a part of
    one stage. The folders stay for inspection, as the result reads the last.
    """
    here = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{here}/{name}")
        docs = spark.read.parquet(f"{here}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py FOLDER OUT")
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
