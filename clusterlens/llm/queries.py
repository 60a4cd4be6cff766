"""Each operator over a folder of Parquet tables, reduced to columns that show what it did.

``folder`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``benchmark.parquet`` (item_id,
text) and ``pages.parquet`` (page_id, url, html), each a file or a directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm import (
    decontamination,
    divergence,
    exact_duplicates,
    fingerprints,
    language,
    main_text,
    near_duplicates,
    packing,
    quality,
    repeats,
    toxicity,
    urls,
)
from clusterlens.llm.training import fold

# Sites to take or leave whatever their URL's words are.
URL_RULES = (
    urls.Rule("allow", "org"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)
TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file() -> str:
    """The tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and its half-replaced copy, with the likeness to that copy and to the next document."""
    return fingerprints.compare_with_next(table(spark, folder, "documents"), shuffle_partitions(spark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside a leaked benchmark passage, and the items they come from."""
    found = decontamination.find_passages(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that never saw a quarter of the documents.

    ``held_out`` marks that quarter, by the remainder of the id's CRC-32.
    """
    docs = table(spark, folder, "documents")
    known = docs.where(fold("doc_id", 4) != 2).select("doc_id", F.col("lang").alias("label"))
    model = language.learn(docs, known)
    found = language.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL: site rules first, then the weighted vocabulary."""
    return urls.judge(table(spark, folder, "pages"), URL_RULES, keep=["page_id"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece of a document."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model that never saw a fifth of the labels (``held_out``)."""
    docs = table(spark, folder, "documents")
    known = table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.learn(docs, known), keep=["doc_id"])
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model that never saw a third of the labels (``held_out``)."""
    docs = table(spark, folder, "documents")
    known = table(spark, folder, "labels").where(fold("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, known), keep=["doc_id"])
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what is left when every string of 100 bytes that the corpus has said before is cut."""
    found = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["size"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose three-word shingles agree to 85 percent or more; the smallest id of a group is kept."""
    found = near_duplicates.group_near_duplicates(table(spark, folder, "documents"), words=3, similarity=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, by a model trained on layouts filled with some of the pages' words."""
    pages = table(spark, folder, "pages")
    found = main_text.extract(pages, main_text.learn(pages), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose texts are equal but for white space; the smallest id of a group is kept."""
    plain = table(spark, folder, "documents").select("doc_id", exact_duplicates.one_space(F.col("text")).alias("text"))
    hashed = plain.withColumn("text_sha256", F.sha2("text", 256))
    found = exact_duplicates.group_equal_texts(hashed, carry=("text_sha256",))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that mark each source."""
    return divergence.audit_sources(table(spark, folder, "documents").select("lang", "source", "text"))
