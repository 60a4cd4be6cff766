"""Bounded samples of labelled documents for models that are trained on the Spark driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 200


def fold(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``folds``: a fold that any system can recompute."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[list[bytes], list]:
    """About ``per_class`` texts of every label value, with their labels.

    ``labels`` has ``doc_id`` and ``label``; null labels are left out. Rows
    are chosen by a hash of the id against a rate per label, so the sample is
    the same in every run and its size does not grow with the table. More
    than ``MAX_CLASSES`` label values are an error.
    """
    labels = labels.where("label is not null and doc_id is not null").select("doc_id", "label")
    counts = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} label values")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for row in counts:
        chosen = chosen | ((F.col("label") == F.lit(row["label"])) & (place < per_class / row["count"]))
    few = labels.where(chosen).limit(2 * per_class * max(1, len(counts)))
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(few), "doc_id")
    rows = found.select(F.col("text").cast("binary").alias("text"), "label", "doc_id").toArrow().sort_by("doc_id")
    return rows["text"].to_pylist(), rows["label"].to_pylist()
