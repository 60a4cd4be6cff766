"""Benchmark decontamination: find the test phrases that occur in training documents.

Phrases are windows of consecutive words of the benchmark items. Every shard
of documents (a few megabytes of text inside a task) gets an FM-index, all
phrases are searched in it backwards at once, and the words of their
occurrences are merged into spans to remove.

The index leaves out words that cannot be part of an occurrence: those that no
item has, and those that follow and precede no word that they follow or
precede in some item. What is left of ordinary text is short, and what is left
of a leaked passage is all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clusterlens.llm.fmindex import FMIndex
from clusterlens.llm.text import ALPHANUMERIC, Chunk, RollingHash, Words, chunks

FOUND = (
    "n_words long, spans array<struct<start: long, end: long, first_word: long, last_word: long>>, items array<string>"
)


class Phrases:
    """The distinct word windows of some benchmark items, as numbers of the items' vocabulary."""

    def __init__(self, names: list[str], texts: list[bytes | None], window: int) -> None:
        words = Words(Chunk(texts), ALPHANUMERIC, RollingHash())
        self.vocabulary, number = np.unique(words.hash, return_inverse=True)
        number = number + 1
        self.names = names
        inner = np.flatnonzero(words.doc[1:] == words.doc[:-1])
        self.pairs = np.unique(self.pair(number[inner], number[inner + 1]))
        self.by_length: dict[int, np.ndarray] = {}
        self.items: dict[int, list[np.ndarray]] = {}
        length = np.minimum(words.count, window)
        for size in sorted({*length.tolist()} - {0}):
            own = np.flatnonzero(length == size)
            starts = [np.arange(words.first[i], words.first[i + 1] - size + 1) for i in own]
            item = np.repeat(own, [len(s) for s in starts])
            rows = number[np.concatenate(starts)[:, None] + np.arange(size)]
            distinct, which = np.unique(rows, axis=0, return_inverse=True)
            which = which.ravel()
            order = np.argsort(which, kind="stable")
            self.by_length[size] = distinct
            self.items[size] = np.split(item[order], np.cumsum(np.bincount(which))[:-1])
        self.shortest = min(self.by_length, default=0)
        self.lone = np.unique(self.by_length[1]) if 1 in self.by_length else np.empty(0, dtype=np.int64)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a * (len(self.vocabulary) + 1) + b

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, 0 for words that no item has."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


class Shard:
    """Occurrences of the phrases in one chunk of documents."""

    def __init__(self, texts: list[bytes | None], phrases: Phrases, rolling: RollingHash) -> None:
        chunk = Chunk(texts)
        self.words = words = Words(chunk, ALPHANUMERIC, rolling)
        self.offset = chunk.starts
        self.covered = np.zeros(len(words.hash), dtype=bool)
        self.items: dict[int, set[int]] = {}
        if not len(phrases.vocabulary) or not len(words.hash):
            return
        number = phrases.numbers(words.hash)
        linked = np.zeros(len(number) + 1, dtype=bool)
        near = np.flatnonzero((number[1:] > 0) & (number[:-1] > 0) & (words.doc[1:] == words.doc[:-1]))
        linked[near + 1] = np.isin(phrases.pair(number[near], number[near + 1]), phrases.pairs)
        kept = linked[:-1] | linked[1:] | np.isin(number, phrases.lone)
        begins = np.flatnonzero(kept & ~linked[:-1])
        ends = np.flatnonzero(kept & ~linked[1:]) + 1
        long = ends - begins >= phrases.shortest
        begins, sizes = begins[long], (ends - begins)[long]
        if not len(begins):
            return
        place = np.repeat(begins - np.cumsum(sizes + 1) + sizes + 1, sizes + 1) + np.arange((sizes + 1).sum())
        sequence = number[np.minimum(place, len(number) - 1)]
        sequence[np.cumsum(sizes + 1) - 1] = 0
        hits = np.zeros(len(number) + 1, dtype=np.int64)
        index = FMIndex(sequence, len(phrases.vocabulary))
        for size, rows in phrases.by_length.items():
            first, end = index.search(rows)
            count = end - first
            which = np.repeat(np.arange(len(rows)), count)
            within = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            at = place[index.locate(first[which] + within)]
            np.add.at(hits, at, 1)
            np.add.at(hits, at + size, -1)
            for pair in np.unique(words.doc[at] * len(rows) + which):
                self.items.setdefault(int(pair) // len(rows), set()).update(phrases.items[size][int(pair) % len(rows)])
        self.covered = np.cumsum(hits[:-1]) > 0

    def result(self, doc: int, names: list[str]) -> tuple[int, list[dict], list[str]]:
        """(words, merged spans in bytes and words, names of the items) of one document."""
        words, first = self.words, int(self.words.first[doc])
        count = int(words.count[doc])
        if doc not in self.items:
            return count, [], []
        inside = np.concatenate([[False], self.covered[first : first + count], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        spans = [
            {
                "start": int(words.start[first + a] - self.offset[doc]),
                "end": int(words.end[first + b - 1] - self.offset[doc]),
                "first_word": int(a),
                "last_word": int(b - 1),
            }
            for a, b in zip(edges[::2], edges[1::2], strict=True)
        ]
        return count, spans, sorted({names[i] for i in self.items[doc]})


def join_spans(spans: list[dict]) -> list[dict]:
    """Merge spans that overlap or touch by words."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["first_word"]):
        if out and s["first_word"] <= out[-1]["last_word"] + 1:
            if s["last_word"] > out[-1]["last_word"]:
                out[-1] = out[-1] | {"end": s["end"], "last_word": s["last_word"]}
        else:
            out.append(s)
    return out


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    keep: list[str] | None = None,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Append ``n_words``, ``spans`` and ``items`` to ``docs``.

    Words are runs of ASCII letters (whatever their case), digits and
    characters above U+007F. ``benchmark`` has ``item_id`` and ``text``. A
    window is ``window`` consecutive words of an item; an item of fewer words,
    but not none, is one window. ``spans`` are the merged stretches of words
    inside any occurrence, with their places in UTF-8 bytes and in words;
    ``items`` names the items found, in the order of their ids as text. Null
    texts have no words, and an item with a null id is named by empty text.

    A large benchmark is taken in blocks of about ``block_bytes`` of text, each
    searched in all documents, so the phrases sent to the tasks stay bounded.
    """
    taken = {f.name.lower() for f in StructType.fromDDL(FOUND)}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    found = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("_text_"), *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(FOUND)
    ])
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.col("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block)
        own = part.select("name", F.col("text").cast("binary").alias("text")).toArrow()
        found = search(found, Phrases(own["name"].to_pylist(), own["text"].to_pylist(), window))
    return found.drop("_text_")


def search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Add the phrases' occurrences to what earlier blocks have found."""
    schema = docs.schema
    spans_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "end", "first_word", "last_word")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch, texts in chunks(batches, "_text_"):
            shard = Shard(texts, phrases, rolling)
            made = [shard.result(i, phrases.names) for i in range(len(texts))]
            old_spans, old_items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            columns = [
                pa.array([m[0] for m in made], pa.int64()),
                pa.array([join_spans((o or []) + m[1]) for o, m in zip(old_spans, made, strict=True)], spans_type),
                pa.array([sorted({*(o or []), *m[2]}) for o, m in zip(old_items, made, strict=True)], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *columns], schema.names)

    return docs.mapInArrow(run, schema)


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Cut the benchmark's passages out of ``docs.text`` and drop documents of which nothing is left.

    A space takes the place of every removed stretch. Documents without a
    passage stay as they are, null and empty ones too.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own")
    found = find_passages(docs.select("text", own), benchmark, window)
    before = F.transform(
        F.arrays_zip(
            F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end")).alias("a"),
            F.concat(F.col("spans.start"), F.array(F.octet_length("text").cast("long"))).alias("b"),
        ),
        lambda s: F.substring(F.col("text").cast("binary"), (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int")).cast("string"),
    )
    left = F.when(F.size("spans") > 0, F.array_join(before, " ")).otherwise(F.col("text"))
    out = found.withColumn("text", left).where((F.size("spans") == 0) | (F.trim("text") != ""))
    return out.select(*[(F.col("text") if c.lower() == "text" else F.col("own")[c]).alias(c) for c in docs.columns])
