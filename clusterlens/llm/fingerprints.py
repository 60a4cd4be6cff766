"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every five-word shingle is hashed once. The upper part of the hash picks one
of ``bins`` bins and the rest competes for the bin's minimum, so one pass over
the shingles gives the whole signature. A bin that no shingle hit borrows the
value of another by optimal densification: it tries bins in an order drawn
from the bin's number alone until one is filled, which keeps two documents'
borrowed values equal with the same probability as their own. Only the low
``bits`` bits of every bin are kept. Two unrelated bins then agree with
probability ``2**-bits``, which :func:`likeness` takes out again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.text import NOT_SPACE, Chunk, RollingHash, Words, append, chunks, mix

EMPTY = np.uint64(2**64 - 1)


class Fingerprinter:
    """Signatures of texts and the likeness of two signatures."""

    def __init__(self, bins: int = 256, bits: int = 4, words: int = 5) -> None:
        if bins & (bins - 1) or 8 % bits:
            raise ValueError("bins must be a power of two and bits a divisor of 8")
        self.bins, self.bits, self.words = bins, bits, words
        self.rolling = RollingHash()

    def signatures(self, texts: list[bytes | None]) -> np.ndarray:
        """One row of ``bins`` small integers per text; all zeros for a text without words."""
        found = Words(Chunk(texts), NOT_SPACE, self.rolling)
        low = np.zeros((len(texts), self.bins), dtype=np.uint8)
        if not len(found.hash):
            return low
        shingle, doc = found.shingles(self.words)
        shift = np.uint64(64 - self.bins.bit_length() + 1)
        minima = np.full(len(texts) * self.bins, EMPTY)
        np.minimum.at(minima, doc * self.bins + (shingle >> shift).astype(np.int64), mix(shingle))
        minima = minima.reshape(len(texts), self.bins)
        has_words = np.flatnonzero(found.count)
        minima[has_words] = self.densify(minima[has_words])
        low[has_words] = (minima[has_words] & np.uint64(2**self.bits - 1)).astype(np.uint8)
        return low

    def densify(self, minima: np.ndarray) -> np.ndarray:
        """Fill every empty bin from the first filled bin of its own fixed random order."""
        out = minima.copy()
        row, bin_ = np.nonzero(minima == EMPTY)
        attempt = 0
        while len(row):
            attempt += 1
            other = (mix((bin_ + attempt * self.bins).astype(np.uint64)) % np.uint64(self.bins)).astype(np.int64)
            value = minima[row, other]
            done = value != EMPTY
            out[row[done], bin_[done]] = value[done]
            row, bin_ = row[~done], bin_[~done]
        return out

    def pack(self, low: np.ndarray) -> list[str]:
        """Hexadecimal text of the packed bits, ``bins * bits / 4`` characters each."""
        each = 8 // self.bits
        packed = np.zeros((len(low), self.bins // each), dtype=np.uint8)
        for i in range(each):
            packed = (packed << self.bits) | low[:, i::each]
        return [row.tobytes().hex() for row in packed]

    def likeness(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Estimated Jaccard similarity of the shingle sets behind two arrays of signatures."""
        chance = 2.0**-self.bits
        return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0.0, 1.0)


def fingerprint(docs: DataFrame, text: str = "text", bins: int = 256, bits: int = 4, words: int = 5) -> DataFrame:
    """Append ``fingerprint`` (hexadecimal string) to ``docs``.

    Equal texts have equal fingerprints. A null, empty or blank text has the
    all-zero fingerprint; a text of fewer than ``words`` words counts as one
    shingle. An existing column ``fingerprint`` is replaced.
    """

    def make():
        maker = Fingerprinter(bins, bits, words)
        return lambda texts: [maker.pack(maker.signatures(texts))]

    return append(docs, "fingerprint string", make, text)


def compare_with_next(docs: DataFrame, parts: int, bins: int = 256, bits: int = 4, words: int = 5) -> DataFrame:
    """Test fingerprints on half-replaced texts and on unrelated neighbours.

    The documents are taken in ascending ``doc_id``; after the last comes the
    first. Each one's edited text has its last ``floor(n / 2)`` code points
    replaced by as many from the start of the next document (or all of it).
    Null texts count as empty. Rows without an id come first, and rows that
    share an id follow each other in the order of their texts.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness of
    the document's fingerprint to the edited text's and the next document's.

    The ids are cut at approximate quantiles into ``parts`` ranges. The first
    document of each range is also sent to the range before it, so that every
    document meets its successor in one pass over a sorted partition.
    """
    docs = docs.select("doc_id", "text")
    share = [i / parts for i in range(parts)]
    bounds = docs.agg(F.percentile_approx("doc_id", share, 10_000), F.min("doc_id")).first()
    starts = sorted({*(bounds[0] or []), bounds[1]} - {None}) or [0]
    last = len(starts) - 1

    @F.pandas_udf("int")
    def range_of(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(starts, ids.to_numpy(), side="right") - 1, dtype="int32")

    known = F.coalesce("doc_id", F.lit(starts[0]))
    own = docs.withColumns({"part": range_of(known), "ahead": F.lit(0)})
    ahead = docs.where(F.col("doc_id").isin(starts)).groupBy("doc_id").agg(F.min("text").alias("text")).withColumns(
        {"part": (range_of("doc_id") + last) % F.lit(last + 1), "ahead": F.lit(1)}
    )
    placed = own.unionByName(ahead).repartitionById(last + 1, F.col("part"))
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        maker = Fingerprinter(bins, bits, words)
        held: tuple | None = None
        for batch, texts in chunks(batches):
            ids = batch.column("doc_id").to_pylist()
            texts = [t or b"" for t in texts]
            if held:
                ids, texts = [held[0], *ids], [held[1], *texts]
            held = ids[-1], texts[-1]
            if len(ids) < 2:
                continue
            strings = [t.decode() for t in texts]
            edited = [
                (a[: len(a) - len(a) // 2] + b[: len(a) // 2]).encode()
                for a, b in zip(strings, strings[1:], strict=False)
            ]
            plain, changed = maker.signatures(texts), maker.signatures(edited)
            columns = [
                pa.array(ids[:-1], pa.int64()),
                pa.array([len(s) for s in strings[:-1]], pa.int64()),
                pa.array([sha256(t).hexdigest() for t in edited], pa.string()),
                pa.array(maker.pack(plain[:-1]), pa.string()),
                pa.array(maker.pack(changed), pa.string()),
                pa.array(maker.likeness(plain[:-1], changed)),
                pa.array(maker.likeness(plain[:-1], plain[1:])),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.replace(",", "").split()[::2])

    return placed.sortWithinPartitions("ahead", "doc_id", "text").drop("part", "ahead").mapInArrow(run, schema)
