"""Words, shingles and rolling hashes of many documents at once, as numpy arrays.

A chunk of documents is one byte array with a newline before, between and
after the texts. Words are maximal runs of the bytes of a word class; every
class excludes the newline, so no word crosses a document. All hashes depend
on the bytes alone and are equal in every task and run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15
WORD_SEED = 20240607

# Word classes, by byte value. UTF-8 keeps every character above U+007F in
# bytes above 0x7F, so a class of ASCII characters is a class of bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class RollingHash:
    """64-bit polynomial hashes of any span of a byte array, from prefix sums.

    The power tables grow to the longest array seen, so one object should
    serve a whole task.
    """

    def __init__(self) -> None:
        self.letters = np.random.default_rng(WORD_SEED).integers(1, 2**63, 256, dtype=np.uint64)
        self.power = self.inverse = np.ones(1, dtype=np.uint64)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums whose differences hash the spans of ``data``."""
        if len(self.power) <= len(data):
            n = len(data) + 1
            for name, base in (("power", BASE), ("inverse", pow(BASE, -1, 2**64))):
                table = np.full(n, base, dtype=np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.letters[data] * self.power[: len(data)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per span, equal for equal bytes."""
        return mix((sums[end] - sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class Chunk:
    """Documents side by side in one byte array."""

    def __init__(self, texts: list[bytes | None]) -> None:
        texts = [t or b"" for t in texts]
        self.data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
        self.lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.starts = 1 + np.cumsum(self.lengths + 1) - self.lengths - 1
        self.ends = self.starts + self.lengths

    def __len__(self) -> int:
        return len(self.lengths)


class Words:
    """The words of a chunk: byte spans, hashes, and where each document's words begin."""

    def __init__(self, chunk: Chunk, word_class: np.ndarray, rolling: RollingHash, lower: bool = True) -> None:
        data = LOWER[chunk.data] if lower else chunk.data
        inside = word_class[data]
        data = np.where(inside, data, np.uint8(32))
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.data, self.start, self.end = data, edges[0::2], edges[1::2]
        self.sums = rolling.prefix(data)
        self.hash = rolling.spans(self.sums, self.start, self.end)
        self.first = np.append(np.searchsorted(self.start, chunk.starts), len(self.start))
        self.count = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(chunk)), self.count)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash, document) of every run of ``size`` words, in document order.

        A document of fewer words, but not none, has its whole sequence as one.
        """
        n = len(self.hash)
        place = np.arange(n) - self.first[self.doc]
        length = np.minimum(size, self.count[self.doc])
        keep = (place + size <= self.count[self.doc]) | (place == 0)
        at, length = np.flatnonzero(keep), length[keep]
        out = length.astype(np.uint64) * np.uint64(BASE)
        for i in range(size):
            here = np.minimum(at + i, n - 1)
            step = mix(out + self.hash[here])
            out = step if i == 0 else np.where(i < length, step, out)
        return out, self.doc[at]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list]]:
    """Cut Arrow batches into slices of about ``CHUNK_BYTES`` of text, never inside a document.

    Yields each slice with its texts as bytes; a null text stays null.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).to_pylist()
        begin = size = 0
        for i, text in enumerate(texts):
            more = len(text or b"")
            if i > begin and size + more > CHUNK_BYTES:
                yield batch.slice(begin, i - begin), texts[begin:i]
                begin, size = i, 0
            size += more
        if len(texts) > begin:
            yield batch.slice(begin), texts[begin:]


def append(docs: DataFrame, fields: str, make: Callable, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append columns computed from whole texts, a chunk at a time.

    ``make()`` runs once per task and returns a function from a list of texts
    (bytes or null) to one list or array per new column; ``fields`` names and
    types them. Existing columns of those names are replaced, whatever their
    case. ``keep`` lists the columns to return beside them (default: all).
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    inner = "_text_"
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias(inner))
    schema = StructType([*source.schema.fields[:-1], *new.fields])
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch, texts in chunks(batches, inner):
            made = [pa.array(c, t) for c, t in zip(work(texts), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], schema.names)

    return source.mapInArrow(run, schema)
