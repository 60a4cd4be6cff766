"""Exact substring deduplication: remove what an earlier place of the corpus already says.

A byte is removed if a string of ``length`` bytes covers it that also starts
earlier: in a document with a smaller id, or earlier in the same document.

1. *Cut.* Every string of ``length`` bytes contains one smallest 32-byte
   substring by hash, its anchor; equal strings have equal anchors. A document
   falls into pieces of neighbouring strings with the same anchor, and only
   the pieces' hashes are shuffled, by anchor. A piece that appears again in
   the same chunk of documents is settled there, so a group of copies of any
   size sends a partition one entry per chunk at most.
2. *Compare.* Of equal pieces the earliest stays. Where pieces share an anchor
   but differ, as at the edges of a repeated passage, their text is fetched
   and the suffixes of all such pieces of a partition are sorted by external
   induction (:mod:`clusterlens.llm.suffixes`). Neighbours with a common
   prefix of ``length`` bytes are the repeats; the earliest of each run stays.
3. *Remove.* The covered stretches return to their documents.

Text is shuffled twice, by a hash of the document's id, and read as a stream
in sorted partitions, after the small lists that say what to do with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clusterlens.llm.suffixes import SuffixSorter
from clusterlens.llm.text import BASE, Chunk, RollingHash, chunks, mix
from clusterlens.storage import shared_folder

GRAM = 32
SEGMENT = 8 << 20
#: A stretch of a document: its id, first byte and size.
SPAN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("size", "<i4")])
#: A piece on its way to the others with its anchor; ``at`` indexes the message's table of documents.
PIECE = np.dtype([("anchor", "<u4"), ("piece", "<u8"), ("at", "<u2"), ("start", "<u4"), ("size", "u1")])
#: A request for the text of a piece; ``part`` is where it is compared, -1 for string by string anywhere.
REQUEST = np.dtype([("doc", "<i8"), ("start", "<i8"), ("size", "<i4"), ("anchor", "<u4"), ("part", "<i4")])
#: What a message's body holds. Texts sort last, so a task has its instructions before the first text.
REMOVE, PIECES, FETCH, STRINGS, TEXT = range(5)
MESSAGE = "kind int, part int, body binary"


class Cutter:
    """Cuts texts into pieces of strings with a common anchor."""

    def __init__(self, length: int) -> None:
        if length < GRAM or length > 150:
            raise ValueError(f"length must be {GRAM} to 150 bytes")
        self.length, self.window, self.rolling = length, length - GRAM + 1, RollingHash()

    def cut(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text number, first byte, size, anchor hash, piece hash) of every piece."""
        chunk = Chunk(texts)
        sums = self.rolling.prefix(chunk.data)
        n = len(chunk.data) - GRAM + 1
        if n < self.window:
            return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
        gram = (sums[GRAM:] - sums[:-GRAM]) * self.rolling.inverse[:n] * np.uint64(BASE)
        gram ^= gram >> np.uint64(32)
        gram *= np.uint64(BASE)
        place = np.uint64((1 << 26) - 1)
        low = gram & ~place | np.arange(n, dtype=np.uint64)
        reach = 1
        while 2 * reach <= self.window:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        rest = self.window - reach
        if rest:
            low = np.minimum(low[:-rest], low[rest:])
        anchor = (low & place).astype(np.int64)
        long = chunk.lengths >= self.length
        step = np.zeros(len(anchor) + 1, dtype=np.int8)
        step[chunk.starts[long]] = 1
        step[chunk.ends[long] - self.length + 1] -= 1
        inside = np.cumsum(step[:-1], dtype=np.int8) > 0
        change = np.append(True, anchor[1:] != anchor[:-1]) | np.append(True, inside[1:] != inside[:-1])
        begin = np.flatnonzero(change)
        end = np.append(begin[1:], len(anchor)) + self.length - 1
        begin, end = begin[inside[begin]], end[inside[begin]]
        doc = np.searchsorted(chunk.starts, begin, side="right") - 1
        piece = self.rolling.spans(sums, begin, end)
        return doc, begin - chunk.starts[doc], end - begin, mix(gram[anchor[begin]]), piece


def bucket(doc: np.ndarray, parts: int) -> np.ndarray:
    """The partition of a document; :func:`bucket_column` is the same in Spark."""
    return (doc ^ (doc >> 5) ^ (doc >> 11)) % parts


def bucket_column(parts: int) -> Column:
    doc = F.col("doc_id")
    part = F.pmod(doc.bitwiseXOR(F.shiftright(doc, 5)).bitwiseXOR(F.shiftright(doc, 11)), F.lit(parts))
    return F.coalesce(part, F.lit(0)).cast("int")


def spans_of(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    out = np.empty(len(doc), dtype=SPAN)
    out["doc"], out["start"], out["size"] = doc, start, size
    return out


def merge(spans: np.ndarray) -> np.ndarray:
    """Join overlapping and touching stretches of a document; the result is sorted."""
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    if not len(spans):
        return spans
    first = np.append(True, spans["doc"][1:] != spans["doc"][:-1])
    base = np.cumsum(first) * (int((spans["start"] + spans["size"]).max()) + 1)
    end = np.maximum.accumulate(spans["start"] + spans["size"] + base)
    begin = np.flatnonzero(first | (np.append(-1, end[:-1]) < spans["start"] + base))
    last = np.append(begin[1:], len(spans)) - 1
    return spans_of(spans["doc"][begin], spans["start"][begin], end[last] - base[begin] - spans["start"][begin])


def settle(key: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the earliest of each group of equal keys, and of all others.

    What stands at the earliest place itself, as in a repeated row, is in neither.
    """
    order = np.lexsort((start, doc, *key))
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for k in key:
        new[1:] |= k[order][1:] != k[order][:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order[new], order[(doc[first] != doc[order]) | (start[first] != start[order])]


def by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each partition number with the indices that belong to it."""
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.append(True, part[order][1:] != part[order][:-1])) if len(part) else []
    for i, rows in enumerate(np.split(order, edges[1:])) if len(part) else ():
        yield int(part[order[edges[i]]]), rows


def to_docs(spans: np.ndarray, parts: int) -> list[tuple]:
    """Messages that tell the documents' partitions what to remove."""
    spans = merge(spans)
    return [(REMOVE, part, spans[rows].tobytes()) for part, rows in by_part(bucket(spans["doc"], parts))]


def message_batch(messages: list[tuple]) -> pa.RecordBatch:
    kind, part, body = zip(*messages, strict=True) if messages else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(kind, pa.int32()), pa.array(part, pa.int32()), pa.array(body, pa.binary())], ["kind", "part", "body"]
    )


def cut_task(length: int, parts: int):
    """Step 1: cut every chunk of documents, settle its own repeats, send the other pieces to their anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(length)
        for batch, texts in chunks(batches):
            ids = batch.column("doc_id").to_numpy()
            for offset in range(0, max(map(len, texts)) if len(texts) == 1 else 1, SEGMENT):
                some = [t[offset : offset + SEGMENT + length - 1] for t in texts] if len(texts) == 1 else texts
                at, start, size, anchor, piece = cutter.cut(some)
                first, other = settle([piece], ids[at], start)
                messages = to_docs(spans_of(ids[at[other]], start[other] + offset, size[other]), parts)
                for part, rows in by_part((anchor[first] % np.uint64(parts)).astype(np.int64)):
                    rows = first[rows]
                    own, place = np.unique(at[rows], return_inverse=True)
                    out = np.empty(len(rows), dtype=PIECE)
                    out["anchor"], out["piece"], out["at"] = anchor[rows] >> np.uint64(32), piece[rows], place
                    out["start"], out["size"] = start[rows] + offset, size[rows]
                    messages.append((PIECES, part, b"".join([np.int64(len(own)).tobytes(), ids[own].tobytes(), out.tobytes()])))
                yield message_batch(messages)

    return run


def match_task(parts: int, crowd: int):
    """Step 2: settle equal pieces of an anchor; ask for the text of pieces that differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, pieces, here = [], [], 0
        for batch in batches:
            yield batch.filter(pa.compute.equal(batch.column("kind"), REMOVE))
            for kind, part, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == PIECES:
                    here = part
                    count = int(np.frombuffer(body, np.int64, 1)[0])
                    own = np.frombuffer(body, PIECE, offset=8 + 8 * count)
                    docs.append(np.frombuffer(body, np.int64, count, 8)[own["at"]])
                    pieces.append(own)
        if not pieces:
            return
        doc, piece = np.concatenate(docs), np.concatenate(pieces)
        first, other = settle([piece["piece"], piece["anchor"]], doc, piece["start"])
        yield message_batch(to_docs(spans_of(doc[other], piece["start"][other], piece["size"][other]), parts))
        anchor = piece["anchor"][first]
        new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        count = np.diff(np.append(new, len(anchor)))
        group = np.repeat(count, count)
        first, group = first[group > 1], group[group > 1]
        ask = np.empty(len(first), dtype=REQUEST)
        ask["doc"], ask["start"], ask["size"] = doc[first], piece["start"][first], piece["size"][first]
        ask["anchor"], ask["part"] = piece["anchor"][first], np.where(group > crowd, -1, here)
        yield message_batch([(FETCH, p, ask[rows].tobytes()) for p, rows in by_part(bucket(ask["doc"], parts))])

    return run


def fetch_task(length: int, parts: int):
    """Step 3: read the asked pieces from the texts and send them to be sorted.

    Pieces of a crowded anchor are sent string by string to partitions drawn
    from the strings themselves, each chunk's repeats settled first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: list[np.ndarray] = []
        ready = None
        rolling = RollingHash()
        for batch, texts in chunks(batches, "body"):
            kinds, ids = batch.column("kind").to_numpy(), batch.column("doc_id").to_pylist()
            asked += [np.frombuffer(t, REQUEST) for t, k in zip(texts, kinds, strict=True) if k == FETCH]
            if kinds[-1] != TEXT:
                continue
            if ready is None:
                ready = np.concatenate(asked) if asked else np.empty(0, REQUEST)
                ready = ready[np.argsort(ready["doc"], kind="stable")]
            found, text = [], []
            for i in np.flatnonzero(kinds == TEXT):
                a, b = np.searchsorted(ready["doc"], [ids[i], ids[i] + 1])
                for r in ready[a:b]:
                    text.append(texts[i][r["start"] : r["start"] + r["size"]])
                found.append(ready[a:b])
            rows, messages = np.concatenate(found), []
            rows["size"] = [len(t) for t in text]
            whole = rows["size"] >= length
            rows, text = rows[whole], [t for t, w in zip(text, whole, strict=True) if w]
            crowded = np.flatnonzero(rows["part"] < 0)
            if len(crowded):
                more = Chunk([text[i] for i in crowded])
                count = more.lengths - length + 1
                which = np.repeat(np.arange(len(crowded)), count)
                step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                begin = more.starts[which] + step
                key = rolling.spans(rolling.prefix(more.data), begin, begin + length)
                own = rows[crowded[which]]
                own["start"] += step
                own["size"], own["anchor"], own["part"] = length, key >> np.uint64(32), key % np.uint64(parts)
                first, other = settle([key], own["doc"], own["start"])
                messages += to_docs(spans_of(own["doc"][other], own["start"][other], own["size"][other]), parts)
                text = [t for t, c in zip(text, rows["part"] < 0, strict=True) if not c]
                rows = np.concatenate([rows[rows["part"] >= 0], own[first]])
                text += [more.data[a : a + length].tobytes() for a in begin[first]]
            for part, at in by_part(rows["part"].astype(np.int64)):
                body = [np.int64(len(at)).tobytes(), rows[at].tobytes(), *(text[i] for i in at)]
                messages.append((STRINGS, part, b"".join(body)))
            yield message_batch(messages)

    return run


def sort_task(length: int, parts: int, block: int = 2 << 20):
    """Step 4: sort the suffixes of the pieces, some anchors at a time, and settle equal strings."""

    def repeats(rows: np.ndarray, text: list[bytes]) -> np.ndarray:
        joined = np.frombuffer(b"\0".join([*text, b""]), dtype=np.uint8).astype(np.int16) + 1
        begin = np.cumsum(rows["size"] + 1) - rows["size"] - 1
        joined[begin + rows["size"]] = 0
        place, common = SuffixSorter(joined, length).sort()
        run = np.cumsum(common < length)
        in_run = np.append(common[1:] >= length, False) | (common >= length)
        place, run = place[in_run], run[in_run]
        own = np.searchsorted(begin, place, side="right") - 1
        doc, start = rows["doc"][own], rows["start"][own] + place - begin[own]
        _, other = settle([run], doc, start)
        return merge(spans_of(doc[other], start[other], np.full(len(other), length)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, text = [], []
        for batch in batches:
            yield batch.filter(pa.compute.equal(batch.column("kind"), REMOVE))
            for kind, body in zip(batch.column("kind").to_pylist(), batch.column("body").to_pylist(), strict=True):
                if kind == STRINGS:
                    count = int(np.frombuffer(body, np.int64, 1)[0])
                    rows = np.frombuffer(body, REQUEST, count, 8)
                    ends = 8 + REQUEST.itemsize * count + np.cumsum(rows["size"])
                    text += [body[e - s : e] for e, s in zip(ends.tolist(), rows["size"].tolist(), strict=True)]
                    found.append(rows)
        if not found:
            return
        rows = np.concatenate(found)
        order = np.argsort(rows["anchor"], kind="stable")
        new = np.flatnonzero(np.append(True, rows["anchor"][order][1:] != rows["anchor"][order][:-1]))
        filled = np.cumsum(rows["size"][order].astype(np.int64))[np.append(new[1:], len(order)) - 1]
        cuts = new[1:][np.diff(filled // block) > 0]
        for some in np.split(order, cuts):
            yield message_batch(to_docs(repeats(rows[some], [text[i] for i in some]), parts))

    return run


def remove_repeats(
    docs: DataFrame, length: int = 100, parts: int | None = None, crowd: int = 20_000, whole_characters: bool = False
) -> DataFrame:
    """Find and cut every repeated string of ``length`` bytes in ``docs`` (``doc_id``, ``text``).

    Returns the other columns of ``docs`` with ``kept`` (binary: the bytes that
    stay, which may split a character unless ``whole_characters`` keeps those
    at the edges) and ``removed`` (the maximal stretches cut, as first byte and
    size). Null texts count as empty; texts shorter than
    ``length`` stay whole. Repeated rows count as one document, and rows without
    an id stay whole and are compared with nothing. Rows that share an id but
    not the text get each other's cuts: give them ids of their own first.
    ``parts`` defaults
    to the session's shuffle partitions; an anchor with more than ``crowd``
    different pieces is spread over all of them.

    The lists of repeats are written to the session's checkpoint folder once.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pieces = text.mapInArrow(cut_task(length, parts), MESSAGE).repartitionById(parts, F.col("part"))
    matched = pieces.mapInArrow(match_task(parts, crowd), MESSAGE).checkpoint()

    def meet(rows: DataFrame, messages: DataFrame) -> DataFrame:
        own = rows.withColumns({"kind": F.lit(TEXT), "part": bucket_column(parts), "body": F.coalesce("text", F.lit("")).cast("binary")})
        every = messages.unionByName(own.drop("text"), allowMissingColumns=True)
        return every.repartitionById(parts, F.col("part")).sortWithinPartitions("kind")

    asked = meet(text, matched.where(F.col("kind") == FETCH))
    strings = asked.mapInArrow(fetch_task(length, parts), MESSAGE).repartitionById(parts, F.col("part"))
    removals = matched.where(F.col("kind") == REMOVE).unionByName(strings.mapInArrow(sort_task(length, parts), MESSAGE))
    kept = [c for c in docs.columns if c.lower() not in ("text", "kept", "removed")]
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row_"))
    schema = StructType([rows.schema["_row_"], *StructType.fromDDL("kept binary, removed array<struct<start: long, size: long>>")])
    schema["_row_"].nullable = True
    cut = meet(rows, removals).mapInArrow(cut_out_task(whole_characters), schema)
    return cut.select(*[F.col("_row_")[c].alias(c) for c in kept], "kept", "removed")


def narrow(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a stretch of UTF-8 that holds whole characters only."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def cut_out_task(whole_characters: bool):
    """Step 5: take the listed stretches out of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: list[np.ndarray] = []
        spans = None
        for batch, texts in chunks(batches, "body"):
            kinds = batch.column("kind").to_numpy()
            lists += [np.frombuffer(t, SPAN) for t, k in zip(texts, kinds, strict=True) if k == REMOVE]
            if kinds[-1] != TEXT:
                continue
            if spans is None:
                spans = merge(np.concatenate(lists)) if lists else np.empty(0, SPAN)
            first = int(np.argmax(kinds == TEXT))
            batch, texts = batch.slice(first), texts[first:]
            left, removed = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                a, b = (0, 0) if doc is None else np.searchsorted(spans["doc"], [doc, doc + 1])
                own = [(s, s + n) for s, n in zip(spans["start"][a:b].tolist(), spans["size"][a:b].tolist(), strict=True)]
                own = [(s, min(e, len(text))) for s, e in own if s < len(text)]
                if whole_characters:
                    own = [(s, e) for s, e in (narrow(text, *x) for x in own) if e > s]
                edges = [0, *(x for pair in own for x in pair), len(text)]
                left.append(b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": s, "size": e - s} for s, e in own])
            cut = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("_row_"), pa.array(left, pa.binary()), cut], ["_row_", "kept", "removed"])

    return run


def drop_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every repeated string of ``length`` bytes out of ``docs.text``, whole characters only.

    Documents of which nothing but white space is left are dropped; those
    without a repeat stay as they are, null and empty ones too.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own")
    found = remove_repeats(docs.select("doc_id", "text", own), length, whole_characters=True)
    cut = F.size("removed") > 0
    left = found.withColumn("left", F.when(cut, F.col("kept").cast("string")).otherwise(F.col("own.text")))
    stay = left.where(~cut | F.col("left").rlike(r"\S"))
    return stay.select(*[(F.col("left") if c.lower() == "text" else F.col("own")[c]).alias(c) for c in docs.columns])
