"""Best-fit packing of tokenized documents into training sequences under several limits at once.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared document lengths, as attention stays within a document). Each
document goes, longest first, to the open sequence that every capacity allows
and that its weighted vector score prefers: the smallest weighted norm of what
is left (``norm``, the closest fit), or the largest weighted dot product of
the document's needs with what is left (``dot``). Open sequences with equal
residual capacities are interchangeable, so they are kept and filled as one
class, which makes the choice quick however many are open.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.text import append


@dataclass(frozen=True)
class Limits:
    """Capacities of one sequence, and how much each counts when a sequence is chosen.

    Left out, documents and cost never bind, but what is left of them still
    counts: of equally full sequences the one with more documents is filled.
    """

    tokens: int = 2048
    documents: int | None = None
    cost: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: str = "norm"

    def capacity(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.cost or self.tokens**2], dtype=np.int64)


def pack(lengths: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece, given the pieces' lengths of 1 to ``limits.tokens``.

    A piece whose own cost exceeds the cost capacity is an error.
    """
    capacity = limits.capacity()
    if len(lengths) and int(lengths.max()) ** 2 > capacity[2]:
        raise ValueError("a single document exceeds the attention cost of a sequence")
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    scale = np.array(limits.weights) / capacity.astype(float) ** 2
    classes: dict[tuple[int, int, int], list[int]] = {}
    state = np.zeros((1024, 3), dtype=np.int64)
    names: list[tuple[int, int, int]] = []
    place: dict[tuple[int, int, int], int] = {}
    opened = 0

    def add(key: tuple[int, int, int], bins: list[int]) -> None:
        nonlocal state
        if key[0] == 0 or key[1] == 0:
            return
        if key not in place:
            if len(names) == len(state):
                state = np.concatenate([state, np.zeros_like(state)])
            place[key] = len(names)
            state[len(names)] = key
            names.append(key)
        state[place[key]] = key
        classes.setdefault(key, []).extend(bins)

    at = 0
    while at < len(order):
        size = int(lengths[order[at]])
        end = at + int(np.searchsorted(-lengths[order[at:]], -size, side="right"))
        need = np.array([size, 1, size * size])
        while at < end:
            left = state[: len(names)] - need
            fits = np.flatnonzero((left >= 0).all(axis=1))
            if len(fits):
                if limits.rule == "norm":
                    best = fits[np.argmin((left[fits].astype(float) ** 2) @ scale)]
                else:
                    best = fits[np.argmax(state[fits].astype(float) @ (scale * need))]
                key = names[best]
                bins = classes[key]
                used = bins[-(end - at) :]
                del bins[-(end - at) :]
                if not bins:
                    del classes[key]
                    state[best] = -1
            else:
                each = int(min(capacity // need))
                opened_now = -(-(end - at) // each)
                key, used = tuple(capacity.tolist()), list(range(opened, opened + min(opened_now, end - at)))
                opened += len(used)
            count = len(used)
            items = order[at : at + count]
            sequence[items], offset[items] = used, limits.tokens - key[0]
            at += count
            add((key[0] - size, key[1] - 1, key[2] - size * size), used)
    return sequence, offset


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks of the byte strings and the special tokens of a byte-level BPE tokenizer's JSON file.

    The ids must follow the order of the merges, as those of GPT-2 do.
    """
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    model = file["model"]
    ranks = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids do not follow the merges")
    return ranks, special


# How byte-level BPE of the GPT-2 family splits text before merging.
# A long run of white space makes its look-ahead backtrack until the pattern gives up.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of white space (Unicode's, as the pattern has it) from this length on are cut out before the pattern sees them.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")


def token_ids(coder, text: str) -> np.ndarray:
    """The ids of a text by a ``tiktoken`` encoding that splits by ``SPLIT``, special tokens included.

    ``SPLIT`` makes one piece of a run of white space, but leaves its last
    character to what follows, unless that is the text's end or a special
    token. Long runs are encoded as that one piece directly.
    """
    special, ids, at = coder.special_tokens_set, [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(tuple(special), end):
            end -= 1
        ids.append(coder.encode_to_numpy(text[at : run.start()], allowed_special=special))
        ids.append(coder._encode_single_piece(text[run.start() : end]))
        at = end
    ids.append(coder.encode_to_numpy(text[at:], allowed_special=special))
    return np.concatenate(ids)


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Tokenize whole texts and cut only what is longer than ``length`` tokens.

    Each document's ids are followed by ``end_id``, so an empty or null text
    has one token. A longer document is cut from its end into pieces of
    ``length``; its first piece holds the rest and may be shorter. Returns
    one row per piece: ``key``, ``piece``, ``start``, ``length`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers).
    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer.
    """
    ranks, special = read_vocabulary(tokenizer)

    def make():
        import tiktoken

        coder = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def cut(t: bytes | None) -> list[dict]:
            ids = np.append(token_ids(coder, (t or b"").decode()), end_id).astype("<u4")
            edges = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
            return [
                {"piece": i, "start": a, "length": b - a, "ids_crc32": crc32(ids[a:b].tobytes())}
                for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
            ]

        return lambda texts: [[cut(t) for t in texts]]

    fields = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
    return append(docs, fields, make, text, [key]).select(key, F.inline("pieces"))


def pack_pieces(pieces: DataFrame, limits: Limits, window: int = 200_000) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``limits.tokens`` tokens.

    The rows are dealt out evenly by a hash, sorted, and every task packs its own,
    ``window`` rows at a time, so memory is bounded; each window leaves at most
    a few sequences partly filled. Sequence ids are unique, not consecutive.
    """
    source = pieces.drop("sequence_id", "offset").repartition(F.xxhash64(*pieces.columns))
    source = source.sortWithinPartitions(*source.columns)
    schema = source.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []
        rows = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal base
            table = pa.Table.from_batches(held).combine_chunks()
            sequence, offset = pack(table["length"].to_numpy(), limits)
            table = table.append_column("sequence_id", pa.array(sequence + base))
            base += int(sequence.max()) + 1
            yield from table.append_column("offset", pa.array(offset)).to_batches(10_000)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= window:
                yield from flush()
                held, rows = [], 0
        if held:
            yield from flush()

    return source.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack every piece: see :func:`token_pieces`, :func:`pack_pieces`."""
    return pack_pieces(token_pieces(docs, tokenizer, limits.tokens, end_id), limits)
