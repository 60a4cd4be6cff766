"""Packing as an exact round trip through the public tokenizer; fingerprints against exact similarity."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from clusterlens.llm.fingerprints import compare_with_next, fingerprint
from clusterlens.llm.packing import SPLIT, Limits, pack, pack_documents, read_vocabulary, token_ids
from clusterlens.llm.queries import TOKENIZER
from tests.llm.corpus import documents, edited, sentences


def test_packed_pieces_are_the_tokens_of_every_text(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rng, size = random.Random(2), 64
    texts = [None, "", "  \n\n x", "Él dijo: «¿Qué?» 漢字 🙂 it's 12,345", "<|endoftext|> in text", sentences(rng, 3000)]
    texts += [sentences(rng, rng.randint(0, 60)) for _ in range(80)] + ["tie tie"] * 5
    rows = pack_documents(documents(spark, texts), path, Limits(tokens=size)).collect()
    coder, pieces, filled = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for number, (piece, start, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, start, crc) == (number, at, crc32(ids[at : at + length].tobytes()))
            assert length == size or number == 0
            at += length
        assert at == len(ids)
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= size
    assert len(filled) <= 1.1 * sum(r.length for r in rows) / size + 8
    assert pack_documents(documents(spark, ["x"]).limit(0), path).collect() == []


def test_long_runs_have_the_same_tokens(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import tiktoken
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    ranks, special = read_vocabulary(path)
    coder, other = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), Tokenizer.from_file(path)
    run = 100_000
    texts = [" " * run, " " * run + "a", "b" + " " * run + "\n<|endoftext|>x", "a" + "\n" * run + "  b" + "\u3000" * run + " !"]
    texts += ["x\n" * 9 + "\r\n" * run + "7", " \x1c" * run + "q", " " * (run - 1) + "é", "a" * 3 * run]
    for text in texts:
        assert token_ids(coder, text).tolist() == other.encode(text, add_special_tokens=False).ids
    docs = documents(spark, [" " * 5_000_000, "a" + "\n" * 5_000_000 + "b", "short", None])
    rows = sorted(map(tuple, pack_documents(docs, path).collect()))
    assert {r[0] for r in rows} == {0, 1, 2, 3}
    assert rows == sorted(map(tuple, pack_documents(docs.repartition(2), path).collect()))


def plain_best_fit(lengths, limits):
    """Every piece, longest first, into the sequence with the smallest weighted norm of what is left; one by one."""
    capacity, scale = limits.capacity(), np.array(limits.weights)
    left, count = [], 0
    for size in sorted(lengths, reverse=True):
        need = np.array([size, 1, size * size])
        fits = [i for i, room in enumerate(left) if (room >= need).all()]
        if fits:
            best = min(fits, key=lambda i: (((left[i] - need) / capacity) ** 2) @ scale)
            left[best] = left[best] - need
        else:
            left.append(capacity - need)
            count += 1
    return count


def test_packing_equals_a_plain_best_fit():
    rng = np.random.default_rng(5)
    lengths = np.minimum(rng.geometric(0.02, 1500), 200)
    for limits in (Limits(200), Limits(200, documents=5), Limits(200, documents=9, cost=40_000, weights=(1.0, 0.5, 0.5))):
        sequence, _ = pack(lengths, limits)
        assert abs(len(np.unique(sequence)) - plain_best_fit(lengths, limits)) <= 2
    tokens_only = len(np.unique(pack(lengths, Limits(200, weights=(1.0, 0.0, 0.0)))[0]))
    assert len(np.unique(pack(lengths, Limits(200))[0])) <= tokens_only


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 2000)
    limits = Limits(100, documents=4, cost=10_000, weights=(1.0, 0.3, 0.3), rule=rule)
    sequence, _ = pack(lengths, limits)
    assert np.bincount(sequence, lengths).max() <= 100
    assert np.bincount(sequence).max() <= 4
    assert np.bincount(sequence, lengths**2).max() <= 10_000
    with pytest.raises(ValueError):
        pack(np.array([100]), Limits(100, cost=99))


def test_likeness_is_near_the_exact_similarity(spark):
    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    rng = random.Random(8)
    texts = [sentences(rng, 400, 4000)]
    for _ in range(40):
        texts.append(edited(rng, texts[-1], rng.choice((0, 0.02, 0.1, 1))))
    rows = sorted(compare_with_next(documents(spark, texts), 4).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r, text, after in zip(rows, texts, [*texts[1:], texts[0]], strict=True):
        a, b = shingles(text), shingles(after)
        assert abs(r.near_next - len(a & b) / len(a | b)) < 0.15
        half = len(text) // 2
        changed = text[: len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(changed.encode()).hexdigest())


def test_odd_texts_have_fingerprints(spark):
    docs = documents(spark, [None, "", " ", "one", "one", "é " * 30_000]).withColumnRenamed("source", "Fingerprint")
    found = {r.doc_id: r.fingerprint for r in fingerprint(docs).collect()}
    assert found[0] == found[1] == found[2] != found[3] == found[4] != found[5]
    assert {len(f) for f in found.values()} == {256}
    assert [r.near_next for r in compare_with_next(documents(spark, [None]), 4).collect()] in ([0.0], [1.0])
    assert compare_with_next(documents(spark, ["x"]).limit(0), 4).collect() == []
