"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A document's features are the distinct single words, word pairs, and pairs
with one word skipped that it contains, hashed into ``2**bits`` coordinates.
A long word also counts by its stem, its first ``STEM`` bytes, as insults are
inflected and compounded freely.
Every coordinate has its own learning rate, and the L1 penalty keeps a weight
at exactly zero until the evidence for it outweighs the penalty. What remains
is a few thousand weights, small enough to ship to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from clusterlens.llm.text import ALPHANUMERIC, BASE, Chunk, RollingHash, Words, append, mix
from clusterlens.llm.training import labelled_sample

STEM = 4


@dataclass
class SparseWeights:
    """The non-zero weights: sorted coordinates, their weights, and the offset."""

    bits: int
    coordinate: np.ndarray
    weight: np.ndarray
    bias: float

    def scores(self, texts: list[bytes | None], rolling: RollingHash) -> np.ndarray:
        """Probability of the positive label per text."""
        coordinate, doc = features(texts, self.bits, rolling)
        total = np.full(len(texts), self.bias)
        if len(self.coordinate) and len(coordinate):
            used = np.zeros(1 << self.bits, dtype=bool)
            used[self.coordinate] = True
            hit = used[coordinate]
            pair = np.unique(doc[hit] << self.bits | coordinate[hit])
            place = np.searchsorted(self.coordinate, pair & ((1 << self.bits) - 1))
            total += np.bincount(pair >> self.bits, self.weight[place], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def features(texts: list[bytes | None], bits: int, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """(coordinate, document) of every word, stem, word pair and skipping pair, repeats included."""
    words = Words(Chunk(texts), ALPHANUMERIC, rolling)
    long = np.flatnonzero(words.end - words.start > STEM)
    stems = mix(rolling.spans(words.sums, words.start[long], words.start[long] + STEM) + np.uint64(1))
    found, docs = [words.hash, stems], [words.doc, words.doc[long]]
    for gap in (1, 2):
        same = np.flatnonzero(words.doc[gap:] == words.doc[:-gap])
        found.append(mix(words.hash[same] * np.uint64(BASE) + words.hash[same + gap] + np.uint64(gap)))
        docs.append(words.doc[same])
    return (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(docs)


def fit(
    texts: list[bytes],
    labels: list[int],
    bits: int = 18,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 3.0,
    l2: float = 0.1,
    epochs: int = 4,
) -> SparseWeights:
    """Follow the proximally regularised leader over the labelled texts, one text at a time."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
    rolling, own = RollingHash(), []
    for text in texts:
        own.append(np.append(np.unique(features([text], bits, rolling)[0]), 1 << bits))

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == 1 << bits, 0.0, l1)
        active = np.maximum(np.abs(z[at]) - penalty, 0)
        return -np.sign(z[at]) * active / ((beta + np.sqrt(n[at])) / alpha + l2)

    rng = np.random.default_rng(1)
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            at = own[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            root = np.sqrt(n[at])
            n[at] += error * error
            z[at] += error - (np.sqrt(n[at]) - root) / alpha * w
    final = weights(np.arange((1 << bits) + 1))
    kept = np.flatnonzero(final[:-1])
    return SparseWeights(bits, kept, final[kept], float(final[-1]))


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> SparseWeights:
    """Learn labels 0 and 1 (toxic) of ``labels`` (``doc_id``, ``label``) from about ``per_class`` texts each."""
    texts, marks = labelled_sample(docs, labels, per_class)
    return fit(texts, marks)


def score_toxicity(
    docs: DataFrame, model: SparseWeights, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Append ``score``, the probability (0 to 1) that a text is toxic.

    Null texts and texts without words get the score of the offset alone. A
    model that has seen no labels gives 0.5.
    """

    def make():
        rolling = RollingHash()
        return lambda texts: [model.scores(texts, rolling)]

    return append(docs, "score double", make, text, keep)
