"""Text classification by averaged embeddings of hashed subwords, trained by gradient descent in numpy.

A word's vector is the mean of the learned vectors of its character n-grams
(and, if asked for, of the whole word), a document's vector the mean of its
words', and a linear softmax layer turns that into class probabilities. As
everything after the lookup is linear, a trained model keeps one small row of
class scores per hash bucket; scoring a document is a lookup and two means,
and each distinct word of a chunk is looked up once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clusterlens.llm.text import Chunk, RollingHash, Words, mix


@dataclass(frozen=True)
class Subwords:
    """Which pieces of a word have vectors.

    ``grams`` are n-gram lengths in bytes, counted with one space on each side
    of the word. ``repeats`` adds one more entry for every word that equals
    the one before it, which shows stuttering text.
    """

    word_class: np.ndarray
    grams: tuple[int, ...] = (2, 3, 4)
    buckets: int = 1 << 16
    lower: bool = True
    whole: bool = False
    repeats: bool = False


class Features:
    """Hash buckets of the distinct words of a chunk, and which document has which word how often."""

    def __init__(self, texts: list[bytes | None], kind: Subwords, rolling: RollingHash) -> None:
        words = Words(Chunk(texts), kind.word_class, rolling, kind.lower)
        hashes, doc = words.hash, words.doc
        _, first, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        start, end = words.start[first] - 1, words.end[first] + 1
        buckets, owner = [], []
        for n in kind.grams:
            count = np.maximum(end - start - n + 1, 0)
            own = np.repeat(np.arange(len(first)), count)
            at = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + start[own]
            buckets.append(rolling.spans(words.sums, at, at + n))
            owner.append(own)
        if kind.whole:
            buckets.append(mix(hashes[first] + np.uint64(1)))
            owner.append(np.arange(len(first)))
        n_words = len(first)
        if kind.repeats:
            same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])) + 1
            buckets.append(np.full(1, 7, dtype=np.uint64))
            owner.append(np.array([n_words]))
            self.word = np.concatenate([self.word, np.full(len(same), n_words)])
            doc = np.concatenate([doc, doc[same]])
            n_words += 1
        self.bucket = (np.concatenate(buckets) % np.uint64(kind.buckets)).astype(np.int64)
        self.owner = np.concatenate(owner)
        self.grams = np.maximum(np.bincount(self.owner, minlength=n_words), 1)
        self.doc, self.n_words, self.n_docs = doc, n_words, len(texts)
        self.words_in = np.maximum(np.bincount(doc, minlength=len(texts)), 1)

    def mean(self, table: np.ndarray) -> np.ndarray:
        """Mean over words of the mean over their buckets' rows, one row per document."""
        out = np.empty((self.n_docs, table.shape[1]))
        for k in range(table.shape[1]):
            of_word = np.bincount(self.owner, table[self.bucket, k], self.n_words) / self.grams
            out[:, k] = np.bincount(self.doc, of_word[self.word], self.n_docs) / self.words_in
        return out


class SubwordClassifier:
    """A trained model: class values, a row of class scores per bucket, and the classes' offsets."""

    def __init__(self, kind: Subwords, classes: list, table: np.ndarray, bias: np.ndarray) -> None:
        self.kind, self.classes, self.table, self.bias = kind, classes, table.astype(np.float32), bias
        self.temperature = 1.0

    def logits(self, texts: list[bytes | None], rolling: RollingHash) -> np.ndarray:
        return Features(texts, self.kind, rolling).mean(self.table) + self.bias

    def probabilities(self, texts: list[bytes | None], rolling: RollingHash) -> np.ndarray:
        """One row of class probabilities per text; a text without words gets the offsets' alone."""
        return softmax(self.logits(texts, rolling) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(
    texts: list[bytes],
    labels: list,
    kind: Subwords,
    dim: int = 8,
    epochs: int = 5,
    rate: float = 1.0,
    batch: int = 16,
    seed: int = 1,
) -> SubwordClassifier:
    """Fit embeddings and softmax layer by stochastic gradient descent with a falling rate.

    With one class the model predicts it; without any texts it predicts None.
    """
    if not texts:
        return SubwordClassifier(kind, [None], np.zeros((kind.buckets, 1)), np.zeros(1))
    classes = sorted(set(labels))
    target = np.searchsorted(np.array(classes), np.array(labels))
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / dim, 1 / dim, (kind.buckets, dim))
    layer, bias = np.zeros((dim, len(classes))), np.zeros(len(classes))
    rolling = RollingHash()
    order = rng.permutation(len(texts))
    groups = [order[i : i + batch] for i in range(0, len(order), batch)]
    ready = [Features([texts[i] for i in g], kind, rolling) for g in groups]
    steps, step = epochs * len(groups), 0
    for _ in range(epochs):
        for k in rng.permutation(len(groups)):
            found, speed = ready[k], rate * (1 - step / steps)
            step += 1
            hidden = found.mean(table)
            error = softmax(hidden @ layer + bias)
            error[np.arange(len(error)), target[groups[k]]] -= 1
            back = (error @ layer.T) / found.words_in[:, None]
            layer -= speed * hidden.T @ error
            bias -= speed * 0.1 * error.mean(axis=0)
            for j in range(dim):
                of_word = np.bincount(found.word, back[found.doc, j], found.n_words) / found.grams
                np.subtract.at(table[:, j], found.bucket, speed * of_word[found.owner])
    return SubwordClassifier(kind, classes, table @ layer, bias)
