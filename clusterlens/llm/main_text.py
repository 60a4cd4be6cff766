"""Main-text extraction: a recurrent network decides for every block of a page whether it belongs to the article.

Each block is read as the sum of learned vectors of the tags, class names and
ids around it, the mean of learned vectors of its hashed words, its length and
how much of it is linked. A bidirectional LSTM then sees the whole page before
it decides on any block. It is trained in numpy on made-up page layouts
(:mod:`clusterlens.llm.layouts`) filled with text from a few of the pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.blocks import Block, blocks_of
from clusterlens.llm.labeller import Labeller
from clusterlens.llm.layouts import MAIN, OTHER, Layouts
from clusterlens.llm.text import ALPHANUMERIC, Chunk, RollingHash, Words, append

PATHS, PATH_SIZE = 1 << 12, 12
WORDS, WORD_SIZE = 1 << 12, 4
CELLS = 1 << 16


class BlockVectors:
    """Which learned vectors make up each block's input."""

    def __init__(self, blocks: list[Block], rolling: RollingHash) -> None:
        self.n = len(blocks)
        known: dict[tuple[str, ...], int] = {}
        self.path = np.array([known.setdefault(b.path, len(known)) for b in blocks], dtype=np.int64)
        own = [sorted({crc32(x.encode()) % PATHS for x in path} | {crc32(b"in " + y.encode()) % PATHS for y in path[-1:]}) for path in known]
        self.mark = np.array([m for marks in own for m in marks], dtype=np.int64)
        self.of_path = np.repeat(np.arange(len(own)), [len(marks) for marks in own])
        self.n_paths = len(own)
        words = Words(Chunk([b.text.encode() for b in blocks]), ALPHANUMERIC, rolling)
        self.word, self.block = (words.hash % np.uint64(WORDS)).astype(np.int64), words.doc
        self.count = np.maximum(words.count, 1)
        self.plain = np.array([[np.log1p(len(b.text)) / 5, b.links] for b in blocks], dtype=np.float32).reshape(-1, 2)

    def inputs(self, paths: np.ndarray, words: np.ndarray) -> np.ndarray:
        x = np.empty((self.n, PATH_SIZE + WORD_SIZE + 2), dtype=np.float32)
        for k in range(PATH_SIZE):
            x[:, k] = np.bincount(self.of_path, paths[self.mark, k], self.n_paths)[self.path]
        for k in range(WORD_SIZE):
            x[:, PATH_SIZE + k] = np.bincount(self.block, words[self.word, k], self.n) / self.count
        x[:, -2:] = self.plain
        return x

    def learn(self, into: np.ndarray, paths: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both tables of vectors, given that of the inputs."""
        to_paths, to_words = np.zeros_like(paths), np.zeros_like(words)
        for k in range(PATH_SIZE):
            to_paths[:, k] = np.bincount(self.mark, np.bincount(self.path, into[:, k], self.n_paths)[self.of_path], PATHS)
        for k in range(WORD_SIZE):
            to_words[:, k] = np.bincount(self.word, (into[:, PATH_SIZE + k] / self.count)[self.block], WORDS)
        return to_paths, to_words


@dataclass
class PageModel:
    """The network and the vectors of path marks and words."""

    network: Labeller
    paths: np.ndarray
    words: np.ndarray

    def main_text(self, pages: list[str], rolling: RollingHash) -> list[str]:
        """The blocks of each page that belong to its article, one a line."""
        found = [blocks_of(p) for p in pages]
        order = sorted((i for i, f in enumerate(found) if f), key=lambda i: len(found[i]))
        out, begin = [""] * len(pages), 0
        while begin < len(order):
            end = begin + 1
            while end < len(order) and (end + 1 - begin) * len(found[order[end]]) <= CELLS:
                end += 1
            some = order[begin:end]
            blocks = [b for i in some for b in found[i]]
            lengths = np.array([len(found[i]) for i in some])
            x = BlockVectors(blocks, rolling).inputs(self.paths, self.words)
            kept = self.network.probabilities(x, lengths) >= 0.5
            for i, own in zip(some, np.split(kept, np.cumsum(lengths)[:-1]), strict=True):
                out[i] = "\n".join(b.text for b, k in zip(found[i], own, strict=True) if k)
            begin = end
        return out


def train(sentences: list[str], pages: int = 2400, epochs: int = 4, batch: int = 24, rate: float = 0.02) -> PageModel:
    """Learn from made-up pages by stochastic gradient descent with a step size per weight (Adam)."""
    rng, rolling, source = np.random.default_rng(2), RollingHash(), Layouts(sentences)
    network = Labeller(PATH_SIZE + WORD_SIZE + 2)
    weights = network.weights | {
        "paths": rng.normal(0, 0.1, (PATHS, PATH_SIZE)).astype(np.float32),
        "words": np.zeros((WORDS, WORD_SIZE), dtype=np.float32),
    }
    ready = []
    for _ in range(0, pages, batch):
        found = [f for f in (blocks_of(source.page()) for _ in range(batch)) if f]
        blocks = [b for f in found for b in f]
        labels = np.array([b.text[0] == MAIN for b in blocks], dtype=np.float32)
        for b in blocks:
            b.text = b.text.replace(MAIN, "").replace(OTHER, "")
        ready.append((BlockVectors(blocks, rolling), np.array([len(f) for f in found]), labels))
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    steps, step = epochs * len(ready), 0
    for _ in range(epochs):
        for i in rng.permutation(len(ready)):
            vectors, lengths, labels = ready[i]
            slopes, into = network.gradients(vectors.inputs(weights["paths"], weights["words"]), lengths, labels)
            slopes["paths"], slopes["words"] = vectors.learn(into, weights["paths"], weights["words"])
            step += 1
            speed = rate * (1 - (step - 1) / steps)
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                weights[k] -= speed * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return PageModel(network, weights["paths"], weights["words"])


def learn(pages: DataFrame, sample: int = 100, html: str = "html") -> PageModel:
    """Train on layouts filled with the text of about ``sample`` pages, drawn by a hash of their HTML."""
    rate = sample / max(1, pages.count())
    drawn = F.pmod(F.xxhash64(html), F.lit(1_000_000_000)) < rate * 1_000_000_000
    some = pages.where(drawn & F.col(html).isNotNull()).select(html).limit(10 * sample).collect()
    texts = [b.text[:2000] for row in some for b in blocks_of(row[0])]
    return train([s.strip() for t in texts for s in t.split(". ") if s.strip()])


def extract(pages: DataFrame, model: PageModel, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Append ``text``, the page's main text with one block a line.

    Character references are decoded and white space within a block is one
    space. A null or empty page, or one without an article, has empty text. An
    existing column ``text`` is replaced.
    """

    def make():
        rolling = RollingHash()
        return lambda found: [model.main_text([(p or b"").decode() for p in found], rolling)]

    return append(pages, "text string", make, html, keep)
