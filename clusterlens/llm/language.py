"""Language identification by averaged hashed subword embeddings with calibrated rejection.

The languages are learned from labelled documents (:func:`learn`), so the
result names only languages that the labels name. A part of the sample is set
aside to calibrate the model: a temperature makes its probabilities match how
often it is right there. A text is rejected if the model is less sure of it, or
has seen fewer of its subwords before, than of all but a small share of the
correctly recognised documents set aside. Either sign alone misses some
languages that the model has never seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from clusterlens.llm.subwords import Features, SubwordClassifier, Subwords, softmax, train
from clusterlens.llm.text import ALPHANUMERIC, RollingHash, append
from clusterlens.llm.training import labelled_sample

LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """A classifier, the hash buckets of the subwords that it learned from, and the least to accept of each sign."""

    classifier: SubwordClassifier
    seen: np.ndarray
    least_score: float = 0.0
    least_known: float = 0.0

    def judge(self, texts: list[bytes | None], rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
        """Per text the logits of all languages, and the share of its subwords that the model has seen."""
        found = Features(texts, self.classifier.kind, rolling)
        return found.mean(self.classifier.table) + self.classifier.bias, found.mean(self.seen[:, None])[:, 0]


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 600, reject: float = 0.005) -> LanguageModel:
    """Learn the languages of ``labels`` (``doc_id``, ``label``) from about ``per_class`` texts each.

    ``reject`` is the share of recognised documents that each of the two signs may turn away.
    """
    texts, langs = labelled_sample(docs, labels, per_class)
    learned, kind = [t for i, t in enumerate(texts) if i % 5 < 4], Subwords(LETTERS, (2, 3, 4), 1 << 15)
    classifier = train(learned, [lang for i, lang in enumerate(langs) if i % 5 < 4], kind, epochs=3)
    seen = np.zeros(kind.buckets)
    for i in range(0, len(learned), 100):
        seen[Features(learned[i : i + 100], kind, RollingHash()).bucket] = 1
    model = LanguageModel(classifier, seen)
    aside = [(t, lang) for t, lang in zip(texts[4::5], langs[4::5], strict=True) if lang in classifier.classes]
    if not aside:
        return model
    logits, known = model.judge([t for t, _ in aside], RollingHash())
    truth = np.array([classifier.classes.index(lang) for _, lang in aside])
    row = np.arange(len(truth))
    loss = {t: -np.log(softmax(logits / t)[row, truth] + 1e-12).mean() for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)}
    classifier.temperature = min(loss, key=loss.get)
    sure = softmax(logits / classifier.temperature)
    right = sure.argmax(axis=1) == truth
    if right.any():
        model.least_score = low_end(sure.max(axis=1)[right], reject)
        model.least_known = low_end(known[right], reject)
    return model


def low_end(shares: np.ndarray, reject: float) -> float:
    """A share that all but about ``reject`` of such shares exceed.

    The quantile of a few values is hardly below their least, so it counts only
    where a normal curve through the values' log-odds does not reach lower.
    """
    odds = np.clip(shares, 1e-6, 1 - 1e-6)
    odds = np.log(odds / (1 - odds))
    curve = odds.mean() + NormalDist().inv_cdf(reject) * odds.std()
    return float(min(np.quantile(shares, reject), 1 / (1 + np.exp(-curve))))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``lang_pred``, ``score`` (the probability of that language) and ``accepted``.

    A text that is null or has no letter is ``und`` with score 0 and is not
    accepted. Every other text gets its likeliest language and is accepted
    unless the model is too unsure of it or knows too few of its subwords. A
    model that had nothing to learn from knows no language, so all is ``und``.
    """
    classifier = model.classifier

    def make():
        rolling = RollingHash()

        def work(texts):
            logits, known = model.judge(texts, rolling)
            found = softmax(logits / classifier.temperature)
            best, score = found.argmax(axis=1), np.clip(found.max(axis=1), 0, 1)
            blank = np.array([classifier.classes[i] is None or not has_letter(t) for i, t in zip(best, texts, strict=True)])
            score[blank] = 0.0
            names = [UNKNOWN if b else classifier.classes[i] for i, b in zip(best, blank, strict=True)]
            return names, score, (score >= model.least_score) & (known >= model.least_known) & ~blank

        return work

    return append(docs, "lang_pred string, score double, accepted boolean", make, text, keep)


def has_letter(text: bytes | None) -> bool:
    """Whether the UTF-8 text has a letter of any script."""
    if not text:
        return False
    if text.isascii():
        return text.upper() != text.lower()
    return any(map(str.isalpha, text.decode()))
