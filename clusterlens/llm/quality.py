"""Quality classification by supervised subword embeddings.

Every word (with its case and punctuation) and its character n-grams have a
learned vector; a document is the average of its words. A repeated word adds
a vector of its own, so that stuttering text stands out although the average
forgets the order of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clusterlens.llm.subwords import SubwordClassifier, Subwords, train
from clusterlens.llm.text import NOT_SPACE, RollingHash, append
from clusterlens.llm.training import labelled_sample

KIND = Subwords(NOT_SPACE, grams=(2, 3, 4), buckets=1 << 16, lower=False, whole=True, repeats=True)


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> SubwordClassifier:
    """Learn labels 0 (poor) and 1 (good) of ``labels`` (``doc_id``, ``label``) from about ``per_class`` texts each."""
    texts, marks = labelled_sample(docs, labels, per_class)
    return train(texts, marks, KIND)


def score_quality(
    docs: DataFrame, model: SubwordClassifier, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Append ``score``, the probability (0 to 1) that a text's label is 1.

    Null and empty texts have no words and get the score of the labels'
    share alone. A model that has seen only one label gives 1 or 0, one that
    has seen none 0.
    """

    def make():
        rolling = RollingHash()

        def work(texts):
            found = model.probabilities(texts, rolling)
            good = [i for i, c in enumerate(model.classes) if c == 1]
            return [found[:, good].sum(axis=1).clip(0, 1)]

        return work

    return append(docs, "score double", make, text, keep)
