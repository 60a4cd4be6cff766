"""The source audit against a computation of every share, and the skyband against all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from clusterlens.llm import divergence
from clusterlens.llm.divergence import audit_sources, skyband
from tests.llm.corpus import sentences

SCHEMA = "text string, lang string, source string, part string"


def by_every_share(docs, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in docs:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    rows = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {s: c for (k, s), c in counts.items() if k == lang}

        def shares(count, kept=kept):
            below = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // below for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(rows)


def corpus(seed):
    """One source with a third of all texts, ties, other scripts, and null or empty fields."""
    rng = random.Random(seed)
    docs = []
    for i in range(240):
        source = "big" if i % 3 == 0 else rng.choice(["a", "b", "c", None, ""])
        text = rng.choice([None, "", "1 2 3", sentences(rng, 40, 30).replace("w", rng.choice("abcde")), "Äpfel ÄPFEL äpfel x-y's 日本語", "Zebra zebra ZEBRA"])
        docs.append((text, rng.choice(["en", "en", "de", None]), source, "clash"))
    return [*docs, (" ".join(f"t{chr(97 + i % 26)}" for i in range(200_000)), "en", "long", None), ("once", "xx", "a", None), (None, "xx", "b", None)]


def test_audit_equals_every_share(spark, monkeypatch):
    docs = corpus(4)
    for held in (50_000, 20):
        monkeypatch.setattr(divergence, "HELD_CANDIDATES", held)
        monkeypatch.setattr(divergence, "HELD_TERMS", 6 * held)
        found = audit_sources(spark.createDataFrame(docs * 2, SCHEMA).repartition(4), 10, 5)
        assert sorted(map(tuple, found.collect())) == by_every_share(docs * 2, 10, 5)


def test_empty_table_and_one_source(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert audit_sources(spark.createDataFrame([("a", "en", "s", None)], SCHEMA)).collect() == []


def test_skyband_equals_all_pairs():
    rng = random.Random(2)
    points = [(rng.randrange(30), rng.randrange(60), f"t{i:04}".encode()) for i in rng.sample(range(3000), 1500)]
    for k in (1, 3, 10):
        beaten = {p: sum(o != p and o[0] >= p[0] and o[1] <= p[1] and o[2] < p[2] for o in points) for p in points}
        assert sorted(skyband(points, k)) == sorted(p for p in points if beaten[p] < k)


def test_shares_beyond_64_bits(spark):
    """Counts that no longer fit 64 bits once multiplied by a billion."""
    large = 50_000_000_000
    sources = spark.createDataFrame([("en", "a", large, 2), ("en", "b", 3 * large, 2)], "lang string, source string, total long, terms long")
    kept = spark.createDataFrame([("en", "a", "x", large), ("en", "b", "x", large), ("en", "b", "y", 2 * large)], "lang string, source string, term string, count long")
    found = {(r.a, r.b): r.value for r in divergence.source_differences(kept, sources).collect()}
    shares = [[1 + 10**9 * (c + 2) // (n + 4) for c in counts] for n, counts in ((large, (large, 0)), (3 * large, (large, 2 * large)))]
    expected = sum((p - q) ** 2 // (p + q) for p, q in zip(*shares, strict=True))
    assert found["a", "b"] == found["b", "a"] == expected and found["a", "a"] == 0
