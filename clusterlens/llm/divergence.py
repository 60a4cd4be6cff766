"""How sources of one language differ in their words, term by term and source by source.

Every language keeps the terms that occur in enough of its documents. Every
source, and the language as a whole, gives each of them a smoothed share ``p``
of its words, in billionths, and the difference of two shares is
``(p - q)^2 / (p + q)``. All arithmetic is on whole numbers.

The terms that tell a source from its language are found by a dominance
skyband. A term that is more frequent in the source, rarer in the language and
earlier in the alphabet than another one ranks before it, whatever the totals
are. So every task keeps only the terms of a source that fewer than ``k``
others dominate, and only those few meet to be ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.storage import shared_folder

BILLION = 1_000_000_000
GROUP = ["lang", "source"]

# Letters of any script, as UTF-8 bytes: A-Z become a-z, all other ASCII parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

# Terms that a task counts before it passes its counts on, and candidates that it keeps before it thins them out.
HELD_TERMS, HELD_CANDIDATES = 300_000, 50_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``documents`` (those with the term) of ``lang``, ``source``, ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*GROUP, "term", "count", "documents"]

        def flush(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
            for (lang, source), (words, texts) in counts.items():
                terms = list(words)
                for i in range(0, len(terms), 50_000):
                    some = terms[i : i + 50_000]
                    columns = [
                        pa.array([lang] * len(some)),
                        pa.array([source] * len(some)),
                        pa.array(some, pa.binary()).cast(pa.string()),
                        pa.array([words[t] for t in some], pa.int64()),
                        pa.array([texts[t] for t in some], pa.int64()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names)

        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
                words, documents = counts.setdefault((lang, source), (Counter(), Counter()))
                before = len(words)
                found = text.translate(TERM_BYTES).split()
                words.update(found)
                documents.update(set(found))
                held += len(words) - before
                if held > HELD_TERMS:
                    yield from flush(counts)
                    counts, held = {}, 0
        yield from flush(counts)

    made = docs.mapInArrow(run, "lang string, source string, term string, count long, documents long")
    return made.groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term that occurs ``count`` times among ``total`` words of ``terms`` kept terms."""
    part = (count + 2).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, (total + 2 * terms).cast("decimal(20,0)"))


def difference(p, q):
    """``(p - q)^2 / (p + q)``, rounded down, of columns or numpy arrays of shares."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


def skyband(points: list[tuple[int, int, bytes]], k: int) -> list[tuple[int, int, bytes]]:
    """The points (count here, count in all, term) that fewer than ``k`` others dominate.

    One point dominates another if it has at least its first count, at most its
    second one and an earlier term. Dominating points sort first, and a point
    with ``k`` of them also has ``k`` inside the skyband, so one pass over the
    sorted points that looks only at those kept so far is exact.
    """
    points = sorted(points, key=lambda x: (-x[0], x[1], x[2]))
    everywhere = np.array([x[1] for x in points])
    place = np.empty(len(points), dtype=np.int64)
    place[sorted(range(len(points)), key=lambda i: points[i][2])] = np.arange(len(points))
    kept = np.empty(0, dtype=np.int64)
    for start in range(0, len(points), 512):
        block = np.arange(start, min(start + 512, len(points)))
        above = (everywhere[kept] <= everywhere[block, None]) & (place[kept] < place[block, None])
        block, beaten = block[(left := above.sum(axis=1)) < k], left[left < k]
        # Inside a block the first points may still dominate the later ones.
        inner = (everywhere[block] <= everywhere[block, None]) & (place[block] < place[block, None])
        chosen = np.zeros(len(block), dtype=bool)
        for i in range(len(block)):
            chosen[i] = beaten[i] + np.count_nonzero(inner[i, :i] & chosen[:i]) < k
        kept = np.concatenate([kept, block[chosen]])
    return [points[i] for i in kept]


def candidates(terms: DataFrame, k: int) -> DataFrame:
    """Of ``terms`` (``lang``, ``source``, ``term``, ``count``, ``everywhere``), every task's ``k``-skyband of each source."""
    names = [*GROUP, "term", "count", "everywhere"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], list[tuple[int, int, bytes]]] = {}
        limit: dict[tuple[str, str], int] = {}
        for batch in batches:
            columns = [batch.column(c) for c in names]
            columns[2] = columns[2].cast(pa.large_binary())
            for lang, source, term, count, everywhere in zip(*[c.to_pylist() for c in columns], strict=True):
                points = held.setdefault((lang, source), [])
                points.append((count, everywhere, term))
                if len(points) > limit.get((lang, source), HELD_CANDIDATES):
                    held[lang, source] = points = skyband(points, k)
                    limit[lang, source] = max(HELD_CANDIDATES, 2 * len(points))
        for (lang, source), points in held.items():
            best = skyband(points, k)
            arrays = [
                pa.array([lang] * len(best)),
                pa.array([source] * len(best)),
                pa.array([t for _, _, t in best], pa.binary()).cast(pa.string()),
                pa.array([c for c, _, _ in best], pa.int64()),
                pa.array([e for _, e, _ in best], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return terms.select(*names).mapInArrow(run, "lang string, source string, term string, count long, everywhere long")


def source_differences(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """Sums over all kept terms of the difference between every two sources of a language: ``lang``, ``a``, ``b``, ``value``.

    ``sources`` (``lang``, ``source``, ``total``, ``terms``) goes to every
    task. It has one row per source, while the result has one for every two
    sources of a language, so it stays small wherever the result is usable.
    """
    places: dict[str, dict[str, int]] = {}
    totals: dict[str, list[int]] = {}
    sizes: dict[str, int] = {}
    for row in sources.where("terms > 0").orderBy(*GROUP).collect():
        place = places.setdefault(row["lang"], {})
        place[row["source"]] = len(place)
        totals.setdefault(row["lang"], []).append(row["total"])
        sizes[row["lang"]] = row["terms"]
    by_term = kept.groupBy("lang", "term").agg(F.collect_list("source").alias("sources"), F.collect_list("count").alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(p), len(p)), dtype=np.int64) for lang, p in places.items()}

        def add(lang: str, rows: list[tuple[list[str], list[int]]]) -> None:
            # Counts beyond 64 bits' reach, once multiplied, are left to Python's unbounded whole numbers.
            large = max(totals[lang]) + 2 > np.iinfo(np.int64).max // BILLION
            place, kind = places[lang], object if large else np.int64
            below = np.array([t + 2 * sizes[lang] for t in totals[lang]], dtype=kind)
            counts = np.zeros((len(place), len(rows)), dtype=kind)
            for i, (names, numbers) in enumerate(rows):
                counts[[place[n] for n in names], i] = numbers
            p = (1 + (counts + 2) * BILLION // below[:, None]).astype(np.int64)
            for i in range(len(place)):
                sums[lang][i] += difference(p, p[i]).sum(axis=1)

        for batch in batches:
            rows: dict[str, list[tuple[list[str], list[int]]]] = {}
            for lang, names, numbers in zip(*[batch.column(c).to_pylist() for c in ("lang", "sources", "counts")], strict=True):
                rows.setdefault(lang, []).append((names, numbers))
            for lang, some in rows.items():
                add(lang, some)
        for lang, table in sums.items():
            if table.any():
                names = list(places[lang])
                for i, row in enumerate(table):
                    arrays = [pa.array([lang] * len(names)), pa.array([names[i]] * len(names)), pa.array(names), pa.array(row)]
                    yield pa.RecordBatch.from_arrays(arrays, ["lang", "a", "b", "value"])

    parts = by_term.drop("term").mapInArrow(run, "lang string, a string, b string, value long")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of ``docs`` (``text``, ``lang``, ``source``) within each language; null counts as ''.

    Rows of part ``pair`` give each source's difference from every other source
    of its language, summed over all kept terms; rows of part ``term`` give the
    ``top`` terms that the source uses more than its language does. ``item`` is
    the other source or the term, and ``rank`` runs from 1 by falling value,
    ties by item. A term is kept in a language where ``least_documents``
    documents have it. A language without kept terms has pairs of value 0; an
    empty table gives no rows. Repeated rows count each time.
    """
    shared_folder(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    counts = term_counts(texts).checkpoint()
    language = counts.groupBy("lang", "term").agg(F.sum("count").alias("everywhere"), F.sum("documents").alias("documents"))
    kept = counts.drop("documents").join(language.where(F.col("documents") >= least_documents).drop("documents"), ["lang", "term"]).checkpoint()
    of_source = kept.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    of_lang = kept.select("lang", "term", "everywhere").distinct().groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("everywhere").alias("lang_total")
    )
    sources = (
        texts.select(*GROUP).distinct().join(of_source, GROUP, "left").join(of_lang, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    ).checkpoint()

    others = sources.select("lang", F.col("source").alias("item"))
    sums = source_differences(kept, sources).select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value")
    pairs = sources.select(*GROUP).join(others, "lang").where("source != item").join(sums, ["lang", "source", "item"], "left")
    pairs = pairs.select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    p, q = share(F.col("count"), F.col("total"), F.col("terms")), share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    shares = candidates(kept, top).join(sources, GROUP).select(*GROUP, F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    terms = shares.where("p > q").select(*GROUP, F.lit("term").alias("part"), "item", difference(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
