"""Near-duplicate documents: candidates from an LSH forest, links confirmed on full shingle sets.

1. *Sign.* Every whole text is reduced to its number of distinct shingles, a
   key that equal shingle sets share, and one byte of each of ``MINHASHES``
   minima. Documents with equal sets count as one from here on.
2. *Sort.* The forest's trees are sorted orders of the signatures, each
   reading the minima in another sequence. In every order a document meets its
   neighbours, those with the longest common prefix. Where many documents are
   alike that prefix is long, and similar ones may lie further away: how deep
   it is decides which documents are sorted in further orders. Neighbours whose
   whole signatures could belong to similar documents join one family.
3. *Confirm.* Only documents with a family travel on, with their text. Within
   a family links are decided on the full sets. A document is compared with
   those not reached yet that share one of its rarest shingles, so no list of
   pairs is ever made, and pages that share only a template don't meet.

A family too large for one task is dealt into rooms, twice and each time
anew. What is then outside its largest component meets every room, so that no
link between two components is lost however large the family is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.llm.components import components
from clusterlens.llm.text import NOT_SPACE, Chunk, RollingHash, Words, append, chunks, mix
from clusterlens.storage import shared_folder

MINHASHES, TREES, NEIGHBOURS = 64, 12, 4
ROOM = 4_000_000
#: The chance that no sorted order brings two similar documents together.
MISSED = 0.01


def shingle_sets(texts: list[bytes | None], words: int, rolling: RollingHash) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    found = Words(Chunk(texts), NOT_SPACE, rolling)
    if not len(found.hash):
        return [np.empty(0, dtype=np.uint64)] * len(texts)
    shingle, doc = found.shingles(words)
    return [np.unique(s) for s in np.split(shingle, np.searchsorted(doc, np.arange(1, len(texts))))]


def sign(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets) and ``signature``, the last two null for an empty set."""
    odd = np.random.default_rng(11).integers(0, 2**31, MINHASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def make():
        rolling = RollingHash()

        def work(texts):
            sets = shingle_sets(texts, words, rolling)
            size = np.array([len(s) for s in sets])
            full = np.flatnonzero(size)
            same, signature = [None] * len(texts), [None] * len(texts)
            if len(full):
                every, first = np.concatenate(sets), np.cumsum(size[full]) - size[full]
                keys = np.stack([np.add.reduceat(mix(every ^ np.uint64(k)), first) for k in (1, 2)], axis=1)
                low, minima = every.astype(np.uint32), np.empty((len(full), MINHASHES), dtype=np.uint32)
                for i, factor in enumerate(odd):
                    minima[:, i] = np.minimum.reduceat(low * factor, first)
                minima = (mix(minima.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
                for i, key, row in zip(full, keys, minima, strict=True):
                    same[i], signature[i] = key.tobytes(), row.tobytes()
            return size, same, signature

        return work

    return append(docs, "n_shingles long, same binary, signature binary", make, keep=["doc_id"])


def sorted_orders(signed: DataFrame, orders: int) -> DataFrame:
    """Every signature in ``orders`` sorted orders (``tree``, ``order``, ``doc_id``), each reading the minima in its own sequence."""
    reads = [np.random.default_rng((orders, tree)).permutation(MINHASHES) for tree in range(orders)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signs = byte_rows(batch.column("signature"))
                for tree, read in enumerate(reads):
                    yield order_batch(np.full(len(signs), tree, np.int32), signs[:, read], batch.column("doc_id").to_numpy())

    rows = signed.select("doc_id", "signature").mapInArrow(run, "tree int, order binary, doc_id long")
    return rows.repartitionByRange("tree", "order", "doc_id")


def byte_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, MINHASHES)


def order_batch(trees: np.ndarray, signs: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(trees), pa.array(map(bytes, signs), pa.binary()), pa.array(ids)], ["tree", "order", "doc_id"])


def depth(signs: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading minima the rows ``a`` and ``b`` have in common."""
    differ = signs[a] != signs[b]
    return np.where(differ.any(axis=1), differ.argmax(axis=1), MINHASHES)


def meet_neighbours(order: DataFrame, similarity: int, reach: int) -> DataFrame:
    """Compare neighbours in sorted orders; three kinds of rows come back.

    Links have ``other``. Rows with ``depth`` are documents that have more than
    ``reach`` leading minima in common with the first one that they did not
    meet. Rows with ``order`` lie at the edges of a partition.
    """
    share = similarity / 100
    needed = int(MINHASHES * (share - 4.5 * sqrt(share * (1 - share) / MINHASHES)))
    names = ["doc_id", "other", "depth", "tree", "order"]

    def rows(ids: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
        types = {"other": pa.int64(), "depth": pa.int32(), "tree": pa.int32(), "order": pa.binary()}
        made = [pa.array(more[n], t) if n in more else pa.nulls(len(ids), t) for n, t in types.items()]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *made], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, signs, trees = np.empty(0, np.int64), np.empty((0, MINHASHES), np.uint8), np.empty(0, np.int32)
        head = ids, signs, trees
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.concatenate([ids[-NEIGHBOURS:], batch.column("doc_id").to_numpy()])
            signs = np.concatenate([signs[-NEIGHBOURS:], byte_rows(batch.column("order"))])
            trees = np.concatenate([trees[-NEIGHBOURS:], batch.column("tree").to_numpy()])
            if len(head[0]) < NEIGHBOURS:
                head = ids[:NEIGHBOURS], signs[:NEIGHBOURS], trees[:NEIGHBOURS]

            def alike(gap: int) -> np.ndarray:
                return ((signs[gap:] == signs[:-gap]).sum(axis=1) >= needed) & (trees[gap:] == trees[:-gap])

            run = np.cumsum(np.append(True, ~alike(1))) - 1
            start = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
            root = np.minimum.reduceat(ids, start)[run]
            found = [np.stack([ids, root])]
            for gap in range(2, min(NEIGHBOURS, len(ids) - 1) + 1):
                near = np.flatnonzero(alike(gap) & (run[gap:] != run[:-gap]))
                found.append(np.stack([root[near], root[near + gap]]))
            a, b = np.concatenate(found, axis=1)
            a, b = np.unique(np.stack([a[a != b], b[a != b]]), axis=1)
            yield rows(a, other=b)

            here, common = np.arange(len(ids)), np.zeros(len(ids), np.int32)
            before = np.minimum(here - NEIGHBOURS, start[run] - 1)
            after = np.maximum(here + NEIGHBOURS, np.append(start[1:], len(ids))[run])
            for unmet in (before, after):
                at = np.flatnonzero((unmet >= 0) & (unmet < len(ids)))
                at = at[trees[at] == trees[unmet[at]]]
                common[at] = np.maximum(common[at], depth(signs, at, unmet[at]))
            deep = common > reach
            yield rows(ids[deep], depth=common[deep])
        edge = [np.concatenate([h, x[-NEIGHBOURS:]]) for h, x in zip(head, (ids, signs, trees), strict=True)]
        yield rows(edge[0], tree=edge[2], order=[bytes(s) for s in edge[1]])

    sorted_rows = order.sortWithinPartitions("tree", "order", "doc_id")
    return sorted_rows.mapInArrow(run, "doc_id long, other long, depth int, tree int, order binary")


def family_links(signed: DataFrame, similarity: int) -> DataFrame:
    """Links (``a``, ``b``) between neighbours in a sorted order whose signatures agree often enough.

    Similar documents have ``d`` leading minima in common with probability
    ``similarity ** d``. Where a region is so dense that its documents have
    more in common with others than with those they met, they go on to twice as
    many orders, until a similar one is missed with probability ``MISSED`` at most.
    """
    share, orders, found = min(similarity, 99) / 100, TREES, []
    while True:
        reach = int(log(1 - MISSED ** (1 / orders)) / log(share)) - 1
        met = meet_neighbours(sorted_orders(signed, orders), similarity, reach).checkpoint()
        edges = met.where("order is not null").select("tree", "order", "doc_id").distinct().repartition("tree")
        links = met.unionByName(meet_neighbours(edges, similarity, MINHASHES)).where("other is not null")
        found.append(links.select(F.col("doc_id").alias("a"), F.col("other").alias("b")))
        missed = F.sum(F.log(1 - F.pow(F.lit(share), F.col("depth") + 1))) + (orders - F.count("*")) * log(1 - share ** (reach + 1))
        dense = met.where("depth is not null").groupBy("doc_id").agg(missed.alias("missed")).where(F.col("missed") > log(MISSED))
        signed = signed.join(dense.select("doc_id"), "doc_id", "left_semi").checkpoint()
        if signed.isEmpty():
            return thinned(thinned(reduce(DataFrame.unionByName, found)))
        orders *= 2


def thinned(links: DataFrame) -> DataFrame:
    """Fewer links with the same components: a document and its smaller neighbours hang on the smallest of these.

    A document of a large family has another neighbour in almost every sorted
    order. Thinned twice, those links come down to about one per document.
    """
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    hung = ends.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    return hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of every range, one range after another."""
    return np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)


class Holders:
    """Which sets hold a shingle; those no longer waiting are forgotten when they are met."""

    def __init__(self, shingle: np.ndarray, owner: np.ndarray, shingles: int):
        self.owner = owner[np.argsort(shingle, kind="stable")]
        self.count = np.bincount(shingle, minlength=shingles)
        self.start = np.cumsum(self.count) - self.count

    def waiting(self, shingles: np.ndarray, waiting: np.ndarray) -> np.ndarray:
        start, count = self.start[shingles], self.count[shingles]
        found, of = self.owner[ranges(start, count)], np.repeat(np.arange(len(shingles)), count)
        stay = waiting[found]
        if not stay.all():
            found, left = found[stay], np.bincount(of[stay], minlength=len(shingles))
            self.owner[ranges(start, left)] = found
            self.count[shingles] = left
        return found


def spanning_links(sets: list[np.ndarray], similarity: int) -> Iterator[tuple[int, int]]:
    """Links that span the components of non-empty ``sets``, as places in the list.

    Each set's shingles are ordered from the rarest on. Of two similar sets the
    smaller has one of its first few in common with the first ones of the
    larger, so sets that only have common shingles in common never meet.
    """
    size = np.array([len(s) for s in sets])
    begin, owner = np.cumsum(size) - size, np.repeat(np.arange(len(sets)), size)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(count), np.int64)
    rarity[np.argsort(count, kind="stable")] = np.arange(len(count))
    shingle = np.sort(owner * len(count) + rarity[shingle]) - owner * len(count)
    first_of_larger = size + similarity * size // -100 + 1
    first_of_smaller = size + 2 * similarity * size // -(100 + similarity) + 1
    place = np.arange(len(owner)) - begin[owner]
    larger, smaller = (
        Holders(shingle[place < first[owner]], owner[place < first[owner]], len(count)) for first in (first_of_larger, first_of_smaller)
    )
    waiting, marked = np.ones(len(sets), dtype=bool), np.zeros(len(count), dtype=bool)
    for root in range(len(sets)):
        queue = [root] if waiting[root] else []
        waiting[root] = False
        while queue:
            here = queue.pop()
            own = shingle[begin[here] : begin[here] + size[here]]
            near = [smaller.waiting(own[: first_of_larger[here]], waiting), larger.waiting(own[: first_of_smaller[here]], waiting)]
            near = np.unique(np.concatenate(near))
            if not len(near):
                continue
            marked[own] = True
            shared = marked[shingle[ranges(begin[near], size[near])]]
            shared = np.add.reduceat(shared, np.cumsum(size[near]) - size[near], dtype=np.int64)
            marked[own] = False
            reached = near[100 * shared >= similarity * (size[here] + size[near] - shared)]
            waiting[reached] = False
            queue += reached.tolist()
            for i in reached.tolist():
                yield i, root


def confirm(docs: DataFrame, seats: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links (``a``, ``b``) that span the components of every room of ``seats`` (``doc_id``, ``room``)."""
    texts = docs.select("doc_id", "text").join(seats, "doc_id")
    placed = texts.repartition("room").sortWithinPartitions("room", "doc_id")

    def linked(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
        return [(ids[a], ids[b]) for a, b in spanning_links(sets, similarity)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        room, ids, sets = None, [], []
        for batch, texts in chunks(batches):
            found: list[tuple[int, int]] = []
            new = shingle_sets(texts, words, rolling)
            for r, i, s in zip(batch.column("room").to_pylist(), batch.column("doc_id").to_pylist(), new, strict=True):
                if r != room and ids:
                    found += linked(ids, sets)
                    ids, sets = [], []
                room = r
                ids.append(i)
                sets.append(s)
            yield links_batch(found)
        if ids:
            yield links_batch(linked(ids, sets))

    return placed.mapInArrow(run, "a long, b long")


def links_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def draw(seed: int, rooms: Column) -> Column:
    """A room for a document, drawn from its id."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), rooms)


def confirmed_links(docs: DataFrame, members: DataFrame, words: int, similarity: int, capacity: int) -> DataFrame:
    """Links that span the components of ``members`` (``doc_id``, ``n_shingles``, ``family``)."""
    rooms = F.ceil(F.sum("n_shingles") / capacity).alias("rooms")
    members = members.join(members.groupBy("family").agg(rooms), "family").checkpoint()
    crowded = members.where("rooms > 1")
    seat = F.when(F.col("rooms") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array(draw(1, F.col("rooms")), F.col("rooms") + draw(2, F.col("rooms")))
    )
    seats = members.select("doc_id", F.explode(seat).alias("seat"), "family")
    links = confirm(docs, seats.select("doc_id", F.struct("family", "seat").alias("room")), words, similarity).checkpoint()
    if crowded.isEmpty():
        return links
    found = crowded.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    found = found.withColumn("component", F.coalesce("component", "doc_id"))
    sizes = found.groupBy("family", "component").agg(F.sum("n_shingles").alias("size"))
    main = sizes.groupBy("family").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"),
        F.ceil((F.sum("size") - F.max("size")) / capacity).alias("sides"),
    )
    found = found.join(main, "family").where("sides > 0")
    def seat_at(side: Column, room: Column) -> Column:
        return F.struct(side.alias("side"), room.alias("at"))

    side, at = draw(4, F.col("sides")), draw(3, F.col("rooms"))
    inner = F.transform(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1), lambda s: seat_at(s, at))
    outer = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rooms") - 1), lambda r: seat_at(side, r))
    every = F.when(F.col("component") == F.col("main"), inner).otherwise(F.array_distinct(F.concat(inner, outer)))
    again = found.select("doc_id", F.explode(every).alias("seat"), "family")
    return links.unionByName(
        confirm(docs, again.select("doc_id", F.struct("family", "seat").alias("room")), words, similarity)
    )


def group_near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80, capacity: int = ROOM) -> DataFrame:
    """Put near-duplicate documents (``doc_id``, ``text``) into one component.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``similarity`` percent of their union. Words are what white space
    separates, with A-Z in lower case. A text of fewer words has its whole
    sequence as its one shingle; null and blank texts have none and are linked
    with nothing. Repeated rows have the same component, and so have rows
    without an id and their copies; without such a copy it is null.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable over links. ``capacity`` is how many shingles one task compares.
    """
    shared_folder(docs.sparkSession)
    signed = sign(docs, words).checkpoint()
    sets = signed.where("same is not null").groupBy("same", "signature", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    sets = sets.checkpoint()
    families = components(family_links(sets.where("doc_id is not null"), similarity)).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = sets.select("doc_id", "n_shingles").join(families, "doc_id")
    linked = components(confirmed_links(docs, members, words, similarity, capacity)).withColumnRenamed("node", "doc_id")
    joined = sets.select("same", "doc_id").join(linked, "doc_id", "left")
    of_set = joined.select("same", F.coalesce("component", "doc_id").alias("component"))
    blank = signed.where("same is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    full = signed.where("same is not null").join(of_set, "same").select("doc_id", "n_shingles", F.col("component").alias("component_id"))
    return full.unionByName(blank)


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """Keep the document with the smallest id of every component of near duplicates.

    Rows that share an id stay or go together; rows without an id stay.
    """
    groups = group_near_duplicates(docs, words, similarity)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )
