"""Exact duplicates by distributed radix partitioning from the most significant byte.

Documents start in one group. Every round cuts the next bytes off their texts
and splits each group by them. A group that has shrunk to one document is
done, and so is one whose texts have ended, as those are equal. Only the
others go on, with what is left of their texts, so most documents are settled
by their first bytes. Texts are compared byte by byte and never by a digest.
The cuts grow from round to round, so that long copies take few rounds.

A group is named after its smallest document, which at the end is the one to
keep. Members of a large group learn that name at several seats, drawn from
their ids: every seat finds its own smallest document, the seats' few rows
are compared, and each seat passes the result on. So a text or an opening that
a third of all documents share never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.storage import shared_folder

FIRST_CUT, GROWTH = 64, 32
SEAT_ROWS = 20_000


def one_space(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null becomes empty."""
    return F.coalesce(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", " "), F.lit(""))


def split(rows: DataFrame, cut: int) -> DataFrame:
    """Split every group of ``rows`` by its texts' next ``cut`` bytes.

    ``rows`` has ``id``, ``mark``, ``group``, ``seats`` and ``rest`` among its
    columns. The result has the same columns, with ``size`` added: ``group``
    and ``size`` are those of the smaller group, and ``rest`` is null where
    that is done.
    """
    others = [c for c in rows.columns if c not in ("group", "seats", "rest", "size")]
    key = ["group", "piece", "ended"]
    pieces = rows.select(
        *others,
        "group",
        F.substring("rest", 1, cut).alias("piece"),
        (F.octet_length("rest") <= cut).alias("ended"),
        F.pmod(F.xxhash64("id"), F.col("seats")).alias("seat"),
        F.expr(f"substring(rest, {cut + 1})").alias("rest"),
    )
    smallest = F.struct("id", "mark")
    seats = pieces.groupBy(*key, "seat").agg(F.min(smallest).alias("name"), F.count(F.lit(1)).alias("size"))
    groups = seats.groupBy(*key).agg(F.min("name").alias("name"), F.sum("size").alias("size")).where("size > 1")
    named = pieces.join(seats.select(*key, "seat").join(groups, key), [*key, "seat"], "left")
    return named.select(
        *others,
        F.coalesce("name", smallest).alias("group"),
        F.ceil(F.col("size") / SEAT_ROWS).alias("seats"),
        F.when(F.col("size").isNotNull() & ~F.col("ended"), F.col("rest")).alias("rest"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def group_equal_texts(docs: DataFrame, carry: tuple[str, ...] = (), text: str = "text", key: str = "doc_id") -> DataFrame:
    """Find the rows whose texts are equal, byte for byte; null counts as empty.

    Returns ``key``, ``keep_id`` (the smallest id with that text),
    ``group_size`` and ``kept`` (whether the row is that smallest one), after
    the columns of ``docs`` that ``carry`` names. Repeated rows count one by
    one and are kept or dropped together. A row without an id can't be told
    from others, so it stays, as a group of its own with a null ``keep_id``.
    """
    shared_folder(docs.sparkSession)
    carried = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(0)
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    source = docs.select(carried.alias("carried"), F.col(f"`{key}`").alias("id"), body.alias("rest"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = source.where("id is not null").select(
        "carried",
        "id",
        # Tells apart rows that share an id but not a text.
        F.xxhash64("rest").alias("mark"),
        F.lit(0).alias("group"),
        F.lit(partitions).cast("long").alias("seats"),
        "rest",
    )
    cut, done = FIRST_CUT, []
    while True:
        rows = split(rows, cut).checkpoint()
        done.append(rows.where("rest is null").select("carried", "id", F.col("group.id").alias("keep_id"), "size"))
        rows, cut = rows.where("rest is not null"), cut * GROWTH
        if rows.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    nameless = source.where("id is null").select("carried", "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("size"))
    return found.unionByName(nameless).select(
        *[F.col(f"carried.`{c}`") for c in carry],
        F.col("id").alias(key),
        "keep_id",
        F.col("size").alias("group_size"),
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(True)).alias("kept"),
    )


def drop_equal_texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep, of rows whose texts differ in white space at most, those with the smallest id; rows without an id stay."""
    plain = docs.select(F.col(f"`{key}`").alias(key), one_space(F.col(f"`{text}`")).alias("text"))
    gone = group_equal_texts(plain, key=key).where("not kept").select(key).distinct()
    return docs.join(gone, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
