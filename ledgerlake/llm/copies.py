"""Exact copies of whole texts, found through an extendible-hash index on shared files.

Texts are the same when they are identical after all blanks (space and the control
characters tab to carriage return) are deleted. The index has one entry per
document, under a 64-bit hash of its text. Texts whose hash nobody shares have no
copy and are never moved. The others go to buckets: a directory maps the first bits
of a hash to a bucket, and doubles as long as a bucket holds too many bytes. Each
bucket has one owner task, which compares the bytes of its texts and chains the
different ones that collide in a hash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.skew import join_groups
from ledgerlake.operators.staging import materialize, sent_if_small

BLANKS = " \t\n\x0b\x0c\r"
#: Bytes of text that a bucket holds at most, apart from its longest text.
BUCKET_BYTES = 16 << 20
#: Up to this many slots (some 20 MB) of the directory are sent to all tasks.
BROADCAST_SLOTS = 1_000_000


def without_blanks(text: str) -> Column:
    """The text that copies share; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def _key(bits: int) -> Column:
    """The first ``bits`` bits of a hash of the text ``body``."""
    return F.xxhash64("body").bitwiseAND(F.lit(-1 << (64 - bits)))


def _slot(depth: int) -> Column:
    """The directory's slot for a hash: its first ``depth`` bits."""
    return F.shiftrightunsigned("key", 64 - depth)


def directory(texts: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The ``bucket`` of every ``slot``, and how many bits of a hash name a slot.

    ``texts`` has the hashes ``key`` and the ``bytes`` under them. A bucket's number is
    the hash beginning that its texts share, after a leading 1. When one is overfull,
    the directory doubles: each slot becomes two, which keep sharing their bucket
    unless it was overfull and splits. One hash alone is never split.
    """
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    depth = max(1, math.ceil(math.log2(max(1, total) / capacity)))
    slots = texts.sparkSession.range(1 << depth).select(F.col("id").alias("slot"), (F.col("id") + (1 << depth)).alias("bucket"))
    while depth < 63:
        held = texts.withColumn("slot", _slot(depth)).join(sent_if_small(slots, BROADCAST_SLOTS), "slot").groupBy("bucket").agg(
            (F.sum("bytes") - F.max("bytes")).alias("rest")
        )
        overfull = materialize(held.where(F.col("rest") > capacity).select("bucket", F.lit(True).alias("splits")))
        if overfull.isEmpty():
            break
        half = F.explode(F.array(F.lit(0), F.lit(1))).alias("half")
        slots = slots.join(sent_if_small(overfull, BROADCAST_SLOTS), "bucket", "left").select("*", half).select(
            (F.col("slot") * 2 + F.col("half")).alias("slot"),
            F.when(F.col("splits"), F.col("bucket") * 2 + F.col("half")).otherwise(F.col("bucket")).alias("bucket"),
        )
        slots, depth = materialize(slots), depth + 1
    return slots, depth


def _groups(entries: DataFrame) -> DataFrame:
    """Groups of several equal texts: their size and the entry that stays."""
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("unnamed"), "id", "entry")
    grouped = entries.groupBy("key", "link").agg(F.count("*").alias("rows"), F.max("bytes").alias("bytes"), F.min(order).alias("first"))
    return materialize(grouped.where("rows > 1"))


def _collisions(texts: DataFrame, groups: DataFrame, capacity: int) -> DataFrame:
    """Every text ``body`` that shares its hash with a different one, with its ``link`` in the chain of that hash."""
    slots, depth = directory(groups, capacity)
    placed = groups.withColumn("slot", _slot(depth)).join(sent_if_small(slots, BROADCAST_SLOTS), "slot")
    placed = materialize(placed.select("key", "rows", "bucket"))
    # Tasks first reduce the copies they hold to one, so a text with very many copies moves once per task.
    different = join_groups(texts, placed, ["key"], "rows").groupBy("bucket", "key", "body").agg(F.count("*").alias("copies"))
    chain = Window.partitionBy("bucket", "key")
    chained = different.repartition("bucket").withColumn("link", F.row_number().over(chain.orderBy("body")))
    return materialize(chained.withColumn("links", F.max("link").over(chain)).where("links > 1").select("key", "body", "link"))


def exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", *, capacity: int = BUCKET_BYTES, hash_bits: int = 64) -> DataFrame:
    """One row per document with the document of its group that stays.

    Of equal texts that with the most characters stays, blanks included, then that
    with the smallest id; null ids come last. Returns ``id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``, the checksum of the text without
    blanks. Null counts as empty, and empty texts equal each other. Of repeated rows
    exactly one is kept. Other columns are not read. ``hash_bits`` is for tests.
    """
    texts = docs.select(F.col(id).alias("id"), F.length(F.coalesce(text, F.lit(""))).alias("n_chars"), without_blanks(text).alias("body"))
    texts = texts.withColumn("key", _key(hash_bits))
    columns = ["id", "n_chars", "key", F.octet_length("body").cast("bigint").alias("bytes"), F.sha2("body", 256).alias("sha"),
               F.monotonically_increasing_id().alias("entry")]
    entries = materialize(texts.select(*columns, F.lit(0).alias("link")))
    groups = _groups(entries)
    collisions = _collisions(texts.select("key", "body"), groups, capacity)
    if not collisions.isEmpty():
        # The texts under a shared hash become groups of their own, told apart by their link.
        moved = texts.join(collisions, ["key", "body"]).select(*columns, "link")
        entries = materialize(entries.join(collisions.select("key").distinct(), "key", "left_anti").unionByName(moved))
        groups = _groups(entries)
    found = join_groups(entries.drop("bytes"), groups.drop("bytes"), ["key", "link"], "rows", "left")
    alone = F.col("rows").isNull()
    return found.select(
        F.col("id").alias(id), F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("first.entry") == F.col("entry"))).alias("kept"), F.col("sha").alias("text_sha256"),
    )
