"""Documents that hold benchmark passages, also with some words replaced.

A spaced seed reads a window of words through a fixed mask and ignores the
positions the mask leaves out, so a replaced word spoils only the seeds that
look at it. All windows of all documents are hashed through each mask and joined
with the windows of the benchmark.

Every hit is then verified: both sides carry the words around their window, which
are compared one by one, replaced words or not. Hits on one diagonal (the same
shift between document and item) are put together, and the share of the item's
words that were found equal decides.

Most windows match nothing. A bitmap of the benchmark's hashes, of fixed size
whatever the benchmark's, is sent to all tasks and keeps those windows from being
shuffled; what passes by chance fails the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import combine, slices, word_hashes
from ledgerlake.operators.staging import materialize

#: Word positions that each seed compares. No position is in all three, so one replaced word
#: leaves a seed whole in every item of ten words, two in every item of fifteen.
MASKS = ((0, 1, 2, 3, 4, 7), (1, 3, 6, 7, 8, 9), (0, 2, 4, 5, 8, 9))
SPAN = 1 + max(p for mask in MASKS for p in mask)
#: Words on either side of a window that a hit compares as well.
REACH = 10
#: Items with fewer words must appear word for word.
LEAST = 5
#: Bits of the benchmark's bitmap: 8 MB in every task.
FILTER_BITS = 1 << 26
_BUCKET = 32768  # bits in one row of Spark's bitmap aggregate


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", share: float = 0.5,
) -> DataFrame:
    """Every document and benchmark item that overlap in at least ``share`` of the item's words.

    Returns ``doc_id``, ``item_id``, ``matched_words`` (the item's words found in
    order in the document, replaced words aside) and ``item_words``. In an item of
    5 to 7 words one may be replaced, in one of 8 to 12 at least six must be equal;
    a shorter one must appear word for word. Null, empty and blank texts
    overlap with nothing, nor do rows without an id; rows that repeat an id count
    as one document, and an item that repeats under several ids is reported for each.
    """
    items = benchmark.select(F.col(item_id).cast("long"), F.col(item_text)).where(F.col(item_id).isNotNull())
    item_seeds = materialize(
        items.mapInArrow(
            _item_seeds, "item_id long, item_words int, seed int, place int, hash long, item_part array<int>"
        ).distinct()
    )
    # Items below a seed's span are rare; each of their lengths has masks of its own.
    short = [r[0] for r in item_seeds.where(F.col("item_words") < SPAN).select("item_words").distinct().collect()]
    seeds = {seed: mask for n in (SPAN, *short) for seed, mask in _masks(n).items()}
    known = documents.sparkSession.sparkContext.broadcast(_bitmap(item_seeds))
    hits = (
        documents.select(F.col(id).cast("long"), F.col(text))
        .where(F.col(id).isNotNull())
        .mapInArrow(
            lambda batches: _document_seeds(batches, seeds, known), "doc_id long, seed int, at long, hash long, part array<int>"
        )
        .join(item_seeds, ["seed", "hash"])
    )
    equal = F.filter(F.sequence(F.lit(0), F.lit(SPAN + 2 * REACH - 1)), lambda i: F.get("part", i) == F.get("item_part", i))
    least = F.when(F.col("item_words") < LEAST, F.col("item_words")).otherwise(
        F.greatest(share * F.col("item_words"), F.least(F.col("item_words") - 1, F.lit(len(MASKS[0]))))
    )
    return (
        hits.select(
            "doc_id", "item_id", "item_words", (F.col("at") - F.col("place")).alias("shift"),
            F.explode(F.transform(equal, lambda i: i + F.col("place") - REACH)).alias("word"),
        )
        .groupBy("doc_id", "item_id", "item_words", "shift", "word").agg(F.lit(1))
        .groupBy("doc_id", "item_id", "item_words", "shift").agg(F.count("*").alias("matched_words"))
        .groupBy("doc_id", "item_id", "item_words").agg(F.max("matched_words").alias("matched_words"))
        .where(F.col("matched_words") >= least)
        .select("doc_id", "item_id", "matched_words", "item_words")
    )


def _masks(n: int) -> dict[int, tuple[int, ...]]:
    """The seeds for items of ``n`` words, by number.

    A short item is read whole: each of three seeds ignores every third of its
    words, so that one replaced word spoils only two of them.
    """
    if n >= SPAN:
        return dict(enumerate(MASKS))
    if n < LEAST:
        return {3 * n: tuple(range(n))} if n else {}
    return {3 * n + r: tuple(p for p in range(n) if p % 3 != r) for r in range(3)}


def _around(words: np.ndarray, lo: np.ndarray, hi: np.ndarray, starts: np.ndarray, outside: int) -> pa.Array:
    """31 bits of each word from ``REACH`` before a window to ``REACH`` after it; ``outside`` beyond the text's ends."""
    at = starts[:, None] + np.arange(-REACH, SPAN + REACH)
    inside = (at >= lo[:, None]) & (at < hi[:, None])
    found = np.full(at.shape, outside, np.int32)
    found[inside] = (words[at[inside]] >> np.uint64(33)).astype(np.int32)
    return pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * at.shape[1], found.ravel())


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            words, rows = word_hashes(texts)
            for k, (lo, hi) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
                n = int(hi - lo)
                for seed, mask in _masks(n).items():
                    starts = np.arange(lo, hi - (mask[-1] if n >= SPAN else n - 1))
                    ones = np.ones(len(starts), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ones * batch.column(0)[first + k].as_py()),
                            pa.array((ones * n).astype(np.int32)),
                            pa.array((ones * seed).astype(np.int32)),
                            pa.array((starts - lo).astype(np.int32)),
                            pa.array(combine(words, starts, mask).view(np.int64)),
                            _around(words, ones * lo, ones * hi, starts, -1),
                        ],
                        ["item_id", "item_words", "seed", "place", "hash", "item_part"],
                    )


def _bitmap(item_seeds: DataFrame) -> np.ndarray:
    """One bit for each hash modulo ``FILTER_BITS``; at most 2048 rows of 4 KB come back."""
    slot = F.pmod("hash", F.lit(FILTER_BITS))
    rows = (
        item_seeds.select((slot / _BUCKET).cast("long").alias("bucket"), (slot % _BUCKET).alias("bit"))
        .groupBy("bucket").agg(F.bitmap_construct_agg("bit")).collect()
    )
    bitmap = np.zeros((FILTER_BITS // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, bits in rows:
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _document_seeds(batches: Iterator[pa.RecordBatch], seeds: dict, known) -> Iterator[pa.RecordBatch]:
    """The windows of each document that may match the benchmark."""
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            words, rows = word_hashes(texts)
            ids = batch.column(0).slice(first, len(texts)).to_numpy()
            row = np.repeat(np.arange(len(texts)), np.diff(rows))
            for seed, mask in seeds.items():
                span = mask[-1] + 1
                starts = np.arange(max(0, len(words) - span + 1))
                starts = starts[row[starts] == row[starts + span - 1]]
                hashes = combine(words, starts, mask)
                slot = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                hit = np.flatnonzero(known.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                at = row[starts[hit]]
                part = _around(words, rows[at], rows[at + 1], starts[hit], -2)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[at]),
                        pa.array(np.full(len(hit), seed, np.int32)),
                        pa.array(starts[hit] - rows[at]),
                        pa.array(hashes[hit].view(np.int64)),
                        part,
                    ],
                    ["doc_id", "seed", "at", "hash", "part"],
                )
