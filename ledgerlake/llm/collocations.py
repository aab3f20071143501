"""Phrases whose words belong together, mined best first.

Words and pairs of words are counted everywhere. A longer phrase is counted only if
it can still matter: the counts of its first two words, or of its last two, bound the
score of everything that grows from them. Each round opens the pairs with the best
bounds, grows them to three and four words, and ends when the last wanted phrase of
every language scores at least as much as any pair still closed could reach.

Tasks learn which phrases to grow from a bitmap of fixed size. Phrases that share a
bit are counted needlessly, but none is missed, and every count is complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text import combine, slices, word_hashes
from ledgerlake.operators.staging import materialize, sent_if_small

#: No phrase runs across these characters.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
#: A phrase with at least this many percent of the occurrences of a shorter one within it replaces that one.
REPLACES = 80
#: Scores run from 0 to half of this.
SCALE = 2_000_000
#: The first round opens as many pairs as this times the wanted phrases; later ones eight times as many as the last.
FIRST_ROUND, WIDER = 4, 8
#: Up to this many languages (some 100 MB) are sent to all tasks.
BROADCAST_LANGS = 1_000_000
_BITS = 26
_BLOCK = 15
_WINDOW = 2 << 20
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[list(PIECE_ENDS)] = 2


def _windows(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of all texts in stretches of about 2 MB that end where a piece does."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("\n", pa.large_string()))
    data = np.frombuffer(pc.ascii_lower(joined).buffers()[2] or b"", np.uint8)
    while len(data):
        size = _WINDOW
        while size < len(data) and not len(ends := np.flatnonzero(_KIND[data[size // 2 : size]] == 2)):
            size *= 2
        stop = size // 2 + int(ends[-1]) + 1 if size < len(data) else len(data)
        yield data[:stop]
        data = data[stop:]


def _words(data: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words, which of them stands at each place, and the number of the piece it is in."""
    kind = _KIND[data]
    inside = np.concatenate([[False], kind == 0, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    column = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kind == 0]))
    coded = column.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.searchsorted(np.flatnonzero(kind == 2), starts)


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - _BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


@dataclass
class Growth:
    """Which phrases are worth counting, told by bitmaps of shorter ones.

    All runs of ``size`` words within a phrase must be in ``within``. If the others are
    given, its beginning must be in ``right`` or its ending in ``left``, either one
    word shorter than the phrase.
    """

    size: int
    within: Broadcast
    right: Broadcast | None = None
    left: Broadcast | None = None

    def starts(self, hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Those of ``starts`` where a phrase of ``length`` words is worth counting."""
        for k in range(length - self.size + 1):
            starts = starts[_has(self.within.value, combine(hashes, starts + k, tuple(range(self.size))))]
        if self.right:
            first, last = (combine(hashes, starts + k, tuple(range(length - 1))) for k in (0, 1))
            starts = starts[_has(self.right.value, first) | _has(self.left.value, last)]
        return starts


def _phrases(data: np.ndarray, length: int, growth: Growth | None) -> tuple[pa.Array, np.ndarray]:
    """The different phrases of ``length`` words and their counts."""
    words, codes, pieces = _words(data)
    starts = np.flatnonzero(pieces[: max(0, len(codes) - length + 1)] == pieces[length - 1 :])
    if growth:
        starts = growth.starts(word_hashes(words)[0][codes], starts, length)
    different = np.zeros(len(starts), np.int64)
    for k in range(length):
        different, _ = pd.factorize(different * len(words) + codes[starts + k])
    counts = np.bincount(different)
    at = np.zeros(len(counts), np.int64)
    at[different[::-1]] = starts[::-1]
    return pc.binary_join_element_wise(*[words.take(pa.array(codes[at + k])) for k in range(length)], pa.scalar(" ", pa.large_string())), counts


def count_phrases(docs: DataFrame, length: int, least: int, growth: Growth | None = None) -> DataFrame:
    """Phrases of ``length`` words with at least ``least`` occurrences ``f`` in a language.

    ``docs`` has ``lang`` and ``text``. With ``growth``, only the phrases that it finds
    worth counting. The empty phrase counts all words of a language, whatever their number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.columns
            for lang in pc.unique(langs):
                for _, some in slices(texts.filter(pc.equal(langs, lang)), _WINDOW):
                    for data in _windows(some):
                        phrases, counts = _phrases(data, length, growth)
                        if length == 1:
                            phrases, counts = pa.concat_arrays([phrases, pa.array([""], pa.large_string())]), np.append(counts, counts.sum())
                        yield pa.record_batch({"lang": pa.repeat(lang, len(counts)), "phrase": phrases.cast(pa.string()), "f": pa.array(counts)})

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, f bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("phrase") == ""))


def _bitmap(phrases: DataFrame, length: int) -> Broadcast:
    """Sends every task a bitmap of the phrases, all of ``length`` words, whatever their number."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = word_hashes(batch.column(0).cast(pa.large_string()))
            at = combine(words, offsets[:-1], tuple(range(length))) >> np.uint64(64 - _BITS)
            yield pa.record_batch({"block": (at >> np.uint64(_BLOCK)).astype(np.int32), "bit": (at & np.uint64((1 << _BLOCK) - 1)).astype(np.int32)})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << _BLOCK, np.uint8)
        bits[rows["bit"]] = 1
        return pd.DataFrame({"block": rows["block"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    found = phrases.select("phrase").mapInArrow(places, "block int, bit int").distinct()
    bitmap = np.zeros((1 << (_BITS - _BLOCK), 1 << (_BLOCK - 3)), np.uint8)
    for block, bits in found.groupBy("block").applyInPandas(pack, "block int, bits binary").toLocalIterator():
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _ratio(part: str, whole: str) -> Column:
    """``SCALE`` times ``part`` over ``whole``, rounded down; exact for counts of any size."""
    return F.expr(f"cast({part} as decimal(20,0)) * {SCALE} div cast({whole} as decimal(20,0))")


def _with_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases with the counts ``l`` and ``r`` of the parts of their lowest-scoring cut, and its ``score``.

    A phrase of which a part was not counted can't score as much as an open pair; it is left out.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "*",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("length")), " ").alias("tail"),
    )
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    cut = F.struct(_ratio("f", "l + r").alias("score"), "k", "l", "r")
    lowest = cuts.groupBy("lang", "phrase", "length", "f").agg(F.min(cut).alias("cut"), F.count("*").alias("cuts"))
    return lowest.where("cuts = length - 1").select("lang", "phrase", "length", "f", "cut.l", "cut.r", "cut.score")


def _without_replaced(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases that no longer one replaces.

    If a phrase two words longer does, so does one of those between them.
    """
    within = F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))
    most = longer.select("lang", F.explode(within).alias("phrase"), F.col("f").alias("_longer")).groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    replaced = F.expr(f"cast(_longer as decimal(20,0)) * 100 >= cast(f as decimal(20,0)) * {REPLACES}")
    return phrases.join(most, ["lang", "phrase"], "left").where(~F.coalesce(replaced, F.lit(False))).drop("_longer")


def _floors(pairs: DataFrame, wanted: int) -> DataFrame:
    """Per language the score of its pair number ``wanted``, or 0 if it has fewer."""
    running = F.sum("pairs").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    scores = pairs.groupBy("lang", "score").agg(F.count("*").alias("pairs")).withColumn("running", running)
    return scores.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("running") >= wanted, F.col("score"))), F.lit(0)).alias("floor"))


def _first(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of every language with their ``rank``; 64 tasks share each language first."""
    order = [F.desc("score"), F.desc("f"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    whole = Window.partitionBy("lang").orderBy(*order)
    best = phrases.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(whole).cast("bigint")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", *, top: int = 2000, least: int = 30) -> DataFrame:
    """The ``top`` phrases of two to four words of every language whose words belong together most.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends. A
    phrase needs ``least`` occurrences ``a``. Cut in two, it scores ``SCALE * a / (l + r)``,
    rounded down, with the occurrences of its parts; the lowest-scoring cut counts. One
    that nearly always stands in a longer phrase gives way to it. Ties go to the more
    frequent phrase, then to the first in byte order. ``n`` counts the language's words.
    A null language is ``und``; null and empty texts hold no words. Repeated rows count
    each time, and other columns are not read.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    words = materialize(count_phrases(docs, 1, least))
    totals = words.where("phrase = ''").select("lang", F.col("f").alias("n"))
    words = words.where("phrase <> ''")
    pairs = count_phrases(docs, 2, least, Growth(1, _bitmap(words, 1))).withColumn("length", F.lit(2))
    pairs = materialize(_with_scores(pairs, words))
    frequent = _bitmap(pairs, 2)
    settled, wanted = [pairs.limit(0)], FIRST_ROUND * top
    while not (floors := sent_if_small(materialize(_floors(pairs, wanted)), BROADCAST_LANGS)).isEmpty():
        candidates = pairs.join(floors, "lang")
        # What begins with the pair has at most its count, and its first word stays; likewise for what ends with it.
        right = _bitmap(candidates.where(_ratio("f", "f + l") >= F.col("floor")), 2)
        left = _bitmap(candidates.where(_ratio("f", "f + r") >= F.col("floor")), 2)
        longer = []
        for length in range(3, LONGEST + 1):
            longer.append(materialize(count_phrases(docs, length, least, Growth(2, frequent, right, left)).withColumn("length", F.lit(length))))
            if length < LONGEST:
                right = left = _bitmap(longer[-1], length)
        grown = longer[0].unionByName(longer[1])
        counts = words.unionByName(pairs.select("lang", "phrase", "f")).unionByName(grown.select("lang", "phrase", "f"))
        scored = pairs.unionByName(_with_scores(grown, counts)).join(floors, "lang").where("score >= floor").drop("floor")
        best = materialize(_first(_without_replaced(scored, grown), top))
        found = best.groupBy("lang").agg(F.count("*").alias("found"))
        done = floors.join(found, "lang", "left").where((F.col("floor") == 0) | (F.col("found") >= top)).select("lang")
        done = sent_if_small(materialize(done), BROADCAST_LANGS)
        settled.append(best.join(done, "lang", "left_semi"))
        docs, pairs, wanted = docs.join(done, "lang", "left_anti"), pairs.join(done, "lang", "left_anti"), wanted * WIDER
    result = settled[1] if len(settled) > 1 else settled[0].withColumn("rank", F.lit(0).cast("bigint"))
    for more in settled[2:]:
        result = result.unionByName(more)
    return result.join(sent_if_small(totals, BROADCAST_LANGS), "lang").select("lang", "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score")
