"""Document fingerprints that can be merged and compared at any size.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range.
Which hashes stay does not depend on the document, so the union of two fingerprints
is the fingerprint of both texts together, and the overlap of a short and a very
long document can be estimated as well as that of equals. A text with few
shingles keeps them all; compared with a long one, only those below the fraction count.

All of it is column expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text import SPACES

#: The fraction of all hashes that long texts keep is one in this many.
SCALE = 8
#: Texts with up to this many distinct shingles keep all.
SHORT = 256
_BELOW = -(2**63) + 2**64 // SCALE


def with_shingles(df: DataFrame, text: str, out: str, width: int = 5) -> DataFrame:
    """Add ``out``: the sorted hashes that the fingerprint of ``text`` keeps, and ``out_whole``: whether these are all.

    A text with fewer than ``width`` words has its whole sequence as one shingle;
    null and blank texts have none.
    """
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(folded, SPACES), lambda w: w != "")
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    # Several uses of the hashed words keep Spark from computing them anew for each shingle.
    last = F.size("_words") - width
    hashes = F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[F.col("_words")[i + k] for k in range(width)])),
    ).when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("_hashes", F.array_distinct(hashes)).withColumn(f"{out}_whole", F.size("_hashes") <= SHORT)
    kept = F.when(F.col(f"{out}_whole"), F.col("_hashes")).otherwise(_sampled(F.col("_hashes")))
    return df.withColumn(out, F.array_sort(kept)).drop("_words", "_hashes")


def _sampled(hashes: Column) -> Column:
    return F.filter(hashes, lambda h: h < _BELOW)


def fingerprint(name: str) -> Column:
    """The fingerprint as text: ``all`` or the scale, then the hashes."""
    kind = F.when(F.col(f"{name}_whole"), F.lit("all:")).otherwise(F.lit(f"{SCALE}:"))
    return F.concat(kind, F.array_join(F.transform(name, lambda h: F.lower(F.hex(h))), ","))


def _comparable(own: str, other: str) -> Column:
    """The hashes of ``own`` that a fingerprint like ``other`` would have kept too."""
    return F.when(F.col(f"{own}_whole") & ~F.col(f"{other}_whole"), _sampled(F.col(own))).otherwise(F.col(own))


def likeness(a: str, b: str) -> Column:
    """The estimated share of common shingles among all of both texts, 0 to 1; 1 for equal fingerprints."""
    x, y = _comparable(a, b), _comparable(b, a)
    common, union = F.size(F.array_intersect(x, y)), F.size(F.array_union(x, y))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.coalesce(F.try_divide(common, union), F.lit(0.0)))


def containment(a: str, b: str) -> Column:
    """The estimated share of ``a``'s shingles that ``b`` has too, 0 to 1, however unequal their lengths.

    1 if ``a`` has no shingle; null if none of its few hashes is below the fraction that ``b`` keeps.
    """
    own = _comparable(a, b)
    share = F.try_divide(F.size(F.array_intersect(own, _comparable(b, a))), F.size(own))
    return F.when(F.size(a) == 0, 1.0).otherwise(share)


def with_merged(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """Add ``out`` and ``out_whole``: the fingerprint of the shingles of ``a`` and ``b`` together.

    It equals the fingerprint that one text with all these shingles would have.
    """
    both = F.array_union(a, b)
    whole = F.col(f"{a}_whole") & F.col(f"{b}_whole") & (F.size(both) <= SHORT)
    merged = F.array_sort(F.when(whole, both).otherwise(_sampled(both)))
    return df.withColumns({out: merged, f"{out}_whole": whole})


def with_successor(documents: DataFrame, id: str, columns: list[str], blocks: int) -> DataFrame:
    """Add ``next_<column>`` from the row with the next higher ``id``; after the last comes the first.

    Rows are dealt into ``blocks`` runs of ids, so no task orders them all. The
    first row of each run is also sent to the run before it, where it closes the
    chain. Rows without an id have no successor: null.
    """
    steps = [k / blocks for k in range(1, blocks)] or [0.5]
    first, cuts = documents.agg(F.min(id), F.percentile_approx(id, steps, 10 * blocks)).first()
    cuts = sorted(set(cuts or []) - {first}) if blocks > 1 else []
    block = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>"), lambda c: c <= F.col(id)))
    before = F.when(F.col(id) == first, len(cuts)).when(F.col(id).isin(cuts), block - 1)
    own = F.struct(F.when(F.col(id).isNull(), -1 - F.pmod(F.xxhash64(*columns), F.lit(blocks))).otherwise(block).alias("_block"), F.lit(0).alias("_closing"))
    places = F.array_compact(F.array(own, F.when(before.isNotNull(), F.struct(before.cast("bigint").alias("_block"), F.lit(1).alias("_closing")))))
    order = Window.partitionBy("_block").orderBy("_closing", id, *columns)
    following = {f"next_{c}": F.when(F.col(id).isNotNull(), F.lead(c).over(order)) for c in columns}
    return (
        documents.select("*", F.inline(places)).withColumns(following).where("_closing = 0").drop("_block", "_closing")
    )
