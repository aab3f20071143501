"""Mixing sources to target weights, with whole documents drawn by Pareto order sampling.

A source's target says how many words the mix takes from it. Long documents carry
more connected text, so the copies expected of a document grow with its length
class, the number of binary digits of its word count: one of 1000 words is twice
as likely as one of 30. The expected copies of a source's classes, none above the
most allowed, add up to its target.

Every document first gets the whole copies that it is sure of. For the fraction
that remains, the documents of a source are ranked by the odds of a random draw
divided by the odds of their own inclusion, and taken in that order until their
words fill what is left. A last document whose size is closest to the gap brings
each source nearer to its target than a plain cut would.

The outcome fits in one row per source and length class: the number of certain
copies, the odds of one more, the last rank taken and the rank of the closing
document. With it, :func:`take` decides about each document on its own, so texts
are neither sorted nor shuffled, and a source that holds a third of all documents
is no harder than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text import n_words
from ledgerlake.operators.ordering import running_total
from ledgerlake.operators.staging import materialize, sent_if_small

#: A table of sources and their length classes up to this many rows (a few megabytes) is sent to all tasks.
BROADCAST_SOURCES = 50_000


def sized(documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """Each row as ``document``, with its ``source``, ``size`` in words (0 for null), ``grade`` and ``draw``.

    The grade is the length class, the number of binary digits of the size.

    The draw is a random number from 0 to 1 that reruns repeat. Rows that repeat
    an id and its text share one draw, so the mix treats them alike.
    """
    size = n_words(F.col(text))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id), F.col(text)), 12)
    return documents.select(
        F.struct("*").alias("document"),
        F.col(source).alias("source"),
        size.alias("size"),
        F.length(F.bin(size)).alias("grade"),
        ((bits + F.lit(0.5)) / F.lit(2.0**52)).alias("draw"),
    )


def plan_mixture(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """What the mix takes of each source of :func:`sized` documents.

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share ``share`` times all words by weight, but none more than ``most`` times
    its own words; what one cannot take goes to the others by weight. Returns one
    row per source and length class: ``source``, ``grade``, ``source_size``,
    ``target`` (both of the source), the ``whole`` copies of every document, the
    ``odds`` of one more, and the ranks ``last`` and ``closing`` up to which, and at
    which, a document gets it.
    """
    documents = materialize(documents.select("source", "size", "grade", "draw"))
    grades = materialize(documents.groupBy("source", "grade").agg(F.sum("size").alias("grade_size")))
    sizes = grades.groupBy("source").agg(F.sum("grade_size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = materialize(
        running_total(sizes, [F.col("source").asc_nulls_last()], None, "place")
        .withColumns({"weight": weight, "cap": most * F.col("source_size")})
    )
    targets = sources.withColumn("target", F.least("cap", F.col("weight") * _water_level(sources, share)))
    expected = _expected_copies(_with_sources(grades, targets.drop("weight", "cap")), most)
    of_source = Window.partitionBy("place")
    planned = materialize(
        expected.withColumn("whole", F.floor(F.col("expected") + 1e-9).cast("int"))
        .withColumn("chance", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
        .withColumn("odds", F.col("chance") / (1 - F.col("chance")))
        .withColumn("room", F.greatest(F.col("target") - F.sum(F.col("whole") * F.col("grade_size")).over(of_source), F.lit(0.0)))
        .drop("grade_size", "expected", "chance")
    )
    # Words taken up to and with each document, within its source: one distributed ordering of all.
    ranked = running_total(
        _with_sources(documents.where("size > 0"), planned, "grade").where("odds > 0").withColumn("rank", _rank()),
        [F.col("place"), F.col("rank")], "size", "before",
    )
    ranked = materialize(ranked.select("place", "rank", "size", "room", "before"))
    starts = ranked.groupBy("place").agg(F.min("before").alias("start"))
    ranked = ranked.join(_small(starts), "place").withColumn("filled", F.col("before") - F.col("start") + F.col("size"))
    fits = F.col("filled") <= F.col("room")
    cuts = materialize(
        ranked.groupBy("place").agg(
            F.max(F.when(fits, F.col("rank"))).alias("last"),
            (F.first("room") - F.coalesce(F.max(F.when(fits, F.col("filled"))), F.lit(0))).alias("gap"),
        )
    )
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = (
        ranked.where(~fits).join(_small(cuts), "place").where(miss < F.col("gap"))
        .groupBy("place").agg(F.min_by("rank", F.struct(miss, "rank")).alias("closing"))
    )
    return materialize(
        planned.join(cuts, "place", "left").join(closing, "place", "left")
        .select("source", "grade", "source_size", "target", "whole", "odds", "last", "closing")
    )


def take(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """:func:`sized` documents with ``source_size``, ``target`` and ``copies``, how often the mix takes each."""
    drawn = (F.col("odds") > 0) & ((_rank() <= F.col("last")) | (_rank() == F.col("closing")))
    return _with_sources(documents, plan, "grade").select(
        "document", "size", "source_size", "target",
        (F.col("whole") + F.coalesce(drawn, F.lit(False)).cast("int")).alias("copies"),
    )


def _expected_copies(grades: DataFrame, most: float) -> DataFrame:
    """Add ``expected``, the copies expected of each document of a source's length class.

    They are in proportion to the grade, up to ``most``. If the classes above a
    grade are all at ``most``, the others share the rest of the target; the
    highest grade that this leaves within bounds gives the rate. A source has at
    most 64 grades, so its window stays small.
    """
    order = Window.partitionBy("place").orderBy("grade")
    up_to, above = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    full = most * F.coalesce(F.sum("grade_size").over(above), F.lit(0))
    rate = F.try_divide(F.col("target") - full, F.sum(F.col("grade") * F.col("grade_size")).over(up_to))
    within = F.when(F.col("_rate") * F.col("grade") <= most + 1e-9, F.col("_rate"))
    settled = F.max_by(within, F.when(within.isNotNull(), F.col("grade"))).over(Window.partitionBy("place"))
    return (
        grades.withColumn("_rate", rate)
        .withColumn("expected", F.least(F.lit(float(most)), F.coalesce(settled, F.lit(0.0)) * F.col("grade")))
        .drop("_rate")
    )


def _rank() -> Column:
    """The odds of the draw divided by the odds of inclusion."""
    return F.try_divide(F.col("draw") / (1 - F.col("draw")), F.col("odds"))


def _small(per_source: DataFrame) -> DataFrame:
    """A table of sources, sent to all tasks if its size is safe."""
    return sent_if_small(per_source, BROADCAST_SOURCES)


def _with_sources(rows: DataFrame, sources: DataFrame, *also: str) -> DataFrame:
    """``rows`` with the columns of their source, matched by the columns ``also`` as well."""
    keys = ["source", *also]
    sources = _small(sources.withColumnsRenamed({k: f"_{k}" for k in keys}))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(sources, same).drop(*[f"_{k}" for k in keys])


def _water_level(sources: DataFrame, share: float) -> float:
    """Words per unit of weight, so that all targets together are ``share`` times all words.

    Sources whose weight asks for more than their cap are set to it, which
    raises the level for the rest, until no further source reaches its cap.
    """
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = F.col("weight") * level >= F.col("cap")
        held, free, count = sources.agg(
            F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight"))), F.count(F.when(capped, 1))
        ).first()
        if count == full or not free:
            return level
        level, full = (total - (held or 0.0)) / free, count
