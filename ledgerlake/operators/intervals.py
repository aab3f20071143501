"""Points matched with the periods that cover them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_covering(points: DataFrame, periods: DataFrame, key: str, at: str, start: str, end: str, width: int) -> DataFrame:
    """Join every point with the periods of its ``key`` that cover it: ``start`` <= ``at`` < ``end``.

    All three are whole numbers; a null ``end`` means that the period lasts. Periods are
    cut into stretches of ``width``, so that points and periods meet on the key and the
    stretch: a long history is spread over tasks, and a point is compared only with
    the periods near it. Points that no period covers are left out.
    """
    last = points.agg(F.max(at)).first()[0]
    if last is None:
        last = -1 << 62
    stretch = lambda c: F.floor(c / width)
    until = F.least(F.coalesce(F.col(end) - 1, F.lit(last)), F.lit(last))
    cut = periods.where(F.col(start) <= until).withColumn("_stretch", F.explode(F.sequence(stretch(F.col(start)), stretch(until))))
    met = points.withColumn("_stretch", stretch(F.col(at))).join(cut, [key, "_stretch"])
    return met.where((F.col(start) <= F.col(at)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))).drop("_stretch")
