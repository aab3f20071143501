"""Joins of rows with one-row-per-key tables, whatever share of the rows one key has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than this part of all rows are busy; there can't be more than this many of them.
BUSY_PART = 10_000
#: A table of groups up to this many rows is sent to all tasks whole.
BROADCAST_GROUPS = 500_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row per key and says in ``size`` how many rows the key has.

    A small table of groups goes to all tasks. Of a large one only the busy keys do,
    each with over a ten-thousandth of all rows, so that no task gets a busy key's
    rows; the others meet in a shuffle. ``how`` is ``inner`` or ``left``. Keys are
    never null. ``groups`` is read several times, so store it first.
    """
    stats = groups.agg(F.count("*").alias("n"), F.sum(size).alias("rows")).first()
    if stats["n"] <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(groups), keys, how)
    busy = groups.where(F.col(size) * BUSY_PART > F.lit(stats["rows"]))
    names = F.broadcast(busy.select(*keys))
    parts = [
        rows.join(F.broadcast(busy), keys),
        rows.join(names, keys, "left_anti").join(groups.join(names, keys, "left_anti"), keys, how),
    ]
    return reduce(DataFrame.unionByName, parts)
