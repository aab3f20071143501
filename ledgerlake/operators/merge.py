"""Keyed merges into versioned tables.

A merge reads the table's latest committed version, combines it with a batch
and writes the result as the next version; it never overwrites the files it
reads. Writing version ``v`` always starts from the newest version below
``v``, so re-running a batch rewrites the same version with the same content.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.snapshots import day_order, latest_snapshot
from ledgerlake.sources.lake import latest_version, read_version, write_version


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str = "account_id",
                 date_key: str = "date_key") -> DataFrame:
    """Per key keep the rows at the newest valid date: newer rows replace, same-date rows add,
    older rows change nothing, undated rows count only while no dated row exists.

    The current table holds only the tied rows of one date per key, so each key's group
    is those rows plus the key's rows in one batch: a window per key stays small and
    needs one shuffle, where the general snapshot operator needs two.
    """
    if current is None:
        return latest_snapshot(batch, key, date_key)
    combined = current.unionByName(batch)
    w = Window.partitionBy(key).orderBy(day_order(date_key).desc())
    return combined.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def merge_replace(current: DataFrame | None, updates: DataFrame, keys: str | Sequence[str],
                  delete_missing: bool = False) -> DataFrame:
    """All rows of a key present in ``updates`` replace that key's rows; other keys stay
    (or are deleted when ``delete_missing``, i.e. ``updates`` is a full snapshot)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if current is None or delete_missing:
        return updates
    kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates)


def merge_add(current: DataFrame | None, delta: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Add ``delta``'s ``value`` to the current value of each key; new keys are inserted."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if current is None:
        return delta.select(*keys, value)
    both = current.select(*keys, F.col(value).alias("_old")).join(
        delta.select(*keys, F.col(value).alias("_new")), keys, "full"
    )
    total = F.coalesce(F.col("_old"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0))
    return both.select(*keys, total.cast(delta.schema[value].dataType).alias(value))


def apply_version(
    spark: SparkSession,
    path: str,
    version: int,
    batch: DataFrame,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> None:
    """Write ``version`` = merge(newest version below it, batch)."""
    previous = latest_version(spark, path, below=version)
    current = read_version(spark, path, previous) if previous is not None else None
    write_version(merge(current, batch), path, version)


def read_current(spark: SparkSession, path: str, empty: DataFrame | None = None) -> DataFrame | None:
    """The newest committed version, or ``empty`` when nothing was written yet."""
    version = latest_version(spark, path)
    return read_version(spark, path, version) if version is not None else empty


def changes_between(before: DataFrame, after: DataFrame, count: str = "copies_change") -> DataFrame:
    """Each different row whose number of copies differs, with the copies added (or, negative, removed).

    Nulls equal nulls. Both tables are counted in one grouping, so a row with very many
    copies is reduced to one per task before it moves.
    """
    columns = before.columns
    both = before.withColumn(count, F.lit(-1)).unionByName(after.select(*columns).withColumn(count, F.lit(1)))
    return both.groupBy(*columns).agg(F.sum(count).cast("bigint").alias(count)).where(F.col(count) != 0)


def apply_changes(before: DataFrame, changes: DataFrame, count: str = "copies_change") -> DataFrame:
    """The table after ``changes``, copies included: the inverse of :func:`changes_between`."""
    columns = before.columns
    held = before.withColumn(count, F.lit(1).cast("bigint")).unionByName(changes)
    copies = held.groupBy(*columns).agg(F.sum(count).alias("_copies")).where("_copies > 0")
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))).select(*columns)
