"""Latest and earliest snapshot per key.

All rows tied on the chosen date are kept, so repeated snapshot rows keep
their multiplicity. The best date per key comes from an aggregation (partial
aggregates merge map-side, whatever the rows per key) and rows are matched back
on (key, date): a key holding a large share of the rows is split across tasks
by adaptive skew handling instead of being sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C


def day_order(date_key: str) -> Column:
    """Sort key that ranks every valid ``yyyyMMdd`` key above all others, which rank alike."""
    d = F.col(date_key)
    return F.when(C.is_day_key(d), F.concat(F.lit("1"), d)).otherwise(F.lit("0"))


def _rows_at_best(df: DataFrame, key: str, order: Column, best) -> DataFrame:
    ordered = df.withColumn("_order", order)
    chosen = ordered.groupBy(key).agg(best("_order").alias("_best")).withColumnRenamed(key, "_key")
    # Null keys form one group, as in a grouping; the null-safe match keeps them.
    matched = ordered.join(
        chosen, ordered[key].eqNullSafe(chosen["_key"]) & (ordered["_order"] == chosen["_best"])
    )
    return matched.select(*[ordered[c] for c in df.columns])


def latest_snapshot(df: DataFrame, key: str, date_key: str) -> DataFrame:
    """Rows at each key's greatest valid date key; all undated rows when no valid date exists."""
    return _rows_at_best(df, key, day_order(date_key), F.max)


def earliest_snapshot(df: DataFrame, key: str, date_key: str) -> DataFrame:
    """Rows at each key's least date key (plain text order); null dates never match."""
    return _rows_at_best(df.filter(F.col(date_key).isNotNull()), key, F.col(date_key), F.min)
