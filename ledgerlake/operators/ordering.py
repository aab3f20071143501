"""Global ordering without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one task.
Here the rows are range-partitioned on the order, each partition numbers its
own rows, and the per-partition totals (one row per partition, so their size
is bounded by the partition count) give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.staging import materialize, sent_if_small
from ledgerlake.sources.lake import checkpoint_dir

#: A table of groups up to this many rows (a few megabytes) is sent to all tasks.
BROADCAST_GROUPS = 50_000
#: Rows of a fixed layout's partition: some megabytes of features.
ROWS_PER_PARTITION = 50_000


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    weight: str | None = None,
    out: str = "_before",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 per row when None) over all rows strictly before.

    ``order`` must be a total order (break ties with a key) for a deterministic result.
    With weight 1 this is the row's 0-based position in the order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w_col = F.col(weight) if weight else F.lit(1)
    ranged = (
        df.withColumn("_w", w_col.cast("bigint"))
        .repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
    )
    # The partition id is only meaningful for this exact partitioning: cut lineage
    # so a retried task cannot see a different layout.
    checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum("_w").alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # ``offsets`` has one row per partition, so broadcasting it is bounded by ``n``.
    return (
        within.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_offset", "_local", "_w")
    )


def dense_index(
    df: DataFrame, key: str, order: Sequence[Column], out: str, partitions: int | None = None
) -> DataFrame:
    """0-based dense index of distinct ``key`` rows in ``order`` (ties broken by ``key``)."""
    return running_total(df, [*order, F.col(key).asc()], None, out, partitions).withColumn(
        out, F.col(out).cast("int")
    )


def grouped_running_total(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    weight: str | None = None,
    out: str = "_before",
    partitions: int | None = None,
) -> DataFrame:
    """``running_total`` restarted within each value of ``group``, from one global ordering.

    Several independent orderings (e.g. one per feature) share a single range
    partitioning; each group's start is subtracted afterwards.
    """
    ranked = running_total(df, [F.col(group).asc(), *order], weight, out, partitions)
    starts = ranked.groupBy(group).agg(F.min(out).alias("_start"))
    # Usually a handful of groups: sent to all tasks, their rows stay where they are.
    starts = sent_if_small(materialize(starts), BROADCAST_GROUPS)
    return ranked.join(starts, group).withColumn(out, F.col(out) - F.col("_start")).drop("_start")


def in_fixed_layout(df: DataFrame, key: str, rows: int = ROWS_PER_PARTITION) -> DataFrame:
    """The same rows in the same partitions and order on every cluster, about ``rows`` in each.

    Estimators that sample rows or sum floats in partition order then fit the same
    model whatever the session's partition settings: the number of partitions
    follows from the number of rows alone. A small table is fitted in few tasks, a
    large one in as many as it fills.
    """
    df = materialize(df)
    partitions = -(-df.count() // rows) or 1
    return df.repartition(partitions, key).sortWithinPartitions(key, *[c for c in df.columns if c != key])
