"""The latest value before each row, without gathering a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.staging import materialize


def carry_forward(df: DataFrame, key: str, order: list[str | Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` before each row of the same ``key``, in ``order``.

    Rows are range-partitioned by key and order, so the rows of a busy key lie in
    several neighbouring partitions. Each partition carries values forward within
    itself; the last value that a partition ends with is handed to the following
    ones that go on with its key (one row per partition).
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c) if isinstance(c, str) else c for c in order]
    # The partition number holds only for this layout, so it is stored before use.
    rows = materialize(df.repartitionByRange(partitions, F.col(key), *ordered).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy("_part", key).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn(out, F.last(value, ignorenulls=True).over(before))

    place = F.struct(*[c.alias(f"_{k}") for k, c in enumerate(ordered)])
    known = F.col(value).isNotNull()
    ends = rows.groupBy("_part").agg(F.min(key).alias("_first"), F.max(key).alias("_last")).join(
        rows.where(known).groupBy("_part", F.col(key).alias("_last")).agg(F.max_by(value, place).alias("_value")), ["_part", "_last"], "left"
    )
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # A partition hands on what it ends with, and takes what earlier ones ended with for its first key.
    handed = ends.select("_part", F.col("_last").alias("_key"), "_value", F.lit(False).alias("_takes"))
    taken = ends.where("_first <> _last").select("_part", F.col("_first").alias("_key"), F.lit(None).cast(df.schema[value].dataType).alias("_value"), F.lit(True).alias("_takes"))
    carried = handed.unionByName(taken).withColumn("_carried", F.last("_value", ignorenulls=True).over(earlier))
    carried = carried.where("_carried is not null").select("_part", F.col("_key").alias(key), "_carried")
    return within.join(F.broadcast(carried), ["_part", key], "left").select(*df.columns, F.coalesce(out, "_carried").alias(out))
