"""Intermediate results in the shared checkpoint folder, and joins with sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.lake import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that later steps reread it instead of redoing it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sent_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked to be sent to all tasks of a join if it has at most ``rows`` rows, else left to a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, in any order; told by their count and summed hashes."""
    if a.schema.simpleString() != b.schema.simpleString():
        return False

    def digest(df: DataFrame) -> tuple:
        # A hash skips nulls, so which columns are null is hashed beside the values.
        row = F.xxhash64(*df.columns, F.concat_ws("", *[F.isnull(c).cast("int").cast("string") for c in df.columns]))
        return tuple(df.agg(F.count("*"), F.sum(row.cast("decimal(38,0)"))).first())

    return digest(a) == digest(b)
