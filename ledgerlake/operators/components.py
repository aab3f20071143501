"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.staging import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b``, every node ``id`` that has one with ``component``, the smallest node it reaches.

    Nodes are numbers or texts. Alternates two steps until nothing changes: every
    node hands its larger neighbours, then its smaller ones, to the smallest node it
    knows. Both are a minimum per node, combined before the shuffle, and a join, so a
    node with very many links is never gathered in one task.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links), None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hand_over(both, F.col("b") > F.col("a"))
        smaller = _hand_over(larger, F.lit(True))
        own = larger.groupBy("a").agg(F.min("b").alias("b"))
        links = materialize(smaller.unionByName(own).where("a <> b").distinct())
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _hand_over(links: DataFrame, which) -> DataFrame:
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
    handed = links.where(which).join(smallest, "a").select(F.col("b").alias("_x"), "_least")
    return handed.select(F.greatest("_x", "_least").alias("a"), F.least("_x", "_least").alias("b")).where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    """Tells two sets of links apart."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
