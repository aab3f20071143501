"""Pairwise Pearson and Spearman correlation as long-form tables.

Pearson runs as one aggregation (partial sums merge map-side). Spearman first
replaces each value by its average rank; ranks come from a distributed running
count over the distinct values, never from a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ordering import grouped_running_total
from ledgerlake.sources.lake import checkpoint_dir


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows (feature_a, feature_b, r) for every ordered pair, the diagonal included.

    r is null when either feature is constant; the diagonal is exactly 1 otherwise.
    """
    cols = list(cols)
    x = {c: F.col(c).cast("double") for c in cols}
    aggs = [F.stddev_samp(x[c]).alias(f"sd__{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(x[a], x[cols[j]]).alias(f"cov__{i}__{j}"))
    wide = df.agg(*aggs)

    def r(i: int, j: int) -> F.Column:
        if i == j:
            return F.when(F.col(f"sd__{i}") > 0, F.lit(1.0))
        lo, hi = min(i, j), max(i, j)
        return F.try_divide(F.col(f"cov__{lo}__{hi}"), F.col(f"sd__{lo}") * F.col(f"sd__{hi}"))

    rows = [
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), r(i, j).cast("double").alias("r"))
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def average_ranks(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Replace each column by its 1-based rank among the rows, ties getting their average rank.

    Rows get an id after a reliable checkpoint (so a retried task cannot renumber them),
    are turned into (row, feature, value) triples, matched to the ranks of the distinct
    values in one join, and pivoted back into one row each.
    """
    cols = list(cols)
    checkpoint_dir(df.sparkSession)
    rows = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    long = rows.select(
        "_row",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("kv"),
    ).select("_row", "kv.*")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    before = grouped_running_total(counts, "feature", [F.col("value").asc()], "_n", "_before")
    ranks = before.select(
        "feature", "value", (F.col("_before") + (F.col("_n") + F.lit(1)) / F.lit(2.0)).alias("_rank")
    )
    ranked = (
        long.join(ranks, ["feature", "value"])
        .groupBy("_row")
        .pivot("feature", cols)
        .agg(F.first("_rank"))
    )
    ranked = ranked.select("_row", *[F.col(c).alias(c + suffix) for c in cols])
    rest = [c for c in df.columns if c not in cols]
    return rows.select("_row", *rest).join(ranked, "_row").drop("_row")


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of the average ranks."""
    return pearson_matrix(average_ranks(df.select(*cols), cols), cols)
