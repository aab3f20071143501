"""Join, aggregation and set operators shared by the builders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on_key(frames: Sequence[DataFrame], key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join several tables on one shared key (every matching combination is a row)."""
    result = frames[0]
    for other in frames[1:]:
        result = result.join(other, key if isinstance(key, str) else list(key), how)
    return result


def link_counts(bridge: DataFrame) -> DataFrame:
    """Bridge rows per (account_id, customer_id); a second role counts as a second link."""
    return bridge.groupBy("account_id", "customer_id").agg(F.count(F.lit(1)).alias("_links"))


def attribute_to_customers(per_account: DataFrame, bridge: DataFrame) -> DataFrame:
    """Attach account-level aggregates to every holder of the account.

    ``per_account`` has one row per account; the result carries ``_links``, the
    number of bridge rows of that (account, customer), which multiplies sums
    and counts exactly as joining every fact row to every bridge row would.
    Aggregating facts per account first keeps the join at account grain, so an
    account with millions of rows costs one row here.
    """
    return per_account.join(link_counts(bridge), "account_id")


def summarize_by(df: DataFrame, keys: Sequence[str], measures: Mapping[str, tuple[str, str | None]]) -> DataFrame:
    """Grouped aggregates: ``{out: (function, column)}`` with function in sum, min, max,
    count (non-null values of the column) or rows (``count(*)``). Partial aggregates
    merge map-side, so a hot key costs one row per task before the shuffle."""
    fns = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count, "avg": F.avg}
    aggs = []
    for out, (fn, column) in measures.items():
        aggs.append((F.count(F.lit(1)) if fn == "rows" else fns[fn](column)).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whole-row de-duplication of a projection."""
    return df.select(*cols).distinct()


def add_unknown_member(df: DataFrame, row: Mapping[str, object]) -> DataFrame:
    """Append one literal row (UNION ALL, even if an equal row exists)."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    literal = df.sparkSession.range(1).select(
        *[F.lit(v).cast(schema[k]).alias(k) for k, v in row.items()]
    )
    return df.unionByName(literal)


def top_rows(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based position (a top-k report)."""
    from pyspark.sql import Window

    # ``limit`` after a sort runs as TakeOrderedAndProject: each partition keeps
    # its own top k, so only k rows per partition ever move.
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys``; never multiplied by repeated keys."""
    return df.join(keys.select(key), key, "left_semi")


def profile_columns(df: DataFrame, cols: Sequence[str], name: str = "feature") -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, typed, in one pass."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias(name),
            F.col(f"{c}__n").cast("bigint").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def scale_by_group_max(df: DataFrame, key: str, value: str, top: int, out: str) -> DataFrame:
    """``floor(top * value / max(value) within key)`` as int.

    The maximum comes from a grouped aggregate joined back on the key (null-safe),
    so a key with a large share of the rows is never gathered into one task.
    """
    peaks = df.groupBy(key).agg(F.max(value).alias("_peak")).withColumnRenamed(key, "_key")
    joined = df.join(peaks, df[key].eqNullSafe(peaks["_key"]))
    return joined.select(
        *[df[c] for c in df.columns],
        F.floor(F.lit(top) * F.col(value) / F.col("_peak")).cast("int").alias(out),
    )
