"""Model inputs: category codes, the hash split and the segmentation features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.operators.correlation import pearson_matrix, spearman_matrix
from ledgerlake.plans import customers as CU

# Feature lists, in vector order.
BASE = [
    "securities_balance", "cash_balance", "interaction_count", "tenure_years",
    "product_count", "pledge_months", "transaction_count",
]
CATS = ["gender", "marital_status", "occupation_group", "occupation", "birth_country", "status"]
TREE_NUMERIC = [
    "securities_balance", "cash_balance", "age", "monthly_transactions",
    "tenure_years", "product_count", "pledge_months",
]
TREE_CATS = ["gender", "marital_status", "occupation_group", "occupation", "status", "birth_country"]
SEG7 = [
    "total_balance", "age", "monthly_transactions", "tenure_years",
    "product_count", "interaction_count", "pledge_months",
]
SEG6 = [c for c in SEG7 if c != "interaction_count"]
LABELS = ["credit_label", "churn_label"]
SPLIT_SEED = 12345
TRAIN_PERCENT = 70


def category_index(record: DataFrame, cols: Sequence[str] = CATS) -> DataFrame:
    """Per categorical column: each distinct non-null value, its row count and its code.

    Codes follow the count descending, ties by value (binary order), from 0, as the
    model's string indexer assigns them. Distinct values per column are few, so the
    per-column window is small.
    """
    long = record.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.*")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def with_split(df: DataFrame, key: str = "customer_id", seed: int = SPLIT_SEED,
               train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``bucket`` (0..99 from the key's hash) and ``split`` (train below ``train_percent``)."""
    return df.withColumn("bucket", C.hash_bucket(key, seed=seed)).withColumn(
        "split", F.when(F.col("bucket") < train_percent, F.lit("train")).otherwise(F.lit("test"))
    )


def hash_train_test_split(record: DataFrame) -> DataFrame:
    """Bucket and split per record row."""
    return with_split(record.select("customer_id"))


def segment_input(record: DataFrame) -> DataFrame:
    """Record rows without labels and without any null, with the seven raw features as double."""
    complete = record.drop(*LABELS).dropna()
    return complete.select(
        "customer_id",
        (F.col("securities_balance") + F.col("cash_balance")).cast("double").alias("total_balance"),
        *[F.col(c).cast("double").alias(c) for c in SEG7[1:]],
    )


def _one_row(df: DataFrame, aggs: list[F.Column]) -> dict:
    """A one-row aggregate brought to the driver: a handful of numbers, whatever the data size."""
    return df.agg(*aggs).first().asDict()


def centered_features(features: DataFrame, cols: Sequence[str] = SEG7,
                      passthrough: Sequence[str] = ()) -> DataFrame:
    """Each feature minus its mean over all rows (not scaled)."""
    means = _one_row(features, [F.avg(c).alias(c) for c in cols])
    return features.select(
        "customer_id", *[(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in cols], *passthrough
    )


def scaled_features(features: DataFrame, cols: Sequence[str] = SEG6,
                    passthrough: Sequence[str] = ()) -> DataFrame:
    """Each feature divided by its sample standard deviation (not centred); constant gives 0."""
    sds = _one_row(features, [F.stddev_samp(c).alias(c) for c in cols])

    def scale(c: str) -> F.Column:
        sd = sds[c]
        return (F.col(c) / F.lit(sd)) if sd else F.lit(0.0)

    return features.select("customer_id", *[scale(c).cast("double").alias(c) for c in cols], *passthrough)


RAW_PREFIX = "raw__"


def with_raw_copies(features: DataFrame, cols: Sequence[str] = SEG7) -> tuple[DataFrame, list[str]]:
    """Keep a copy of the raw features next to transformed ones (for raw-space metrics)."""
    raw = [f"{RAW_PREFIX}{c}" for c in cols]
    return features.withColumns({r: F.col(c) for r, c in zip(raw, cols)}), raw


def l1_normalized(features: DataFrame, cols: Sequence[str] = SEG7) -> DataFrame:
    """Each feature divided by the row's L1 norm; an all-zero row stays zero."""
    norm = sum((F.abs(F.col(c)) for c in cols[1:]), F.abs(F.col(cols[0])))
    return features.select(
        "customer_id",
        *[F.when(norm > 0, F.col(c) / norm).otherwise(F.lit(0.0)).alias(c) for c in cols],
    )


def correlation_input(record: DataFrame) -> DataFrame:
    """Record rows with no null in any column (both labels known)."""
    return record.dropna()


def pearson_correlations(record: DataFrame) -> DataFrame:
    """Pearson matrix of the base features over fully known records."""
    return pearson_matrix(correlation_input(record), BASE)


def spearman_correlations(record: DataFrame) -> DataFrame:
    """Spearman matrix of the base features over fully known records."""
    return spearman_matrix(correlation_input(record), BASE)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over views named after the feeds; the tests compare the builders with it.

_RECORD = "WITH " + CU.record_ctes_sql(2020)


def _pairs_sql(source: str) -> str:
    parts = []
    for a in BASE:
        for b in BASE:
            if a == b:
                r = f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
            else:
                r = f"covar_samp({a}, {b}) / nullif(stddev_samp({a}) * stddev_samp({b}), 0)"
            parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, ({r})::DOUBLE AS r FROM {source}")
    return "\nUNION ALL ".join(parts)


_COMPLETE = """,
complete AS (
  SELECT securities_balance::DOUBLE AS securities_balance, cash_balance::DOUBLE AS cash_balance,
         interaction_count::DOUBLE AS interaction_count, tenure_years::DOUBLE AS tenure_years,
         product_count::DOUBLE AS product_count, pledge_months::DOUBLE AS pledge_months,
         transaction_count::DOUBLE AS transaction_count
  FROM record WHERE credit_label IS NOT NULL AND churn_label IS NOT NULL
)"""

PEARSON_CORRELATIONS_SQL = _RECORD + _COMPLETE + "\n" + _pairs_sql("complete")

SPEARMAN_CORRELATIONS_SQL = (
    _RECORD
    + _COMPLETE
    + """,
ranked AS (
  SELECT """
    + ",\n         ".join(
        f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}" for c in BASE
    )
    + """
  FROM complete
)
"""
    + _pairs_sql("ranked")
)

CATEGORY_INDEX_SQL = _RECORD + """,
long AS (
""" + "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM record" for c in CATS) + """
),
counts AS (SELECT column_name, value, count(*)::BIGINT AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n,
       (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C") - 1)::INTEGER AS code
FROM counts"""

HASH_TRAIN_TEST_SPLIT_SQL = _RECORD + """
SELECT customer_id, b::INTEGER AS bucket, CASE WHEN b < 70 THEN 'train' ELSE 'test' END AS split
FROM (SELECT customer_id, ('0x' || substr(md5('12345:' || customer_id), 1, 8))::UBIGINT % 100 AS b FROM record) t"""

_SEGMENT_INPUT = _RECORD + """,
seg AS (
  SELECT customer_id, (securities_balance + cash_balance)::DOUBLE AS total_balance, age::DOUBLE AS age,
         monthly_transactions::DOUBLE AS monthly_transactions, tenure_years::DOUBLE AS tenure_years,
         product_count::DOUBLE AS product_count, interaction_count::DOUBLE AS interaction_count,
         pledge_months::DOUBLE AS pledge_months
  FROM record
)"""

CENTERED_SEGMENT_FEATURES_SQL = _SEGMENT_INPUT + "\nSELECT customer_id, " + ", ".join(
    f"{c} - avg({c}) OVER () AS {c}" for c in SEG7
) + " FROM seg"

SCALED_SEGMENT_FEATURES_SQL = _SEGMENT_INPUT + "\nSELECT customer_id, " + ", ".join(
    f"coalesce({c} / nullif(stddev_samp({c}) OVER (), 0), 0.0) AS {c}" for c in SEG6
) + " FROM seg"

L1_NORMALIZED_FEATURES_SQL = _SEGMENT_INPUT + """,
normed AS (SELECT *, """ + " + ".join(f"abs({c})" for c in SEG7) + """ AS l1 FROM seg)
SELECT customer_id, """ + ", ".join(
    f"CASE WHEN l1 > 0 THEN {c} / l1 ELSE 0.0 END AS {c}" for c in SEG7
) + " FROM normed"
