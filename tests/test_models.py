"""Invariants of the learned results: scores, metrics, segments and recommendations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerlake.jobs.customers import customer_record_table
from ledgerlake.plans import features as FE


@pytest.fixture(scope="module")
def record(spark, sf001):
    return customer_record_table(spark, sf001)


def _majority_share(rows, label):
    labelled = rows.filter(F.col(label).isNotNull())
    counts = [r["count"] for r in labelled.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


def test_split_is_deterministic_and_complete(record):
    a = FE.hash_train_test_split(record)
    b = FE.hash_train_test_split(record.repartition(3))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == record.count()
    per_customer = a.groupBy("customer_id").agg(F.count_distinct("split").alias("n"))
    assert per_customer.filter(F.col("n") > 1).count() == 0


def _nearest_centre_share(rows, cols):
    pdf = rows.toPandas()
    x = pdf[cols].to_numpy()
    seg = pdf["segment"].to_numpy()
    centres = {s: x[seg == s].mean(axis=0) for s in np.unique(seg)}
    keys = sorted(centres)
    d = np.stack([((x - centres[s]) ** 2).sum(axis=1) for s in keys], axis=1)
    own = d[np.arange(len(x)), [keys.index(s) for s in seg]]
    ok = own <= d.min(axis=1) * (1 + 1e-6) + 1e-9
    return ok.mean(), x, seg


def test_approximate_distinct_customers_within_bounds(spark, sf001):
    from ledgerlake.jobs import reports as jr

    approx = {r.instrument_id: r.approx_customers for r in jr.approx_customers_per_instrument(spark, sf001).collect()}
    exact = {r.instrument_id: r.customers for r in jr.instrument_activity(spark, sf001).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] if exact[k] else float(approx[k] != 0) for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approximate_quantiles_within_rank_error(spark, sf001):
    from ledgerlake.jobs import customers as jc
    from ledgerlake.jobs import reports as jr

    balances = jc.customer_current_balances(spark, sf001).toPandas()
    rows = jr.approx_balance_quantiles(spark, sf001).collect()
    assert len(rows) == 10
    for measure in ("cash_balance", "securities_balance"):
        values = np.sort(balances[measure].dropna().astype(float).to_numpy())
        n = len(values)
        got = sorted((r.q, r.value) for r in rows if r.measure == measure)
        assert [v for _, v in got] == sorted(v for _, v in got)
        for q, v in got:
            target = int(np.ceil(q * n))
            ranks = np.flatnonzero(values == v) + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n


def test_category_codes_match_the_model_indexer(record):
    from pyspark.ml.feature import StringIndexer

    codes = {}
    for r in FE.category_index(record).collect():
        codes.setdefault(r.column_name, {})[r.value] = r.code
    indexer = StringIndexer(inputCols=FE.CATS, outputCols=[f"{c}__i" for c in FE.CATS],
                            handleInvalid="keep", stringOrderType="frequencyDesc").fit(record)
    for column, labels in zip(FE.CATS, indexer.labelsArray):
        assert {v: i for i, v in enumerate(labels)} == codes[column], column
