"""Distributed ordering, ranks and correlation against brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.correlation import average_ranks, pearson_matrix, spearman_matrix
from ledgerlake.operators.ordering import dense_index, running_total


def test_running_total_matches_cumsum(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"k": np.arange(5000), "g": rng.integers(0, 40, 5000), "w": rng.integers(0, 9, 5000)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = running_total(df, [F.col("g").asc(), F.col("k").asc()], "w", partitions=5).toPandas()
    want = pdf.sort_values(["g", "k"]).assign(before=lambda d: d.w.cumsum() - d.w)
    merged = got.merge(want, on="k")
    assert (merged["_before"] == merged["before"]).all()


def test_dense_index_is_dense_and_ordered(spark):
    pdf = pd.DataFrame({"key": [f"k{i:03d}" for i in range(300)], "n": [i % 17 for i in range(300)]})
    got = dense_index(spark.createDataFrame(pdf), "key", [F.col("n").desc()], "idx", partitions=6).toPandas()
    want = pdf.sort_values(["n", "key"], ascending=[False, True]).reset_index(drop=True)
    assert list(got.sort_values("idx")["key"]) == list(want["key"])


def test_average_ranks_match_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.integers(0, 20, 400).astype(float), "b": rng.normal(size=400), "id": range(400)})
    got = average_ranks(spark.createDataFrame(pdf), ["a", "b"]).toPandas().sort_values("id")
    want = pdf.assign(a=pdf.a.rank(method="average"), b=pdf.b.rank(method="average")).sort_values("id")
    assert np.allclose(got["a"], want["a"]) and np.allclose(got["b"], want["b"])


def test_correlations(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=300)
    pdf = pd.DataFrame({"x": x, "y": 2 * x + rng.normal(size=300), "z": np.exp(x), "c": 1.0})
    df = spark.createDataFrame(pdf)
    p = {(r.feature_a, r.feature_b): r.r for r in pearson_matrix(df, ["x", "y", "c"]).collect()}
    assert p[("x", "y")] == pytest.approx(np.corrcoef(pdf.x, pdf.y)[0, 1])
    assert p[("x", "y")] == p[("y", "x")]
    assert p[("x", "x")] == 1.0 and p[("c", "c")] is None and p[("x", "c")] is None
    s = {(r.feature_a, r.feature_b): r.r for r in spearman_matrix(df, ["x", "z", "y"]).collect()}
    # Spearman is unchanged by a strictly increasing transform.
    assert s[("x", "z")] == pytest.approx(1.0)
    assert s[("z", "y")] == pytest.approx(s[("x", "y")])
    assert s[("x", "y")] == pytest.approx(pdf.x.rank().corr(pdf.y.rank()))


def test_snapshots_keep_ties_and_rank_undated_last(spark):
    from ledgerlake.operators.snapshots import earliest_snapshot, latest_snapshot

    df = spark.createDataFrame(
        [(None, "20200101", 1), (None, "20200101", 2), (None, "20190101", 3), ("a", "null", 4),
         ("a", "null", 5), ("b", "null", 6), ("b", "20180101", 7)],
        "k string, d string, v int",
    )
    assert sorted(r.v for r in latest_snapshot(df, "k", "d").collect()) == [1, 2, 4, 5, 7]
    assert sorted(r.v for r in earliest_snapshot(df, "k", "d").collect()) == [3, 4, 5, 7]


def test_hash_bucket_matches_python_md5(spark):
    import hashlib

    from ledgerlake.functions.columns import hash_bucket

    keys = ["001000148", "000000001", "x", "é", "a:b", "  lead"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.b for r in df.select("k", hash_bucket("k").alias("b")).collect()}
    for k in keys:
        assert got[k] == int(hashlib.md5(f"12345:{k}".encode()).hexdigest()[:8], 16) % 100


def test_keyed_merges_match_dictionaries(spark):
    from ledgerlake.operators.merge import merge_add, merge_replace

    current = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v bigint")
    updates = spark.createDataFrame([("a", 10), ("c", 30)], "k string, v bigint")
    replaced = sorted(merge_replace(current, updates, "k").collect(), key=lambda r: (str(r.k), r.v))
    assert [(r.k, r.v) for r in replaced] == [(None, 4), ("a", 10), ("b", 3), ("c", 30)]
    assert sorted(tuple(r) for r in merge_replace(current, updates, "k", delete_missing=True).collect()) == [
        ("a", 10), ("c", 30)]
    totals = spark.createDataFrame([("a", 1), ("b", 3)], "k string, v bigint")
    added = {r.k: r.v for r in merge_add(totals, updates, "k", "v").collect()}
    assert added == {"a": 11, "b": 3, "c": 30}
