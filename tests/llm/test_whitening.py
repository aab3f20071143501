"""Whitened embeddings against NumPy's eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from ledgerlake.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, at int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, 1, 1) for k, v in enumerate(vectors)], SCHEMA)


def random_vectors(n, width):
    draw = np.random.default_rng(4)
    # Spreads from 1 to 1/1000 around a far mean, two columns equal.
    x = draw.normal(size=(n, width)) * np.logspace(1, -2, width) + 50
    x[:, 1] = x[:, 0]
    return x.astype(np.float32)


def test_components_equal_eigenvectors(spark):
    vectors = random_vectors(500, 12)
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    want = (x - sums / n) @ directions / np.sqrt(values)
    odd = [None, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.0] * 11]
    got = whiten(table(spark, [*vectors.tolist(), *odd])).orderBy("vec_id", "component").toPandas()
    assert len(got) == n * 8 and set(got["n"]) == {n}
    coordinates = got["whitened"].to_numpy().reshape(n, 8)
    np.testing.assert_allclose(coordinates * np.sign(coordinates[0]), want * np.sign(want[0]), atol=1e-6)
    np.testing.assert_allclose(np.cov(coordinates.T, bias=True), np.eye(8), atol=1e-8)
    assert got["deviation"].tolist()[::8] == np.square(n * x - sums).sum(axis=1).tolist()
    np.testing.assert_allclose(got["explained"][:8], values / np.trace(np.cov(x.T, bias=True)), rtol=1e-8)
    assert got["identity_error"].max() < 1e-8


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_spread_have_no_components(spark, vectors):
    assert whiten(table(spark, vectors)).collect() == []


def test_short_and_huge_vectors(spark):
    rows = whiten(table(spark, [[1.0], [1.0, 2.0], [3e38, 0.0]])).collect()
    assert {r.vec_id for r in rows} == {0, 1, 2}
    assert all(np.isfinite(r.whitened) for r in rows)
    assert {r.deviation for r in rows} == {None}
