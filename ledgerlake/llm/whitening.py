"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors X are split into an orthonormal Q and a small triangular R
without ever being gathered: each pass adds up the products of rows into a Gram
matrix, whose Cholesky factor R makes the next pass's rows X / R more orthogonal.
The factors of all passes multiply to one R, and its singular values and vectors
are those of X. Unlike the eigenvectors of one covariance matrix they keep full
precision for directions with very little spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are counted in steps of 1/1024, from an origin that keeps them positive.
STEPS, ORIGIN = 1024, 100_000
#: Entries that are larger than this many steps count as that many.
LARGEST = float(1 << 40)
#: Passes over the rows. The first makes any matrix well conditioned, two more make it orthonormal.
PASSES = 3
#: Directions with less than this part of the largest spread hold only rounding errors.
NO_SPREAD = 1e-12
_SLICE = 8192


def _vectors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and whole-numbered vectors of all complete rows; shorter vectors are filled up with zeros."""
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            ids, column = batch.slice(at, _SLICE).columns
            present = pc.is_valid(column)
            ids, column = ids.filter(present), column.filter(present)
            lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
            inside = np.arange(width) < lengths[:, None]
            entries = np.zeros((len(ids), width))
            entries[inside] = column.flatten().cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
            complete = np.isfinite(entries).all(axis=1)
            steps = np.clip(np.floor(entries[complete] * STEPS), -LARGEST, LARGEST)
            yield ids.filter(pa.array(complete)), steps.astype(np.int64) + ORIGIN


def _totals(vectors: DataFrame, width: int, cells: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``part``, which maps some vectors to ``cells`` numbers; tasks add up their own rows first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64 if kind == "bigint" else np.float64)
        for _, x in _vectors(batches, width):
            total += part(x)
        yield pa.record_batch({"cell": pa.array(np.arange(cells, dtype=np.int32)), "value": pa.array(total)})

    rows = vectors.mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value")).collect()
    out = np.zeros(cells, np.int64 if kind == "bigint" else np.float64)
    for cell, value in rows:
        out[cell] = value
    return out


@dataclass
class Whitening:
    """Fitted components: how many vectors there are, their sums, directions and spreads."""

    n: int
    sums: np.ndarray
    #: One column per component; centred vectors times this have variance 1 and are uncorrelated.
    projection: np.ndarray
    #: Each component's part of the whole variance.
    explained: np.ndarray
    #: Largest difference between the covariance of the whitened vectors and the identity.
    identity_error: float

    def apply(self, vectors: DataFrame, id: str, vector: str) -> DataFrame:
        """Per vector its ``deviation`` from the mean and its ``whitened`` coordinates.

        ``deviation`` is the squared distance between n times the vector and the sum of
        all, exact, or null beyond the range of a long.
        """
        n, sums, projection = self.n, self.sums, self.projection

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, x in _vectors(batches, len(sums)):
                apart = n * x - sums
                whitened = (apart / n) @ projection
                fits = np.square(apart.astype(float)).sum(axis=1) < 9.2e18
                offsets = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.record_batch({
                    "id": ids,
                    "deviation": pa.array(np.square(apart).sum(axis=1), mask=~fits),
                    "whitened": pa.ListArray.from_arrays(offsets, whitened.ravel()),
                })

        kind = vectors.schema[id].dataType.simpleString()
        scored = vectors.select(id, vector).mapInArrow(score, f"id {kind}, deviation bigint, whitened array<double>")
        return scored.withColumnRenamed("id", id)


def fit_whitening(vectors: DataFrame, id: str, vector: str, components: int = 8) -> Whitening:
    """Learn the directions of largest spread from all vectors without null or non-finite entries.

    Fewer than ``components`` come back if the vectors spread in fewer directions: none
    for equal vectors or an empty table. Only matrices of the vectors' width reach the driver.
    """
    width = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    vectors = vectors.select(id, vector)
    counted = _totals(vectors, width, width + 1, "bigint", lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(counted[-1]), counted[:-1]

    def gram(size: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = change((n * x - sums) / n)
            return (rows.T @ rows).ravel()

        return _totals(vectors, width, size * size, "double", part).reshape(size, size)

    factor = np.eye(width)
    for _ in range(PASSES):
        products = gram(width, lambda rows: np.linalg.solve(factor.T, rows.T).T)
        if not products.any():
            return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
        # The shift keeps the factor positive where vectors don't spread at all.
        shift = 16 * width * np.finfo(float).eps * np.trace(products)
        factor = np.linalg.cholesky(products + shift * np.eye(width)).T @ factor
    _, spread, directions = np.linalg.svd(factor)
    found = int((spread[:components] > NO_SPREAD * spread[0]).sum())
    projection = directions[:found].T / spread[:found] * np.sqrt(n)
    covariance = gram(found, lambda rows: rows @ projection) / n
    error = float(np.abs(covariance - np.eye(found)).max())
    return Whitening(n, sums, projection, (spread**2 / (spread**2).sum())[:found], error)


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row per vector and component: its whitened coordinate, and how good the fit is.

    Vectors that are null or hold null or non-finite entries are left out; an entry
    that a vector lacks because it is shorter counts as zero. Repeated rows each count.
    Other columns are not read.
    """
    fitted = fit_whitening(vectors, id, vector, components)
    parts = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    rows = fitted.apply(vectors, id, vector).select(id, "deviation", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        id, (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(parts, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
