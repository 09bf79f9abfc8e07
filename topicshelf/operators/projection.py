"""Principal component analysis (PCA) and projection of sparse vectors.

Uses a restarted block Krylov method that never forms the covariance matrix or centres the vectors,
which would make them dense. Each pass multiplies the covariance by a small block of directions.
The residuals of the leading Ritz vectors in the current subspace form the next block. Each task
shuffles one such block, regardless of how many papers it processes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt

from topicshelf.errors import NotConvergedError
from topicshelf.functions.geometry import VectorBatch, validate_centres_size

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Track more directions than requested so that close eigenvalues do not slow convergence.
OVERSAMPLING_DIRECTIONS = 14
RETAINED_BLOCKS = 3
MAX_PASSES = 100
TOLERANCE = 1e-4
# A variance below this fraction of the mean squared norm is rounding error.
_EPSILON = 1e-12


@dataclass(frozen=True, eq=False)
class PrincipalAxes:
    """A PCA fit: the ``mean``, unit ``axes`` as rows and explained variance ratios (``shares``)."""

    mean: np.ndarray
    axes: np.ndarray
    shares: np.ndarray
    passes: int

    def position(self, vector: Column | str) -> Column:
        """Project the centred vector onto the axes, returning an array of coordinates."""
        axes = self.axes
        projected_mean = self.axes @ self.mean

        def project(vectors: pa.Array) -> pa.Array:
            batch = VectorBatch(vectors)
            coordinates = (
                np.stack([batch.dot(axis) for axis in axes], axis=1) - projected_mean
            )
            offsets = np.arange(0, coordinates.size + 1, len(axes), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, coordinates.ravel())

        return arrow_udf(project, "array<double>").asNondeterministic()(
            unwrap_udt(vector)
        )


def principal_axes(
    papers: DataFrame, dimension: int, count: int = 2, tolerance: float = TOLERANCE
) -> PrincipalAxes:
    """Compute the top ``count`` principal axes of ``features`` in a materialized DataFrame.

    ``tolerance`` bounds the relative error of each explained variance ratio. The largest-magnitude
    entry of each axis is positive, and axes beyond ``dimension`` are zero. The ratios are 0 if the
    input is empty or all vectors are equal.
    """
    block_size = min(count + OVERSAMPLING_DIRECTIONS, dimension)
    validate_centres_size(block_size, dimension)
    basis = cov_basis = np.zeros((0, dimension))
    block = _extend_orthonormal_basis(
        np.random.default_rng(0).normal(size=(block_size, dimension)), basis
    )
    for passes in range(1, MAX_PASSES + 1):
        mean, mean_squared_norm, cov_block = _apply_covariance(papers, block)
        basis = np.vstack((basis, block))
        cov_basis = np.vstack((cov_basis, cov_block))
        variances, eigenvectors = np.linalg.eigh(basis @ cov_basis.T)
        top = eigenvectors.T[::-1][: RETAINED_BLOCKS * block_size]
        basis = top @ basis
        cov_basis = top @ cov_basis
        variances = variances[::-1][:block_size]

        noise = _EPSILON * mean_squared_norm
        residuals = cov_basis[:block_size] - variances[:, None] * basis[:block_size]
        unconverged = np.linalg.norm(residuals, axis=1) > tolerance * variances + noise
        if not unconverged[:count].any():
            total = mean_squared_norm - mean @ mean
            ratios = (
                variances.clip(min=0) / total if total > noise else np.zeros(block_size)
            )
            axes = _first(_normalize_signs(basis), count)
            return PrincipalAxes(mean, axes, _first(ratios, count), passes)
        block = _extend_orthonormal_basis(residuals[unconverged], basis)
    raise NotConvergedError(f"the axes still move after {MAX_PASSES} passes")


def _extend_orthonormal_basis(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal vectors that extend ``basis`` to span the candidates."""
    return np.linalg.qr(np.vstack((basis, candidates)).T).Q.T[len(basis) :]


def _normalize_signs(axes: np.ndarray) -> np.ndarray:
    return axes * np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )


def _first(rows: np.ndarray, count: int) -> np.ndarray:
    return np.concatenate((rows, np.zeros((count, *rows.shape[1:]))))[:count]


def _apply_covariance(
    papers: DataFrame, block: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Compute the mean, mean squared norm and covariance product with ``block`` in one pass."""
    cells_df = (
        papers.select(unwrap_udt("features"))
        .mapInArrow(
            partial(_sum_products, block=block), "line int, bucket int, total double"
        )
        .groupBy("line", "bucket")
        .sum("total")
    )
    rows, buckets, values = (column.to_numpy() for column in cells_df.toArrow().columns)
    totals = np.zeros((len(block) + 3, block.shape[1]))
    totals[rows, buckets] = values
    _, squares, mean, *products = totals / max(totals[0, 0], 1)
    return mean, squares[0], np.array(products) - np.outer(block @ mean, mean)


def _sum_products(
    batches: Iterable[pa.RecordBatch], block: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of a partition's matrix of partial sums.

    Its rows hold the count, the sum of squared norms, the vector sum and one product per direction.
    """
    dimension = block.shape[1]
    totals = np.zeros((len(block) + 3, dimension))
    for batch in batches:
        vectors = VectorBatch(batch.column(0))
        totals[:2, 0] += len(vectors), vectors.squared_norms.sum()
        for row, weights in zip(
            totals[2:], (np.ones(len(vectors)), *map(vectors.dot, block))
        ):
            row += vectors.weighted_sum(weights, dimension)
    rows, buckets = (indices.astype(np.int32) for indices in np.nonzero(totals))
    yield pa.record_batch(
        {"line": rows, "bucket": buckets, "total": totals[rows, buckets]}
    )
