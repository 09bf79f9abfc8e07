"""Vector-to-centre distances, computed with NumPy on Arrow batches on the executors.

Spark SQL has no dot product, and its higher-order functions are interpreted element by element.
These kernels read only the stored values of sparse vectors. The centres are serialised in the task
closure, so their size is capped by ``MAX_CENTRE_WEIGHTS``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, unwrap_udt

from topicshelf.errors import InvalidRequestError, TooLargeError

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CENTRE_WEIGHTS = 4_000_000
# Number of aggregates that ``sum_members`` computes per centre in addition to the vector sum.
EXTRA_TOTALS = 3
# Tolerance relative to the squared norms; smaller squared distances are rounding error.
_ROUNDING_NOISE = 1e-13
_VECTORS_PER_PACK = 2000
_TERMS_TYPE = "cohesion double, separation double"


@dataclass(frozen=True, eq=False)
class Centres:
    """Cluster IDs in ascending order, with one row of ``weights`` per cluster."""

    clusters: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.clusters)

    @property
    def dimension(self) -> int:
        """The number of weights per centre."""
        return self.weights.shape[1]


@dataclass(frozen=True, eq=False)
class ClusterMeans(Centres):
    """Mean vector, size and mean squared distance to the mean for each non-empty cluster."""

    sizes: np.ndarray
    spreads: np.ndarray


def validate_centres_size(centres: int, dimension: int) -> None:
    """Raise ``TooLargeError`` if the centres are too large to send to every task."""
    if centres * dimension > MAX_CENTRE_WEIGHTS:
        raise TooLargeError(
            f"centres may hold at most {MAX_CENTRE_WEIGHTS} weights in all"
        )


def make_centres(
    cluster_weights: Iterable[tuple[int, Sequence[float]]], dimension: int
) -> Centres:
    """Validate ``(cluster, weights)`` pairs and return them as ``Centres`` sorted by cluster ID."""
    sorted_pairs = sorted(cluster_weights, key=lambda pair: pair[0])
    clusters = [cluster for cluster, _ in sorted_pairs]
    validate_centres_size(len(clusters), dimension)
    if len(set(clusters)) < len(clusters):
        raise InvalidRequestError("two centres have the same cluster number")
    if any(centre is None or len(centre) != dimension for _, centre in sorted_pairs):
        raise InvalidRequestError(f"every centre must have {dimension} weights")
    weights = np.array([centre for _, centre in sorted_pairs], dtype=float).reshape(
        -1, dimension
    )
    if not np.isfinite(weights).all():
        raise InvalidRequestError("every weight of a centre must be a finite number")
    return Centres(np.array(clusters, dtype=np.int64), weights)


class VectorBatch:
    """An Arrow array of unwrapped MLlib vectors in compressed sparse row (CSR) format."""

    def __init__(self, vectors: pa.StructArray):
        values = vectors.field("values")
        indices = vectors.field("indices")
        self.is_null = vectors.is_null().to_numpy(zero_copy_only=False)
        self.lengths = values.value_lengths().fill_null(0).to_numpy()
        self.values = values.flatten().to_numpy()
        self.buckets = indices.flatten().to_numpy().astype(np.intp)
        row_offsets = np.cumsum(self.lengths) - self.lengths
        if len(self.buckets) < len(self.values):
            # Dense vectors store no indices, so generate 0..n-1 for them.
            all_indices = np.arange(len(self.values)) - self.per_value(row_offsets)
            is_sparse = indices.is_valid().to_numpy(zero_copy_only=False)
            all_indices[self.per_value(is_sparse)] = self.buckets
            self.buckets = all_indices
        self._filled = np.flatnonzero(self.lengths)
        self._starts = row_offsets[self._filled]
        self.squared_norms = self._sum_per_row(self.values * self.values)

    def __len__(self) -> int:
        return len(self.lengths)

    def per_value(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of ``per_row`` once per stored value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def dot(self, dense_vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return self._sum_per_row(dense_vector.take(self.buckets) * self.values)

    def weighted_sum(self, weights: np.ndarray, dimension: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(
            self.buckets, self.per_value(weights) * self.values, dimension
        )

    def squared_distances(self, centre: np.ndarray) -> np.ndarray:
        """Return the squared distance from each row to ``centre``."""
        return self._expand(centre.take(self.buckets), np.square(centre).sum())

    def squared_distances_to_own(
        self, centres: Centres, centre_indices: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each row to its centre, given by ``centre_indices``."""
        centre_values = centres.weights[self.per_value(centre_indices), self.buckets]
        return self._expand(
            centre_values, np.square(centres.weights).sum(axis=1)[centre_indices]
        )

    def nearest(
        self, centres: Centres, zero_below: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centre index (lowest on a tie) and its squared distance."""
        centre_indices = np.zeros(len(self), dtype=np.intp)
        min_sq_dists = np.full(len(self), np.inf)
        for index, centre in enumerate(centres.weights):
            sq_dists = self.squared_distances(centre)
            sq_dists[sq_dists < zero_below**2] = 0.0
            centre_indices[sq_dists < min_sq_dists] = index
            np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
        return centre_indices, min_sq_dists

    def cohesion(self, means: ClusterMeans, centre_indices: np.ndarray) -> np.ndarray:
        """Return each row's mean squared distance to the other members of its cluster.

        The result is NaN for singleton clusters. The mean squared distance to a cluster's members
        equals the squared distance to their mean plus their spread, so no pairwise distances are
        needed.
        """
        sizes = means.sizes[centre_indices]
        mean_sq_dists = (
            self.squared_distances_to_own(means, centre_indices)
            + means.spreads[centre_indices]
        )
        return mean_sq_dists * sizes / np.where(sizes > 1, sizes - 1, np.nan)

    def separation(self, means: ClusterMeans, clusters: np.ndarray) -> np.ndarray:
        """Return each row's minimum mean squared distance to the members of another cluster.

        The result is NaN if there is no other cluster.
        """
        min_sq_dists = np.full(len(self), np.nan)
        for cluster, centre, spread in zip(
            means.clusters, means.weights, means.spreads
        ):
            mean_sq_dists = self.squared_distances(centre) + spread
            np.fmin(
                min_sq_dists, mean_sq_dists, out=min_sq_dists, where=clusters != cluster
            )
        return min_sq_dists

    def _expand(
        self, centre_values: np.ndarray, centre_sq_norms: np.ndarray | float
    ) -> np.ndarray:
        """Compute ``|x|^2 + |c|^2 - 2 x.c`` from centre weights aligned with the stored values."""
        magnitude = self.squared_norms + centre_sq_norms
        sq_dists = magnitude - 2 * self._sum_per_row(
            np.multiply(centre_values, self.values, out=centre_values)
        )
        return np.where(sq_dists > _ROUNDING_NOISE * magnitude, sq_dists, 0.0)

    def _sum_per_row(self, terms: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        sums[self._filled] = np.add.reduceat(terms, self._starts)
        return sums


def nearest_centre(
    vector: Column | str, centres: Centres, zero_below: float = 0.0
) -> Column:
    """Return ``(distance, cluster)`` for the nearest centre, breaking ties by lowest cluster ID.

    A null vector gets an infinite distance and a null cluster. Distances below ``zero_below`` are
    set to 0.
    """

    def find_nearest(vectors: pa.Array) -> pa.Array:
        batch = VectorBatch(vectors)
        centre_indices, sq_dists = batch.nearest(centres, zero_below)
        sq_dists[batch.is_null] = np.inf
        clusters = pa.array(centres.clusters).take(
            pa.array(centre_indices, mask=np.isinf(sq_dists))
        )
        return pa.StructArray.from_arrays(
            [np.sqrt(sq_dists), clusters], ["distance", "cluster"]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on it.
    nearest_udf = arrow_udf(
        find_nearest, "distance double, cluster long"
    ).asNondeterministic()
    return nearest_udf(unwrap_udt(vector))


def distance_to_own_centre(
    vector: Column | str, cluster: Column | str, centres: Centres
) -> Column:
    """Return the Euclidean distance to the centre of ``cluster``, or null if not in ``centres``."""

    def compute_distance(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        centre_indices, is_unknown = _find_cluster_indices(centres, clusters.to_numpy())
        sq_dists = VectorBatch(vectors).squared_distances_to_own(
            centres, centre_indices
        )
        return pa.array(np.sqrt(sq_dists), mask=is_unknown)

    return arrow_udf(compute_distance, "double")(unwrap_udt(vector), cluster)


def silhouette_terms(
    vector: Column | str, cluster: Column | str, means: ClusterMeans
) -> Column:
    """Return each row's ``(cohesion, separation)`` given ``means``; undefined terms are null."""

    def compute_terms(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        return _compute_silhouette_terms(
            VectorBatch(vectors), clusters.to_numpy(), means
        )

    return arrow_udf(compute_terms, _TERMS_TYPE)(unwrap_udt(vector), cluster)


def nearest_silhouette_terms(
    vector: Column | str, centres: Centres, means: ClusterMeans
) -> Column:
    """Return ``silhouette_terms`` with each row assigned to the cluster of its nearest centre."""

    def compute_terms(vectors: pa.Array) -> pa.Array:
        batch = VectorBatch(vectors)
        centre_indices, _ = batch.nearest(centres)
        return _compute_silhouette_terms(batch, centres.clusters[centre_indices], means)

    return arrow_udf(compute_terms, _TERMS_TYPE)(unwrap_udt(vector))


def _compute_silhouette_terms(
    batch: VectorBatch, clusters: np.ndarray, means: ClusterMeans
) -> pa.Array:
    centre_indices, is_unknown = _find_cluster_indices(means, clusters)
    cohesion = np.where(is_unknown, np.nan, batch.cohesion(means, centre_indices))
    separation = batch.separation(means, clusters)
    terms = [pa.array(term, mask=np.isnan(term)) for term in (cohesion, separation)]
    return pa.StructArray.from_arrays(terms, ["cohesion", "separation"])


def _find_cluster_indices(
    centres: Centres, clusters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's index in the non-empty ``centres`` and a mask of unknown clusters."""
    indices = np.searchsorted(centres.clusters, clusters).clip(max=len(centres) - 1)
    return indices, centres.clusters[indices] != clusters


def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress chunks of vectors into a ``packed`` column that Spark treats as opaque bytes."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_PACK):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch.slice(start, _VECTORS_PER_PACK))
            yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})


def _iter_vector_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[VectorBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        if "packed" not in batch.schema.names:
            yield VectorBatch(batch.column(0))
            continue
        for packed in batch.column("packed"):
            reader = pa.ipc.open_stream(packed.as_buffer(), options=options)
            yield VectorBatch(reader.read_next_batch().column(0))


def sum_members(
    centre_sets: Sequence[Centres], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition of packed or unpacked vectors by nearest centre, per set of centres.

    Each set has a matrix with one row per centre: its members' vector sum, count, sum of squared
    norms and sum of squared distances. Only non-zero cells are emitted.
    """
    width = centre_sets[0].dimension + EXTRA_TOTALS
    matrices = [np.zeros((len(centres), width)) for centres in centre_sets]
    for vectors in _iter_vector_batches(batches):
        for centres, matrix in zip(centre_sets, matrices):
            centre_indices, sq_dists = vectors.nearest(centres)
            cells = vectors.per_value(centre_indices * width) + vectors.buckets
            matrix += np.bincount(cells, vectors.values, matrix.size).reshape(
                matrix.shape
            )
            row_stats = (np.ones(len(vectors)), vectors.squared_norms, sq_dists)
            for column, per_row in enumerate(row_stats, start=centres.dimension):
                matrix[:, column] += np.bincount(centre_indices, per_row, len(centres))
    totals = np.concatenate([matrix.ravel() for matrix in matrices])
    nonzero_cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": nonzero_cells, "total": totals[nonzero_cells]})
