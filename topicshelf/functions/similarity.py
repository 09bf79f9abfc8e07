"""Executor-side similarity search: LSH sort keys and exact cosine similarity in bounded blocks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from topicshelf.functions.geometry import VectorBatch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_DEPTH = 4
# Weights are raised to this power before sampling a bucket, so that top-weighted terms dominate.
SAMPLING_EXPONENT = 3
BUCKETS_PER_BATCH = 2048
ROWS_PER_BATCH = 2000
# Round cosine similarities to this many places so that they do not depend on summation order.
DECIMALS = 12

NEIGHBOURS_SCHEMA = "seq long, related_seq long, similarity double"
SORT_KEYS_SCHEMA = "seq long, order int, key array<int>"


def sort_keys(
    batches: Iterable[pa.RecordBatch], orders: range, dimension: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sort key per non-zero vector and order by weighted sampling of the vector's buckets.

    Each bucket gets an exponential random variate divided by its weight-based rate, and the bucket
    with the minimum is selected. All vectors share the variates, so the collision probability of
    two vectors approximates their similarity
    (Moulton and Jiang, "Maximally Consistent Sampling", 2018).
    """
    for batch in batches:
        vectors = VectorBatch(batch["vector"])
        rates = np.abs(vectors.values) ** SAMPLING_EXPONENT
        for order in orders:
            variates = np.random.default_rng(order).exponential(
                size=(KEY_DEPTH, dimension)
            )
            samples = [
                _argmax_buckets(vectors, rates / row[vectors.buckets])
                for row in variates
            ]
            keys = pa.FixedSizeListArray.from_arrays(
                np.stack(samples, axis=1).ravel(), KEY_DEPTH
            )
            yield pa.record_batch(
                {
                    "seq": batch["seq"],
                    "order": np.full(len(batch), order, np.int32),
                    "key": keys.cast(pa.list_(pa.int32())),
                }
            )


def find_top_k_neighbours(
    askers: pa.RecordBatch, candidates: pa.RecordBatch, picks: int
) -> pa.RecordBatch:
    """Return the ``picks`` most similar candidates for each query vector in ``askers``.

    Vectors must have unit length. Self-matches are excluded and ties are broken by lowest ``seq``.
    The result follows ``NEIGHBOURS_SCHEMA``.
    """
    candidates = candidates.sort_by("seq")
    query_seqs = askers["seq"].to_numpy()
    candidate_seqs = candidates["seq"].to_numpy()
    cosines = _dot_products(
        VectorBatch(askers["vector"]), VectorBatch(candidates["vector"])
    )
    cosines = np.where(
        query_seqs[:, None] == candidate_seqs, -np.inf, cosines.round(DECIMALS)
    )
    rows, matches = np.arange(len(query_seqs)), []
    for _ in range(picks):
        best_indices = cosines.argmax(axis=1)
        matches.append(
            (query_seqs, candidate_seqs[best_indices], cosines[rows, best_indices])
        )
        cosines[rows, best_indices] = -np.inf
    seq, related_seq, similarity = map(np.concatenate, zip(*matches))
    neighbours = pa.record_batch(
        {"seq": seq, "related_seq": related_seq, "similarity": similarity}
    )
    return neighbours.filter(similarity > -np.inf)


def best_in_partition(
    batches: Iterable[pa.RecordBatch], askers: pa.RecordBatch, picks: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query vector's top ``picks`` neighbours within each chunk of the partition.

    The batches follow ``NEIGHBOURS_SCHEMA`` and together include the partition's top neighbours.
    """
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield find_top_k_neighbours(
                askers, batch.slice(start, ROWS_PER_BATCH), picks
            )


def _argmax_buckets(vectors: VectorBatch, weights: np.ndarray) -> np.ndarray:
    row_offsets = np.cumsum(vectors.lengths) - vectors.lengths
    is_max = weights == vectors.per_value(np.maximum.reduceat(weights, row_offsets))
    return np.maximum.reduceat(vectors.buckets * is_max, row_offsets)


def _dot_products(left: VectorBatch, right: VectorBatch) -> np.ndarray:
    """Compute all pairwise dot products, densifying the shared buckets one chunk at a time."""
    shared_buckets = np.intersect1d(left.buckets, right.buckets)
    products = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_buckets), BUCKETS_PER_BATCH):
        chunk = shared_buckets[start : start + BUCKETS_PER_BATCH]
        products += _to_dense(left, chunk) @ _to_dense(right, chunk).T
    return products


def _to_dense(vectors: VectorBatch, buckets: np.ndarray) -> np.ndarray:
    mask = np.isin(vectors.buckets, buckets, kind="table")
    rows = vectors.per_value(np.arange(len(vectors)))[mask]
    matrix = np.zeros((len(vectors), len(buckets)))
    matrix[rows, buckets.searchsorted(vectors.buckets[mask])] = vectors.values[mask]
    return matrix
