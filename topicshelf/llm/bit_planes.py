"""Exact sums and cross-products of integer vectors, computed from bit-sliced columns.

Each column is shifted to a minimum of zero and split into bit planes, each packed across rows into
64-bit words. The AND of two planes marks the rows in which both bits are set, so its population
count, weighted by the planes' place values, is their contribution to the cross-product
(O'Neil and Quass, "Improved Query Performance with Variant Indexes", 1997).
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64
WORDS_PER_BATCH = 2**18


def compute_moments(rows: np.ndarray) -> np.ndarray:
    """Sum the outer products of ``(1, *row)`` over int64 rows, as Python integers.

    Entry ``[0, 0]`` is the row count, and the rest of the first row holds the column sums.
    """
    col_mins = rows.min(axis=0)
    # Differences that overflow int64 wrap around, but are correct when viewed as uint64.
    shifted = np.vstack((np.ones(len(rows), np.int64), (rows - col_mins).T)).view(
        np.uint64
    )
    scatter = _compute_scatter_matrix(_to_bit_planes(shifted))
    shift = np.append(0, col_mins).astype(object)
    sums = scatter[0]
    return scatter + np.outer(shift, sums + len(rows) * shift) + np.outer(sums, shift)


def _to_bit_planes(columns: np.ndarray) -> list[np.ndarray]:
    """Return one plane per significant bit, each with a row of packed words per input column."""
    padded = np.pad(
        np.ascontiguousarray(columns), ((0, 0), (0, -columns.shape[1] % WORD_BITS))
    )
    bits = range(int(columns.max()).bit_length())
    return [np.packbits(padded >> bit & 1 == 1, axis=1).view(np.uint64) for bit in bits]


def _compute_scatter_matrix(planes: list[np.ndarray]) -> np.ndarray:
    n_planes, n_cols = len(planes), len(planes[0])
    scatter = np.zeros((n_cols, n_cols), object)
    for exponent in range(2 * n_planes - 1):
        counts = np.zeros((n_cols, n_cols), np.int64)
        for low_bit in range(max(0, exponent - n_planes + 1), exponent // 2 + 1):
            popcounts = _count_common_bits(planes[low_bit], planes[exponent - low_bit])
            counts += popcounts if 2 * low_bit == exponent else popcounts + popcounts.T
        scatter += counts.astype(object) << exponent
    return scatter


def _count_common_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the set bits shared by each row of ``left`` and each row of ``right``."""
    batch_size = max(1, WORDS_PER_BATCH // right.size)
    batches = (
        left[start : start + batch_size, None] & right
        for start in range(0, len(left), batch_size)
    )
    return np.vstack(
        [np.bitwise_count(batch).sum(axis=2, dtype=np.int64) for batch in batches]
    )
