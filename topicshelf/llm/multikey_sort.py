"""Multikey quicksort (Bentley and Sedgewick, 1997) of byte strings, vectorized over partitions."""

from __future__ import annotations

import numpy as np

from topicshelf.llm.arrays import counts_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and the start of each run of equal rows.

    Each partition is split three ways on the character at the current depth, where a character is
    eight bytes. Only strings that match the pivot advance to the next character.
    """
    num_rows, width = strings.shape
    characters = np.pad(strings, ((0, 0), (0, -width % 8))).view(">u8")
    max_depth = characters.shape[1]
    keys_by_depth = characters.T.astype(np.uint64, order="C").ravel()
    rng = np.random.default_rng(0)

    order = np.arange(num_rows)
    is_run_start = np.zeros(num_rows, bool)
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while True:
        is_run_start[starts[sizes > 0]] = True
        unsorted = (sizes > 1) & (depths < max_depth)
        if not unsorted.any():
            return order, np.flatnonzero(is_run_start)
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]

        positions = concat_ranges(starts, sizes)
        row_indices = order[positions]
        keys = keys_by_depth[np.repeat(depths * num_rows, sizes) + row_indices]
        pivots = np.repeat(
            keys[counts_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[positions] = row_indices[np.argsort(partition_ids, kind="stable")]

        sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = starts[:, None] + sizes.cumsum(axis=1) - sizes
        depths = depths[:, None] + np.array([0, 1, 0])
