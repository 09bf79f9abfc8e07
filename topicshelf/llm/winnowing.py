"""Fingerprint selection by winnowing, so that identical spans yield the same fingerprints.

Every window of ``span`` items selects the n-gram with the smallest hash, the leftmost on a
tie (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). The selection depends only on the window's
content, and adjacent windows usually select the same n-gram.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from topicshelf.llm.arrays import find_run_starts

POSITION_BITS = np.uint64(2**32 - 1)
WINDOW_BATCH_SIZE = 2**15


class Fingerprints(NamedTuple):
    """Selected n-grams: sequence index, position and the span of the windows that selected each."""

    rows: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def winnow(
    hashes: np.ndarray, ngram_size: int, span: int, starts: np.ndarray, ends: np.ndarray
) -> Fingerprints:
    """Winnow the sequences ``starts[i]:ends[i]``. Windows never cross sequence boundaries."""
    width = span - ngram_size + 1
    num_windows = max(len(hashes) - width + 1, 0)
    selected = np.empty(num_windows, np.uint32)
    for start in range(0, num_windows, WINDOW_BATCH_SIZE):
        stop = min(start + WINDOW_BATCH_SIZE, num_windows)
        selected[start:stop] = start + _sliding_argmin(
            hashes[start : stop + width - 1], width
        )

    first_windows = find_run_starts(selected)
    last_windows = np.append(first_windows, num_windows)[1:] - 1
    positions = selected[first_windows].astype(np.int64)
    rows = starts.searchsorted(positions, side="right") - 1
    span_starts = np.maximum(first_windows, starts[rows])
    span_ends = np.minimum(last_windows + span, ends[rows])
    valid = span_ends - span_starts >= span
    return Fingerprints(
        rows[valid], positions[valid], span_starts[valid], span_ends[valid]
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, by doubling the window size."""
    minima = (hashes & ~POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima & POSITION_BITS
