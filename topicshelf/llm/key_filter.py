"""A size-capped Bloom filter that lets tasks skip keys a downstream join would discard.

There are no false negatives. Exceeding the filter's capacity raises the false positive rate,
which adds work but does not affect results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

KEYS_PER_CELL = 4
# 16 MB, which gives a 1% false positive rate at eight million keys.
MAX_CELLS = 2**21
# A key's low bits select a 64-bit cell, and its high bits select three bits within that cell.
SHIFTS = (46, 52, 58)


class KeyFilter:
    """Broadcast Bloom filter over a materialized ``key`` column of well-mixed 64-bit hashes."""

    def __init__(self, keys: DataFrame) -> None:
        cell_count = min(1 << (keys.count() // KEYS_PER_CELL).bit_length(), MAX_CELLS)
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in SHIFTS
        )
        by_cell = keys.groupBy(col("key").bitwiseAND(cell_count - 1).alias("cell"))
        nonzero_cells = by_cell.agg(bit_or(expr(mask)).alias("bits")).toArrow()
        cells = np.zeros(cell_count, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        self._cells = keys.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each unsigned hash for membership. False means the key is definitely absent."""
        cells = self._cells.value
        cell_bits = cells[(keys & (len(cells) - 1)).view(np.int64)]
        matches = np.ones(len(keys), np.uint64)
        for shift in SHIFTS:
            matches &= cell_bits >> (keys >> shift & 63)
        return matches.astype(bool)
