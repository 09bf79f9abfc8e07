"""Streaming deduplication that tolerates key skew."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, regardless of how far apart duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every row and cannot follow an aggregation. Each Arrow
    batch is therefore deduplicated locally first, so a hot key cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("_row", [np.arange(len(batch))])
            first_rows = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
