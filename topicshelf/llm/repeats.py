"""Duplicate detection across the billions of hashed keys in a corpus.

Most shingles and suffixes are unique and cannot match anything. Filtering them out first limits the
exact joins and sorts to the repeated part of the corpus. There are too many keys to shuffle as
individual rows, so they are shuffled in packed blocks, one per hash bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from topicshelf.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_chunks,
    mix64,
    counts_to_offsets,
    release_memory,
    find_run_starts,
)
from topicshelf.llm.frames import BATCH_BYTES, get_num_partitions

KEYS_PER_BUCKET = 1_000_000
# Sentinel tag for a key already identified as a duplicate on the map side.
KNOWN_REPEAT = 0

BLOCKS = "bucket int, tags binary, doc_ids binary"


class Keys(NamedTuple):
    """The row index, hash and optional position of each key extracted from a batch of texts."""

    rows: np.ndarray
    hashes: np.ndarray
    places: np.ndarray | None = None


def find_repeated_positions(
    docs: DataFrame, keys_of: Callable[[pa.Array], Keys], expected_keys: int
) -> DataFrame:
    """Return ``(doc_id, place)`` for each occurrence of a duplicate key, ignoring null ids.

    There are no false negatives. Keys within a bucket are compared by a 32-bit tag, so about one
    unique key in 4000 is a false positive. ``expected_keys`` is an estimate used to size buckets.
    """
    blocks = _blocks_by_bucket(docs, keys_of, expected_keys, f"{BLOCKS}, places binary")
    return blocks.mapInArrow(_find_repeats_by_bucket, "doc_id long, place int")


def count_repeats(
    docs: DataFrame, keys_of: Callable[[pa.Array], Keys], expected_keys: int
) -> DataFrame:
    """Count duplicate keys per document as ``repeated``, omitting documents that have none.

    ``keys_of`` must return keys without positions.
    """
    blocks = _blocks_by_bucket(docs, keys_of, expected_keys, BLOCKS)
    by_document = blocks.mapInArrow(_find_repeats_by_bucket, "doc_id long").groupBy(
        "doc_id"
    )
    return by_document.agg(count("*").alias("repeated"))


def _blocks_by_bucket(
    docs: DataFrame,
    keys_of: Callable[[pa.Array], Keys],
    expected_keys: int,
    schema: str,
) -> DataFrame:
    texts = docs.where(col("doc_id").isNotNull()).select("doc_id", "text")
    buckets = get_num_partitions(expected_keys, KEYS_PER_BUCKET)
    # Bucket assignment depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    blocks = sorted_texts.mapInArrow(
        partial(_bucket_keys, keys_of=keys_of, buckets=buckets), schema
    )
    return blocks.repartition("bucket").sortWithinPartitions("bucket")


def _bucket_keys(
    batches: Iterable[pa.RecordBatch], keys_of: Callable[[pa.Array], Keys], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, chunk_bytes=BATCH_BYTES):
        release_memory()
        yield _pack_blocks(batch, keys_of, buckets)


def _pack_blocks(
    batch: pa.RecordBatch, keys_of: Callable[[pa.Array], Keys], buckets: int
) -> pa.RecordBatch:
    def extract_keys(chunk: pa.RecordBatch) -> list[np.ndarray]:
        row_indices, hashes, positions = keys_of(chunk["text"])
        key_columns = [hashes, chunk["doc_id"].to_numpy()[row_indices]]
        return (
            key_columns
            if positions is None
            else [*key_columns, positions.astype(np.int32)]
        )

    hashes, doc_ids, *positions = map(
        np.concatenate, zip(*map(extract_keys, iter_chunks([batch])))
    )
    # A bucket needs only two occurrences to detect a duplicate. Bucket the rest by document id so
    # that hot keys do not cause skew.
    repeated_idx = np.flatnonzero(_is_repeated(hashes))
    non_first_idx = repeated_idx[pd.Series(hashes[repeated_idx]).duplicated()]
    excess_idx = non_first_idx[pd.Series(hashes[non_first_idx]).duplicated()]
    hashes[excess_idx] = mix64(doc_ids[excess_idx].view(np.uint64)) << 32 | KNOWN_REPEAT

    bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    counts = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(counts)
    offsets = counts_to_offsets(counts[nonempty_buckets])
    columns = zip(
        ("tags", "doc_ids", "places"), (hashes.astype(np.uint32), doc_ids, *positions)
    )
    packed = {
        name: to_binary_array(values[order].view(np.uint8), offsets * values.itemsize)
        for name, values in columns
    }
    return pa.record_batch({"bucket": nonempty_buckets.astype(np.int32), **packed})


def _is_repeated(values: np.ndarray) -> np.ndarray:
    """Flag values that occur more than once. Sorting uses half the memory of a hash table."""
    order = np.argsort(values)
    sorted_values = values[order]
    mask = np.zeros(len(values), bool)
    pair_starts = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask[order[pair_starts]] = mask[order[pair_starts + 1]] = True
    return mask


def _find_repeats_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [*find_run_starts(batch["bucket"].to_numpy()), len(batch)]
        )
    )
    for _, blocks in groupby(runs, key=lambda run: run["bucket"][0].as_py()):
        release_memory()
        yield _repeats_in_bucket(pa.concat_batches(list(blocks)))


def _repeats_in_bucket(blocks: pa.RecordBatch) -> pa.RecordBatch:
    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return get_bytes_and_offsets(blocks[name])[0].view(dtype)

    tags = unpack_column("tags", np.uint32)
    repeated_mask = _is_repeated(tags) | (tags == KNOWN_REPEAT)
    columns = {"doc_id": unpack_column("doc_ids", np.int64)[repeated_mask]}
    if "places" in blocks.column_names:
        columns["place"] = unpack_column("places", np.int32)[repeated_mask]
    return pa.record_batch(columns)
